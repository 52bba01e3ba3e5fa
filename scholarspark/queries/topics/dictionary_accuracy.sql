WITH judged AS (
    SELECT source_record_key, arg_max(topic, label_id) AS label
    FROM ${silver_works}
    JOIN topic_labels USING (source_record_key)
    WHERE topic IS NOT NULL
    GROUP BY ALL
),
hits AS (
    SELECT DISTINCT source_record_key, label, topic, keyword
    FROM ${topic_matches}
    JOIN judged USING (source_record_key)
    WHERE topic IS NOT NULL
),
counted AS (
    SELECT
        name AS topic,
        (SELECT count(*) FROM judged WHERE label = name) AS labelled_papers,
        (SELECT count(DISTINCT source_record_key) FROM hits WHERE hits.topic = name) AS tagged_papers,
        (SELECT count(DISTINCT source_record_key) FROM hits WHERE hits.topic = name AND label = name) AS agreed_papers,
        (SELECT count(*) FROM judged ANTI JOIN hits USING (source_record_key) WHERE label = name) AS untagged_papers
    FROM (SELECT label AS name FROM judged UNION SELECT topic FROM topic_keywords WHERE topic <> '')
)
SELECT
    *,
    agreed_papers / nullif(tagged_papers, 0) AS tag_precision,
    agreed_papers / nullif(labelled_papers, 0) AS tag_recall,
    (
        SELECT keyword FROM hits WHERE hits.topic = counted.topic AND label <> hits.topic
        GROUP BY keyword ORDER BY count(*) DESC, keyword LIMIT 1
    ) AS worst_keyword
FROM counted
