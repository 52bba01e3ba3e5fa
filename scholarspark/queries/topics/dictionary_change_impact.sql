WITH old AS (SELECT topic, source_record_key, citation_count, true AS was FROM ${work_topics}),
new AS (
    WITH topic_keywords AS (FROM draft_keywords)
    SELECT topic, source_record_key, citation_count, true AS stays FROM ${work_topics}
),
named AS (SELECT topic FROM topic_keywords UNION SELECT topic FROM draft_keywords)
SELECT topic, count(was) AS papers_before, count(stays) AS papers_after,
       count(stays) FILTER (was IS NULL) AS gained, count(was) FILTER (stays IS NULL) AS lost,
       ifnull(sum(citation_count) FILTER (was IS NULL), 0)::BIGINT AS gained_citations,
       ifnull(sum(citation_count) FILTER (stays IS NULL), 0)::BIGINT AS lost_citations
FROM named LEFT JOIN (FROM old FULL JOIN new USING (topic, source_record_key, citation_count)) USING (topic)
WHERE topic <> ''
GROUP BY topic
