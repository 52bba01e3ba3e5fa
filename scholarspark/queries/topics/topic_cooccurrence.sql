WITH tagged AS (SELECT source_record_key, topic, count(*) OVER (PARTITION BY topic) AS papers FROM ${work_topics})
SELECT a.topic AS topic_a, b.topic AS topic_b, count(*) AS shared_papers, a.papers AS papers_a, b.papers AS papers_b,
       count(*) / (a.papers + b.papers - count(*)) AS jaccard,
       count(*) * (SELECT count(*) FROM ${silver_works}) / (a.papers * b.papers) AS lift
FROM tagged a JOIN tagged b ON a.source_record_key = b.source_record_key AND a.topic < b.topic
GROUP BY a.topic, b.topic, a.papers, b.papers
