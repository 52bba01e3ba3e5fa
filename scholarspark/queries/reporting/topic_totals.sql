SELECT topic, count(DISTINCT source_record_key) AS paper_count
FROM ${topic_matches}
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS LAST
