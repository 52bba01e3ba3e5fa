SELECT publication_month, topic, count(*) AS paper_count, sum(citations)::BIGINT AS total_citations
FROM (
    SELECT publication_month, topic, source_record_key, sum(citation_count) AS citations
    FROM ${topic_matches}
    GROUP BY ALL
)
GROUP BY ALL
ORDER BY publication_month, paper_count DESC, topic NULLS LAST
