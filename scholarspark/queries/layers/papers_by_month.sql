SELECT *, round(total_citations / paper_count * 100) / 100 AS average_citations
FROM (
    SELECT publication_month, count(*) AS paper_count, sum(citation_count)::BIGINT AS total_citations
    FROM ${dated_works}
    GROUP BY ALL
)
ORDER BY publication_month
