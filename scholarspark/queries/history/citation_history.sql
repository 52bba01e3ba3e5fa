SELECT source_record_key, (row_number() OVER versions)::INTEGER AS version_no, citations AS citation_count,
       received_at AS valid_from, lead(received_at) OVER versions AS valid_to,
       lead(step) OVER versions IS NULL AS is_current, batch_id
FROM (
    SELECT *, ifnull(citation_count, 0) AS citations
    FROM ${observations}
    QUALIFY citations IS DISTINCT FROM lag(citations) OVER (PARTITION BY source_record_key ORDER BY step)
)
WINDOW versions AS (PARTITION BY source_record_key ORDER BY step)
