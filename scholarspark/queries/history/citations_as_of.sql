WITH known AS (
    FROM (
        SELECT *, unnest([DATE '2026-07-01', DATE '2026-08-01', DATE '2026-09-01']) AS cutoff_date
        FROM ${observations}
    )
    WHERE epoch_us(received_at) < epoch_us(cutoff_date)
    QUALIFY step = max(step) OVER (PARTITION BY cutoff_date, source_record_key)
)
SELECT cutoff_date, publisher, count(*) AS paper_count, sum(citation_count)::BIGINT AS total_citations,
       count(*) FILTER (citation_count > 0) AS cited_papers
FROM (WITH raw_works AS (FROM known) FROM ${silver_works})
GROUP BY ALL
