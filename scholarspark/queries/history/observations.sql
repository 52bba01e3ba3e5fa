-- Each key's Bronze row and deliveries, numbered in the order in which they apply.
SELECT *, row_number() OVER (PARTITION BY source_record_key ORDER BY arrival_id NULLS FIRST) AS step
FROM (SELECT * RENAME (ingested_at AS received_at) FROM raw_works UNION ALL BY NAME FROM staged_works)
