SELECT * EXCLUDE (arrival_id, scope_id)
FROM (FROM raw_works UNION ALL BY NAME SELECT * RENAME (received_at AS ingested_at) FROM staged_works)
QUALIFY row_number() OVER (PARTITION BY source_record_key ORDER BY arrival_id DESC NULLS LAST) = 1
