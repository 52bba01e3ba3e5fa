WITH judged AS (
    SELECT batch_id, source_record_key,
           source_record_key IN (SELECT source_record_key FROM raw_works)
               OR batch_id > min(batch_id) OVER (PARTITION BY source_record_key) AS was_stored
    FROM staged_works
),
batches AS (
    SELECT batch_id, count(*) AS fetched, count(*) FILTER (NOT was_stored) AS inserted,
           count(*) FILTER (was_stored) AS updated,
           count(DISTINCT source_record_key) FILTER (NOT was_stored) AS new_keys
    FROM judged GROUP BY batch_id
)
SELECT *, ((SELECT count(*) FROM raw_works) + sum(new_keys) OVER (ORDER BY batch_id))::BIGINT AS bronze_records
FROM batches
