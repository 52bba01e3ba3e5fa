SELECT batch_id, status, fetched_count, count(source_record_key) AS bronze_records,
       count(*) FILTER (len(broken_rules) = 0) AS valid_records,
       count(*) FILTER (len(broken_rules) > 0) AS quarantined_records,
       CASE WHEN status IS NULL THEN 'unlogged'
            WHEN bronze_records > 0 AND status <> 'success' THEN 'rows_without_success'
            WHEN ifnull(fetched_count, 0) <> ifnull(inserted_count, 0) + ifnull(updated_count, 0) THEN 'count_mismatch'
            WHEN ifnull(fetched_count, 0) < bronze_records THEN 'count_mismatch'
            ELSE 'ok' END AS finding
FROM ingestion_runs FULL JOIN ${judged_works} USING (batch_id)
GROUP BY batch_id, status, fetched_count, inserted_count, updated_count
