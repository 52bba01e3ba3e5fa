SELECT batch_id, status, COLUMNS('_count$'), completed_at
FROM ingestion_runs
WHERE (started_at, batch_id) = (SELECT max((started_at, batch_id)) FROM ingestion_runs)
