WITH runs AS (
    FROM ingestion_runs
    UNION ALL BY NAME
    SELECT batch_id, event_at AS started_at, status, search_text, incremental_from,
           0 AS fetched_count, 0 AS inserted_count, 0 AS updated_count
    FROM run_events
    WHERE status = 'running' AND batch_id NOT IN (SELECT batch_id FROM ingestion_runs)
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY event_at, run_event_id) = 1
),
finishes AS (
    FROM run_events
    WHERE status <> 'running'
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY event_at DESC, run_event_id DESC) = 1
)
SELECT runs.* FROM runs ANTI JOIN finishes USING (batch_id)
UNION ALL
SELECT batch_id, started_at, f.event_at, f.status, runs.search_text, runs.incremental_from,
       ifnull(f.fetched_count, 0), ifnull(f.inserted_count, 0), ifnull(f.updated_count, 0), f.error_message
FROM runs JOIN finishes f USING (batch_id)
