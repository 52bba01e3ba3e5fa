SELECT *, epoch_us(completed_at) - epoch_us(started_at) AS duration_micros,
       CASE WHEN started_at IS NULL THEN 'no_start'
            WHEN completed_at IS NULL THEN 'unfinished'
            WHEN final_status <> 'success' THEN 'failed'
            WHEN duration_micros > 3600000000 THEN 'slow'
            ELSE 'none' END AS alert
FROM (
    SELECT batch_id, min(event_at) FILTER (status = 'running') AS started_at,
           max(event_at) FILTER (status <> 'running') AS completed_at,
           last(status ORDER BY event_at, run_event_id) FILTER (status <> 'running') AS final_status
    FROM run_events
    GROUP BY batch_id
)
