WITH runs AS (FROM ingestion_runs WHERE completed_at > started_at)
SELECT a.batch_id AS first_batch_id, b.batch_id AS second_batch_id,
       epoch_us(least(a.completed_at, b.completed_at)) - epoch_us(b.started_at) AS overlap_micros,
       ifnull(lower(a.search_text) = lower(b.search_text), false) AS same_search
FROM runs a JOIN runs b ON a.started_at <= b.started_at AND b.started_at < a.completed_at
WHERE a.started_at < b.started_at OR a.batch_id < b.batch_id
