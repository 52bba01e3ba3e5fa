WITH batches AS (SELECT scope_id, batch_id, max(indexed_at) AS newest FROM staged_works GROUP BY ALL),
marks AS (
    SELECT scope_id, batch_id,
           (SELECT max(newest) FROM batches e WHERE e.scope_id = b.scope_id AND e.batch_id < b.batch_id) AS prior_mark
    FROM batches b
)
SELECT scope_id, batch_id, prior_mark,
       count(indexed_at) FILTER (prior_mark IS NULL OR indexed_at > prior_mark) AS fresh_rows,
       count(*) FILTER (indexed_at = prior_mark) AS boundary_rows,
       count(*) FILTER (indexed_at < prior_mark) AS late_rows,
       count(*) - count(indexed_at) AS undated_rows,
       count(DISTINCT source_record_key) FILTER (indexed_at < prior_mark) AS late_works,
       (epoch_us(prior_mark) - epoch_us(min(indexed_at) FILTER (indexed_at < prior_mark))) // 1000000
           AS max_lateness_seconds
FROM staged_works JOIN marks USING (scope_id, batch_id)
GROUP BY scope_id, batch_id, prior_mark
