WITH last_set AS (
    SELECT state_key, batch_id, max(indexed_at) AS mark
    FROM staged_works JOIN ${scoped_mark_lookup} USING (scope_id)
    WHERE indexed_at IS NOT NULL
    GROUP BY state_key, batch_id
    QUALIFY batch_id = max(batch_id) OVER (PARTITION BY state_key)
)
SELECT state_key, saved_mark AS old_mark, ifnull(mark, saved_mark) AS new_mark, batch_id AS set_by_batch,
       ifnull(mark < saved_mark, false) AS moved_back
FROM ${saved_marks} FULL JOIN last_set USING (state_key)
