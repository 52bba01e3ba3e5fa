WITH merged AS ${upsert_works},
afterwards AS (WITH raw_works AS (FROM merged) FROM ${judged_works})
SELECT source_record_key,
       CASE WHEN len(new.broken_rules) = 0 THEN 'released'
            WHEN old.broken_rules IS NULL THEN 'new_invalid'
            WHEN len(old.broken_rules) = 0 THEN 'quarantined'
            ELSE 'reason_changed' END AS transition,
       nullif(array_to_string(old.broken_rules, ';'), '') AS reason_before,
       nullif(array_to_string(new.broken_rules, ';'), '') AS reason_after,
       new.batch_id
FROM afterwards new LEFT JOIN ${judged_works} old USING (source_record_key)
WHERE new.broken_rules <> ifnull(old.broken_rules, [])
