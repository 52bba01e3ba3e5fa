WITH raw_works AS (FROM staged_works)
SELECT arrival_id, source_record_key, batch_id, if(len(broken_rules) = 0, 'accepted', 'quarantine') AS route,
       nullif(array_to_string(broken_rules, ';'), '') AS quarantine_reason
FROM ${judged_works}
