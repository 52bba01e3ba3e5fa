-- The state table with its values read as instants; a time without a zone is UTC.
SELECT state_key,
       CASE WHEN regexp_full_match(spelling, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
                THEN try_cast(spelling AS TIMESTAMPTZ)
            WHEN regexp_full_match(spelling, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?)?')
                THEN try_cast(spelling AS TIMESTAMP) AT TIME ZONE 'UTC'
       END AS saved_mark
FROM (SELECT state_key, trim(state_value, ' ') AS spelling FROM extract_state)
