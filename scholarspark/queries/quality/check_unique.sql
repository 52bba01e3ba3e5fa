SELECT *, count(*) AS duplicate_count
FROM (
    SELECT 'raw_works' AS table_name, 'doi' AS column_name, doi AS repeated_value FROM raw_works
    UNION ALL SELECT 'silver_works', 'doi', doi FROM ${silver_works}
    UNION ALL SELECT 'silver_venues', 'venue_id', venue_id FROM ${silver_venues}
    UNION ALL SELECT 'staged_works', 'source_record_key', source_record_key FROM staged_works
)
GROUP BY ALL
HAVING count(repeated_value) > 1
