SELECT source_record_key, column_name, batch_id
FROM (
    SELECT source_record_key, batch_id,
           unnest(['source_record_key', 'raw_payload', 'doi', 'title', 'published_date']) AS column_name,
           unnest([source_record_key, raw_payload, doi, title, published_date::VARCHAR]) AS cell
    FROM raw_works
)
WHERE cell IS NULL
