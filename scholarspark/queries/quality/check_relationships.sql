WITH merged AS ${upsert_works},
parents AS (WITH raw_works AS (FROM merged) FROM ${silver_works})
SELECT author_record_id, source_record_key, author_position, full_name
FROM ${silver_authors} ANTI JOIN parents USING (source_record_key)
