SELECT md5(concat_ws('|', source_record_key, author_position)) AS author_record_id,
       source_record_key, author_position,
       nullif(trim(COLUMNS('given_name|family_name|orcid'), ' '), '') AS "\0",
       trim(concat(entry.given_name, ' ', entry.family_name), ' ') AS full_name
FROM ${explode_authors} entry
WHERE entry.given_name IS NOT NULL OR entry.family_name IS NOT NULL
