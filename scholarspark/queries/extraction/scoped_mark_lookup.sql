SELECT scope_id, state_key, saved_mark, if(full_refresh, NULL, saved_mark) AS mark_used,
       if(mark_used IS NULL, 'full', 'incremental') AS mode
FROM (
    SELECT *, lower(concat(search_text, '|', from_pub_date, '|', until_pub_date)) AS described,
           'indexed_at:' || left(sha256(described), 16) AS state_key
    FROM extract_scopes
)
LEFT JOIN ${saved_marks} USING (state_key)
