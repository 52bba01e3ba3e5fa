SELECT lacking.source_record_key, count(DISTINCT valid.doi) AS candidate_count,
       if(candidate_count = 1, max(valid.doi), NULL) AS suggested_doi
FROM raw_works lacking
LEFT JOIN ${silver_works} valid
    ON year(valid.published_date) = year(lacking.published_date)
   AND regexp_replace(lower(valid.title), '[^\p{L}\p{Nd}]', '', 'g')
       = nullif(regexp_replace(lower(lacking.title), '[^\p{L}\p{Nd}]', '', 'g'), '')
WHERE lacking.doi IS NULL
GROUP BY lacking.source_record_key
