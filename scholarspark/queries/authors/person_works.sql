-- Each person once for every valid work that they are on.
SELECT person, source_record_key, is_first, citation_count, published_date, publisher, publication_year
FROM (
    SELECT ifnull(orcid, lower(full_name)) AS person, source_record_key, bool_or(author_position = 1) AS is_first
    FROM ${silver_authors}
    WHERE full_name <> ''
    GROUP BY ALL
)
JOIN ${dated_works} USING (source_record_key)
