WITH titles AS (
    SELECT source_record_key, published_date, regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+') AS words,
           source_record_key NOT IN (SELECT source_record_key FROM ${topic_matches}) AS unmatched
    FROM ${silver_works}
),
phrases AS (
    SELECT DISTINCT source_record_key, published_date, unmatched, words[place] || ' ' || words[place + 1] AS phrase
    FROM (SELECT *, generate_subscripts(words, 1) AS place FROM titles)
    WHERE length(words[place]) >= 4 AND length(words[place + 1]) >= 4
)
SELECT phrase, count(*) FILTER (unmatched) AS unmatched_papers, count(*) AS all_papers,
       unmatched_papers / all_papers AS unmatched_share, min(published_date) AS first_published
FROM phrases
GROUP BY phrase
HAVING unmatched_papers >= 3
