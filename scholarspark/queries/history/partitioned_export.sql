WITH merged AS ${upsert_works},
refreshed AS (WITH raw_works AS (FROM merged) FROM ${dated_works}),
touched AS (
    SELECT publication_year
    FROM (FROM refreshed UNION ALL BY NAME FROM ${dated_works}) SEMI JOIN staged_works USING (source_record_key)
)
SELECT publication_year, count(*) AS paper_count, sum(citation_count)::BIGINT AS total_citations,
       sum(ifnull(len(authors), 0))::BIGINT AS author_entries,
       min(source_record_key) AS least_key, max(source_record_key) AS greatest_key,
       publication_year IN (FROM touched) AS rewritten
FROM refreshed
GROUP BY publication_year
