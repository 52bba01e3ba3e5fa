WITH works AS (
    SELECT publication_year, citation_count,
           list_distinct([trim(name, ' ') FOR name IN subjects IF trim(name, ' ') <> '']) AS named,
           if(len(named) > 0, named, ['Unknown']) AS kept,
           source_record_key IN (SELECT source_record_key FROM ${topic_matches}) AS is_matched
    FROM ${dated_works}
)
SELECT subject, publication_year, count(*) AS paper_count, sum(citation_count)::BIGINT AS total_citations,
       sum(1 / len(kept)) AS fractional_papers, count(*) FILTER (is_matched) AS matched_papers
FROM (SELECT *, unnest(kept) AS subject FROM works)
GROUP BY ALL
