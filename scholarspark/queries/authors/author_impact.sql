SELECT person, count(*) AS paper_count, count(*) FILTER (is_first) AS first_author_papers,
       sum(citation_count)::BIGINT AS total_citations, (count(*) FILTER (citation_count >= place))::INTEGER AS h_index,
       min(published_date) AS first_publication_date, max(published_date) AS latest_publication_date
FROM (SELECT *, row_number() OVER (PARTITION BY person ORDER BY citation_count DESC) AS place FROM ${person_works})
GROUP BY person
