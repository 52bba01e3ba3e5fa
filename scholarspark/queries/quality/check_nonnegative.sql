SELECT make_date(year(published_date), month(published_date), 1) AS publication_month, count(*) AS paper_count,
       sum(ifnull(citation_count, 0))::BIGINT AS total_citations, total_citations / paper_count AS average_citations,
       count(*) FILTER (citation_count < 0) AS negative_rows
FROM raw_works
WHERE published_date IS NOT NULL
GROUP BY publication_month
HAVING total_citations < 0
