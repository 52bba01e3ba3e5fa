WITH ranked AS (
    SELECT publication_year, publisher, count(*) AS papers,
           count(*) / sum(count(*)) OVER (PARTITION BY publication_year) AS share,
           row_number() OVER (PARTITION BY publication_year ORDER BY count(*) DESC, sum(citation_count) DESC, publisher)
               AS place
    FROM ${dated_works}
    GROUP BY publication_year, publisher
)
SELECT publication_year, sum(papers)::BIGINT AS paper_count, count(*) AS publisher_count,
       arg_min(publisher, place) AS leading_publisher,
       sum(share) FILTER (place <= 5) AS top_five_share, sum(share * share) AS concentration
FROM ranked
GROUP BY ALL
