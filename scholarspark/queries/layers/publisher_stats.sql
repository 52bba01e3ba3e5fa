SELECT publisher, sum(papers)::BIGINT AS paper_count, sum(citations)::BIGINT AS total_citations,
       round(total_citations / paper_count * 100) / 100 AS average_citations, count(*) AS venue_count
FROM (SELECT publisher, venue, count(*) AS papers, sum(citation_count) AS citations FROM ${silver_works} GROUP BY ALL)
GROUP BY publisher
ORDER BY paper_count DESC, total_citations DESC, publisher
