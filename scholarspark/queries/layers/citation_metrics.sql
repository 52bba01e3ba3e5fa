SELECT ifnull(len(counts), 0) AS paper_count,
       list_sum(counts)::BIGINT AS total_citations,
       round(total_citations / paper_count * 100) / 100 AS average_citations,
       (counts[(paper_count + 1) // 2] + counts[paper_count // 2 + 1]) / 2 AS median_citations,
       counts[-1] AS maximum_citations,
       round(100 * len(list_filter(counts, lambda n: n > 0)) / paper_count * 100) / 100 AS cited_paper_percentage
FROM (SELECT list(citation_count ORDER BY citation_count) AS counts FROM ${silver_works})
