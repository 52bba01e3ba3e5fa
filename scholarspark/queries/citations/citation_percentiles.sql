SELECT source_record_key, publication_year, citation_count,
       count(*) OVER cohort AS cohort_size,
       (rank() OVER (cohort ORDER BY citation_count) - 1) / cohort_size AS share_below,
       citation_count / nullif(avg(citation_count) OVER cohort, 0) AS relative_citations,
       10 * count(*) OVER (cohort ORDER BY citation_count DESC) <= cohort_size AS is_top_tenth
FROM ${dated_works}
WINDOW cohort AS (PARTITION BY publication_year)
