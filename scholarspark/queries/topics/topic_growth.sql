WITH counts AS (SELECT topic, publication_month, count(*) AS papers FROM ${work_topics} GROUP BY ALL),
months AS (SELECT publication_month, count(*) AS all_papers FROM ${dated_works} GROUP BY ALL),
grid AS (
    SELECT topic, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS publication_month
    FROM (
        SELECT topic, min(publication_month) AS first_month, (SELECT max(publication_month) FROM months) AS last_month
        FROM counts GROUP BY topic
    )
),
series AS (
    SELECT topic, publication_month, ifnull(papers, 0) AS paper_count, paper_count / all_papers AS paper_share,
           ifnull(sum(papers) OVER (by_month ROWS 11 PRECEDING), 0)::BIGINT AS last_12_months,
           ifnull(sum(papers) OVER (by_month ROWS BETWEEN 23 PRECEDING AND 12 PRECEDING), 0)::BIGINT AS prior_12_months
    FROM grid LEFT JOIN counts USING (topic, publication_month) LEFT JOIN months USING (publication_month)
    WINDOW by_month AS (PARTITION BY topic ORDER BY publication_month)
)
SELECT *, (last_12_months - prior_12_months) / nullif(prior_12_months, 0) AS growth FROM series
