WITH counts AS (
    SELECT topic, date_diff('month', DATE '2024-01-01', publication_month) AS x, count(*) AS papers
    FROM ${work_topics} GROUP BY ALL
),
series AS (
    SELECT topic, x, ifnull(papers, 0) AS papers
    FROM (SELECT topic, unnest(range(36)) AS x FROM (SELECT DISTINCT topic FROM counts WHERE x BETWEEN 0 AND 23))
    LEFT JOIN counts USING (topic, x)
),
lines AS (
    SELECT topic, regr_slope(papers, x) AS slope, regr_intercept(papers, x) AS intercept, sum(papers) AS total
    FROM series WHERE x < 24 GROUP BY topic
)
SELECT topic, make_date(2026, x - 23, 1) AS forecast_month, greatest(intercept + slope * x, 0) AS forecast_papers,
       total::BIGINT AS history_papers, papers AS actual_papers
FROM series JOIN lines USING (topic)
WHERE x >= 24
