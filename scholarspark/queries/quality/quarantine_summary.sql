WITH works AS (
    SELECT ifnull(nullif(trim(publisher, ' '), ''), 'Unknown') AS shown, broken_rules,
           count(*) OVER (PARTITION BY shown) AS records
    FROM ${judged_works}
)
SELECT shown AS publisher, reason, count(*) AS record_count,
       count(*) FILTER (len(broken_rules) = 1) AS sole_reason_count,
       records AS publisher_records, count(*) / records AS record_share
FROM (SELECT *, unnest(broken_rules) AS reason FROM works)
GROUP BY shown, reason, records
