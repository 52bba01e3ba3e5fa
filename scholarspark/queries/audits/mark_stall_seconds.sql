SELECT indexed_second, count(*) AS work_count, min(place) - 1 AS works_before, count(*) >= 100 AS stalls
FROM (
    SELECT date_trunc('second', indexed_at) AS indexed_second, rank() OVER (ORDER BY indexed_at) AS place
    FROM raw_works WHERE indexed_at IS NOT NULL
)
GROUP BY indexed_second
HAVING count(*) >= 2
