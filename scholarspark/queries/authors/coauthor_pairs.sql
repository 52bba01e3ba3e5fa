WITH links AS (SELECT *, count(*) OVER (PARTITION BY source_record_key) AS team FROM ${person_works})
SELECT a.person AS person_a, b.person AS person_b, count(*) AS shared_papers, sum(1 / (a.team - 1)) AS strength,
       min(a.published_date) AS first_publication_date, max(a.published_date) AS latest_publication_date
FROM links a JOIN links b ON a.source_record_key = b.source_record_key AND a.person < b.person
GROUP BY ALL
HAVING count(*) >= 2
