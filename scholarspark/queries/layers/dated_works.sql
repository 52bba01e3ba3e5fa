-- The valid works with the year and month that reports group by.
SELECT *, year(published_date)::INTEGER AS publication_year,
       make_date(year(published_date), month(published_date), 1) AS publication_month
FROM ${silver_works}
