SELECT min(published_date) AS window_from, max(published_date) AS window_to FROM ${silver_works}
