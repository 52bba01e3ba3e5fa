SELECT md5(concat_ws('|', lower(venue), lower(publisher))) AS venue_id, venue, publisher,
       len(dates) AS paper_count, dates[1] AS first_publication_date, dates[-1] AS latest_publication_date
FROM (SELECT venue, publisher, list(published_date ORDER BY published_date) AS dates FROM ${silver_works} GROUP BY ALL)
