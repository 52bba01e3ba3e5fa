SELECT venue_id, venue, publisher,
       count(*) OVER spellings AS spelling_count,
       (sum(v.paper_count) OVER spellings)::BIGINT AS paper_count,
       min(first_publication_date) OVER spellings AS first_publication_date,
       max(latest_publication_date) OVER spellings AS latest_publication_date
FROM ${silver_venues} v
WINDOW spellings AS (PARTITION BY venue_id)
QUALIFY row_number() OVER (PARTITION BY venue_id ORDER BY v.paper_count DESC, venue, publisher) = 1
