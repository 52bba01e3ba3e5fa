SELECT * EXCLUDE (average_citations, venue_count) FROM ${publisher_stats} ORDER BY 2 DESC, 3 DESC, 1 LIMIT 5
