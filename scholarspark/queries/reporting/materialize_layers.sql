SELECT 'reference' AS layer, 'topic_dictionary' AS table_name, count(*) AS row_count FROM ${topic_dictionary}
UNION ALL SELECT 'silver', 'silver_works', count(*) FROM ${silver_works}
UNION ALL SELECT 'silver', 'silver_authors', count(*) FROM ${silver_authors}
UNION ALL SELECT 'silver', 'silver_venues', count(*) FROM ${silver_venues}
UNION ALL SELECT 'quarantine', 'quarantine_works', count(*) FROM ${quarantine_works}
UNION ALL SELECT 'gold', 'papers_by_month', count(*) FROM ${papers_by_month}
UNION ALL SELECT 'gold', 'topic_trends', count(*) FROM ${topic_trends}
UNION ALL SELECT 'gold', 'publisher_stats', count(*) FROM ${publisher_stats}
UNION ALL SELECT 'gold', 'citation_metrics', count(*) FROM ${citation_metrics}
