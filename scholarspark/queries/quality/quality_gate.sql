WITH works AS ${silver_works}, authorships AS ${silver_authors}, months AS ${papers_by_month},
cells AS (
    FROM (SELECT 'raw_works' AS table_name, source_record_key, raw_payload, doi FROM raw_works)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (source_record_key, raw_payload, doi))
    UNION ALL
    FROM (SELECT 'silver_works', source_record_key, doi, title, published_date::VARCHAR AS published_date FROM works)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (source_record_key, doi, title, published_date))
    UNION ALL
    FROM (SELECT 'silver_authors', author_record_id, source_record_key FROM authorships)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (author_record_id, source_record_key))
    UNION ALL
    FROM (SELECT 'quarantine_works', source_record_key, quarantine_reason FROM ${quarantine_works})
        UNPIVOT INCLUDE NULLS (cell FOR name IN (source_record_key, quarantine_reason))
    UNION ALL
    FROM (SELECT 'papers_by_month', COLUMNS('publication_month|paper_count')::VARCHAR FROM months)
        UNPIVOT INCLUDE NULLS (cell FOR name IN (publication_month, paper_count))
    UNION ALL
    FROM (SELECT 'topic_trends', COLUMNS('publication_month|topic')::VARCHAR FROM ${topic_trends})
        UNPIVOT INCLUDE NULLS (cell FOR name IN (publication_month, topic))
    UNION ALL SELECT 'silver_venues', 'venue_id', venue_id FROM ${silver_venues}
    UNION ALL SELECT 'publisher_stats', 'publisher', publisher FROM ${publisher_stats}
    UNION ALL SELECT 'citation_metrics', 'paper_count', paper_count::VARCHAR FROM ${citation_metrics}
),
columns_checked (table_name, required, identifying) AS (VALUES
    ('raw_works', ['source_record_key', 'raw_payload'], ['source_record_key', 'doi']),
    ('silver_works', ['source_record_key', 'doi', 'title', 'published_date'], ['source_record_key', 'doi']),
    ('silver_authors', ['author_record_id', 'source_record_key'], ['author_record_id']),
    ('silver_venues', ['venue_id'], ['venue_id']),
    ('quarantine_works', ['source_record_key', 'quarantine_reason'], ['source_record_key']),
    ('papers_by_month', ['publication_month', 'paper_count'], ['publication_month']),
    ('publisher_stats', ['publisher'], ['publisher']),
    ('citation_metrics', ['paper_count'], []),
    ('topic_trends', ['publication_month', 'topic'], [])
),
tallies AS (SELECT table_name, name, cell, count(*) AS copies FROM cells GROUP BY ALL),
results (table_name, check_name, failures) AS (
    SELECT table_name, 'not_null:' || name, ifnull(sum(copies) FILTER (cell IS NULL), 0)::BIGINT
    FROM (SELECT table_name, unnest(required) AS name FROM columns_checked)
    LEFT JOIN tallies USING (table_name, name)
    GROUP BY ALL
    UNION ALL
    SELECT table_name, 'unique:' || name, count(cell) FILTER (copies > 1)
    FROM (SELECT table_name, unnest(identifying) AS name FROM columns_checked)
    LEFT JOIN tallies USING (table_name, name)
    GROUP BY ALL
    UNION ALL
    SELECT 'silver_authors', 'relationships:source_record_key', count(*)
    FROM authorships ANTI JOIN works USING (source_record_key)
    UNION ALL
    SELECT 'papers_by_month', 'nonnegative:metrics', count(*)
    FROM months WHERE least(paper_count, total_citations, average_citations) < 0
    UNION ALL
    SELECT 'silver_works', 'not_future:published_date', count(*) FROM ${check_not_future}
)
SELECT *, failures = 0 AS passed FROM results
