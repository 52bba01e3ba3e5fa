WITH cells AS (
    SELECT grouping(publication_year, publisher, topic)::INTEGER AS total_level, publication_year, publisher, topic,
           source_record_key, venue, citation_count
    FROM (
        SELECT w.*, ifnull(t.topic, 'Unmatched') AS topic
        FROM ${dated_works} w LEFT JOIN ${work_topics} t USING (source_record_key)
    )
    GROUP BY source_record_key, venue, citation_count, CUBE (publication_year, publisher, topic)
)
SELECT total_level, publication_year, publisher, topic, count(*) AS paper_count,
       sum(citation_count)::BIGINT AS total_citations, count(DISTINCT venue) AS venue_count
FROM cells
GROUP BY ALL
