SELECT topic, publication_year, (row_number() OVER best_first)::INTEGER AS citation_rank,
       source_record_key, title, citation_count
FROM ${work_topics}
WINDOW best_first AS (PARTITION BY topic, publication_year ORDER BY citation_count DESC, source_record_key)
QUALIFY citation_rank <= 5
