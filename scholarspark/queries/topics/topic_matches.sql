SELECT source_record_key, topic, keyword, publication_month, citation_count
FROM ${dated_works}
JOIN ${topic_dictionary} ON lower(title) LIKE '%' || lower(keyword) || '%'
