SELECT (SELECT count(*) FROM raw_works) AS bronze_records,
       sizes['silver_works'] AS silver_valid_works,
       sizes['quarantine_works'] AS quarantined_records,
       sizes['silver_authors'] AS silver_authors,
       sizes['papers_by_month'] AS gold_month_rows,
       sizes['topic_trends'] AS gold_topic_month_rows
FROM (SELECT map_from_entries(list((table_name, row_count))) AS sizes FROM ${materialize_layers})
