"""Expected result schemas for queries that have no reference SQL statement."""

RESULT_SCHEMAS = {
    "ingest_incremental": (
        "batch_id string, mode string, mark_used timestamp, fetched bigint, inserted bigint, updated bigint,"
        " bronze_records bigint, bronze_citations bigint, new_mark timestamp, raw_file string"
    ),
    "ingest_full_refresh": (
        "source_record_key string, doi string, title string, publisher string, venue string, published_date date,"
        " citation_count bigint, reference_count bigint, indexed_at timestamp, action string"
    ),
    "ingest_capped_runs": (
        "run_no int, mark_used timestamp, fetched bigint, inserted bigint, updated bigint, bronze_records bigint,"
        " new_mark timestamp"
    ),
    "ingest_resume_after_failure": (
        "attempt int, status string, mark_used timestamp, fetched bigint, inserted bigint, updated bigint,"
        " bronze_records bigint, saved_mark timestamp, error_message string"
    ),
    "ingest_response_pages": (
        "source_record_key string, doi string, title string, publisher string, venue string, work_type string,"
        " published_date date, citation_count bigint, reference_count bigint, author_count int, indexed_at timestamp,"
        " batch_id string, deliveries bigint"
    ),
    "ingest_complete_fetches": (
        "batch_id string, status string, fetched bigint, inserted bigint, updated bigint, failed_cursor string,"
        " error_message string, surviving_works bigint, surviving_citations bigint"
    ),
    "scheduled_ingest": (
        "scope_id bigint, state_key string, mark_used timestamp, fetched bigint, inserted bigint, updated bigint,"
        " dropped_members bigint, bronze_records bigint, bronze_citations bigint, saved_mark timestamp"
    ),
    "bronze_repair": "source_record_key string, new_key string, action string, changed_columns string",
    "raw_archive": (
        "batch_id string, line_count bigint, distinct_lines bigint, byte_count bigint, first_line_md5 string,"
        " last_line_md5 string"
    ),
    "archive_replay": (
        "source_record_key string, doi string, title string, publisher string, venue string, published_date date,"
        " citation_count bigint, indexed_at timestamp, payload_md5 string, batch_id string, first_batch_id string,"
        " deliveries bigint"
    ),
    "page_scan": "response_id bigint, item_position int, batch_id string, raw_doi string, item_json string",
    "page_cursor_walk": (
        "batch_id string, pages_read bigint, item_count bigint, stop_reason string, unreached_pages bigint,"
        " unusable_responses bigint"
    ),
    "extract_fields": "line_id bigint, kept_fields string, dropped_count int, item_json string",
    "extract_type_window": "line_id bigint, batch_id string, published_date date",
    "extract_title_search": "line_id bigint, title string, matched_words int, has_phrase boolean",
    "extract_since_mark": "line_id bigint, batch_id string, indexed_at timestamp",
    "extract_oldest_n": "line_id bigint, source_record_key string, indexed_at timestamp",
    "extract_all_scopes": (
        "scope_id bigint, line_id bigint, source_record_key string, published_date date, indexed_at timestamp,"
        " at_boundary boolean"
    ),
    "first_values": "line_id bigint, first_title string, first_venue string",
    "clean_text": "line_id bigint, title string, venue string, publisher string",
    "resolve_dates": "line_id bigint, date_source string, published_date date",
    "normalize_authors": "line_id bigint, author_position int, given_name string, family_name string, orcid string",
    "record_keys": "line_id bigint, doi string, source_record_key string, key_kind string",
    "typed_fields": "line_id bigint, citation_count bigint, reference_count bigint, indexed_at timestamp",
    "normalize_works": (
        "line_id bigint, source_record_key string, doi string, title string, publisher string, venue string,"
        " work_type string, published_date date, citation_count bigint, reference_count bigint,"
        " subjects array<string>, authors array<struct<given:string,family:string,orcid:string>>,"
        " indexed_at timestamp, source_url string, raw_payload string, subjects_json string, authors_json string"
    ),
    "json_columns": "line_id bigint, subjects_json string, authors_json string, raw_payload string",
    "payload_backfill": (
        "source_record_key string, online_date date, print_date date, print_lag_days int, affiliations array<string>"
    ),
    "warehouse_catalog": (
        "layer string, table_name string, column_name string, data_type string, row_count bigint, null_count bigint,"
        " empty_count bigint, distinct_values bigint, check_count bigint, failed_checks bigint"
    ),
    "metrics_report": (
        "bronze_records bigint, silver_valid_works bigint, quarantined_records bigint, silver_authors bigint,"
        " gold_month_rows bigint, gold_topic_month_rows bigint, window_from date, window_to date, paper_count bigint,"
        " total_citations bigint, average_citations double, median_citations double, maximum_citations bigint,"
        " cited_paper_percentage double,"
        " top_publishers array<struct<publisher:string,paper_count:bigint,total_citations:bigint>>,"
        " topic_totals array<struct<topic:string,paper_count:bigint>>, latest_batch_id string, latest_status string,"
        " latest_fetched_count bigint, latest_inserted_count bigint, latest_updated_count bigint,"
        " latest_completed_at timestamp, generated_at timestamp"
    ),
    "refresh_and_report": (
        "fetched bigint, inserted bigint, updated bigint, new_mark timestamp, bronze_records bigint,"
        " silver_valid_works bigint, quarantined_records bigint, silver_authors bigint, gold_month_rows bigint,"
        " gold_topic_month_rows bigint, failed_checks string, report_written boolean"
    ),
    "bootstrap_and_report": (
        "fetched bigint, bronze_records bigint, silver_valid_works bigint, quarantined_records bigint,"
        " silver_authors bigint, gold_month_rows bigint, gold_topic_month_rows bigint, window_from date,"
        " window_to date, total_citations bigint, median_citations double, leading_publisher string,"
        " failed_checks bigint, report_written boolean"
    ),
    "approx_citation_quantiles": (
        "publisher string, paper_count bigint, maximum_citations bigint, p50 bigint, p90 bigint, p99 bigint"
    ),
    "author_identity_groups": (
        "author_name string, authorships bigint, group_name string, group_names bigint, group_orcids bigint,"
        " is_ambiguous boolean"
    ),
    "approx_distinct_authors": "publisher string, publication_year int, authorships bigint, approx_persons bigint",
    "coauthor_components": "person string, component string, component_persons bigint, component_papers bigint",
    "author_influence_rank": "person string, paper_count bigint, score double",
    "coauthor_communities": (
        "person string, community string, community_persons bigint, community_papers bigint, internal_share double,"
        " leading_topics array<string>"
    ),
    "topic_classifier": (
        "source_record_key string, labelled_topic string, data_role string, predicted_topic string, confidence double"
    ),
    "cited_work_predictor": "source_record_key string, is_cited boolean, held_out boolean, cited_probability double",
    "semantic_topic_model": (
        "theme_id int, theme_words array<string>, publication_month date, paper_count bigint, paper_share double"
    ),
    "streaming_ingest": (
        "source_record_key string, doi string, title string, publisher string, venue string, published_date date,"
        " citation_count bigint, reference_count bigint, indexed_at timestamp, last_line_id bigint"
    ),
}
