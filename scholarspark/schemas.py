"""Explicit schemas for all input and stored tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

KEY = "source_record_key"

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
TIMESTAMP = TimestampType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()


def struct(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``columns`` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema.fields]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


AUTHOR = struct(given=TEXT, family=TEXT, orcid=TEXT)

FLAT_WORK = struct(
    source_record_key=TEXT,
    doi=TEXT,
    title=TEXT,
    publisher=TEXT,
    venue=TEXT,
    work_type=TEXT,
    published_date=DATE,
    citation_count=LONG,
    reference_count=LONG,
    subjects=ArrayType(TEXT),
    authors=ArrayType(AUTHOR),
    indexed_at=TIMESTAMP,
    source_url=TEXT,
    raw_payload=TEXT,
)

# Source data.

WORK_LINES = struct(line_id=LONG, batch_id=TEXT, received_at=TIMESTAMP, payload=TEXT)

STAGED_WORKS = struct(
    struct(arrival_id=LONG, batch_id=TEXT, scope_id=LONG, received_at=TIMESTAMP),
    FLAT_WORK,
)

RESPONSE_PAGES = struct(
    response_id=LONG,
    batch_id=TEXT,
    request_cursor=TEXT,
    http_status=INT,
    fetched_at=TIMESTAMP,
    response_body=TEXT,
)

# Manually maintained reference tables.

DICTIONARY = struct(topic=TEXT, keyword=TEXT)

TOPIC_LABELS = struct(label_id=LONG, source_record_key=TEXT, topic=TEXT)

EXTRACT_SCOPES = struct(
    scope_id=LONG,
    search_text=TEXT,
    from_pub_date=DATE,
    until_pub_date=DATE,
    full_refresh=BOOLEAN,
)

# Operational state.

EXTRACT_STATE = struct(state_key=TEXT, state_value=TEXT, updated_at=TIMESTAMP)

_RUN_DETAILS = struct(
    search_text=TEXT,
    incremental_from=TEXT,
    fetched_count=LONG,
    inserted_count=LONG,
    updated_count=LONG,
    error_message=TEXT,
)

INGESTION_RUNS = struct(
    struct(batch_id=TEXT, started_at=TIMESTAMP, completed_at=TIMESTAMP, status=TEXT),
    _RUN_DETAILS,
)

RUN_EVENTS = struct(
    struct(run_event_id=LONG, batch_id=TEXT, status=TEXT, event_at=TIMESTAMP),
    _RUN_DETAILS,
)

RUN_STATES = struct(
    batch_id=TEXT,
    started_at=TIMESTAMP,
    completed_at=TIMESTAMP,
    final_status=TEXT,
    duration_micros=LONG,
    alert=TEXT,
)

INDEX_ACTIVITY = struct(
    scope_id=LONG,
    indexed_day=DATE,
    deliveries=LONG,
    missing_doi_rows=LONG,
    latest_indexed_at=TIMESTAMP,
    max_delay_seconds=LONG,
)

APPLIED_DELIVERIES = struct(arrival_id=LONG, source_record_key=TEXT)

LOADED_PAGES = struct(batch_id=TEXT, request_cursor=TEXT)

# Bronze, Silver and quarantine.

RAW_WORKS = struct(FLAT_WORK, ingested_at=TIMESTAMP, batch_id=TEXT)

BACKFILLED_WORKS = struct(
    RAW_WORKS,
    online_date=DATE,
    print_date=DATE,
    print_lag_days=INT,
    affiliations=ArrayType(TEXT),
)

QUARANTINE_WORKS = struct(RAW_WORKS, quarantine_reason=TEXT)

SILVER_WORKS = StructType(
    [field for field in RAW_WORKS.fields if field.name != "raw_payload"]
)

SILVER_AUTHORS = struct(
    author_record_id=TEXT,
    source_record_key=TEXT,
    author_position=INT,
    given_name=TEXT,
    family_name=TEXT,
    orcid=TEXT,
    full_name=TEXT,
)

SILVER_VENUES = struct(
    venue_id=TEXT,
    venue=TEXT,
    publisher=TEXT,
    paper_count=LONG,
    first_publication_date=DATE,
    latest_publication_date=DATE,
)

CITATION_HISTORY = struct(
    source_record_key=TEXT,
    version_no=INT,
    citation_count=LONG,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    is_current=BOOLEAN,
    batch_id=TEXT,
)

# Gold.

PAPERS_BY_MONTH = struct(
    publication_month=DATE,
    paper_count=LONG,
    total_citations=LONG,
    average_citations=DOUBLE,
)

TOPIC_TRENDS = struct(
    publication_month=DATE, topic=TEXT, paper_count=LONG, total_citations=LONG
)

PUBLISHER_STATS = struct(
    publisher=TEXT,
    paper_count=LONG,
    total_citations=LONG,
    average_citations=DOUBLE,
    venue_count=LONG,
)

CITATION_METRICS = struct(
    paper_count=LONG,
    total_citations=LONG,
    average_citations=DOUBLE,
    median_citations=DOUBLE,
    maximum_citations=LONG,
    cited_paper_percentage=DOUBLE,
)

PERSON_SKETCHES = struct(
    publisher=TEXT, publication_year=INT, authorships=LONG, sketch=BinaryType()
)
