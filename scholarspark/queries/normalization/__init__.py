"""Queries that normalize raw JSON into typed columns, as individual steps and end to end."""

from pyspark.sql import DataFrame, SparkSession

from scholarspark.operators import flatten, payloads
from scholarspark.operators.silver import explode_authors
from scholarspark.plans.maintenance import backfill_payload_columns
from scholarspark.queries.common import (
    create_warehouse,
    read_source_items,
    read_source_lines,
)
from scholarspark.schemas import KEY
from scholarspark.sources.catalog import BACKFILLED_WORKS, BRONZE


def first_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line's first raw title and venue, before any cleaning."""
    items = read_source_items(spark, sf_dir, flatten.TEXT_FIELDS)
    return flatten.with_first_values(items).select(
        "line_id", "first_title", "first_venue"
    )


def clean_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line's title, venue and publisher as plain text."""
    items = read_source_items(spark, sf_dir, flatten.TEXT_FIELDS)
    return flatten.with_clean_text(items).select(
        "line_id", "title", "venue", "publisher"
    )


def resolve_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line's publication date and the JSON field it came from."""
    items = read_source_items(spark, sf_dir, flatten.DATE_FIELDS)
    return flatten.with_publication_date(items).select(
        "line_id", "date_source", "published_date"
    )


def normalize_authors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode each line's authors in order, with cleaned names and the raw researcher ID."""
    return explode_authors(
        flatten.with_authors(read_source_items(spark, sf_dir, ["author"])), "line_id"
    )


def record_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line's stable key: its lowercased DOI, falling back to a hash of its descriptive fields."""
    normalized = flatten.with_clean_text(
        flatten.with_publication_date(
            read_source_items(spark, sf_dir, flatten.KEY_FIELDS)
        )
    )
    return flatten.with_record_key(normalized).select("line_id", "doi", KEY, "key_kind")


def typed_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each line's counts and indexed timestamp; malformed values become 0 or null instead of raising."""
    typed = flatten.with_typed_fields(
        read_source_items(spark, sf_dir, flatten.TYPED_FIELDS)
    )
    return typed.select("line_id", "citation_count", "reference_count", "indexed_at")


def normalize_works(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten each line into the Bronze columns, with its payload, subjects and authors as JSON strings."""
    return flatten.with_json_lists(
        flatten.flatten_lines(
            read_source_lines(spark, sf_dir).select("line_id", "payload")
        )
    )


def json_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each line's subjects, authors and payload as JSON strings, for consumers without array types."""
    return normalize_works(spark, sf_dir).select(
        "line_id", "subjects_json", "authors_json", "raw_payload"
    )


def payload_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the JSON fields in each batch, reporting their types and frequencies."""
    return payloads.profile_json_fields(read_source_lines(spark, sf_dir))


def payload_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill online date, print date, print lag and affiliations from stored payloads without refetching."""
    warehouse = create_warehouse(spark, sf_dir, BRONZE)
    backfill_payload_columns(warehouse)
    return warehouse.read(BACKFILLED_WORKS).select(
        KEY, "online_date", "print_date", "print_lag_days", "affiliations"
    )
