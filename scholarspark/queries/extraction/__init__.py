"""Queries that filter source lines and project their fields."""

from pyspark.sql import DataFrame, SparkSession

from scholarspark.operators import extract, flatten, payloads
from scholarspark.operators.extract import DEFAULT_MAX_RECORDS, Scope
from scholarspark.operators.marks import with_watermarks
from scholarspark.plans.ingest import get_start_position
from scholarspark.queries.common import (
    create_warehouse,
    read_source_items,
    read_source_lines,
)
from scholarspark.schemas import KEY
from scholarspark.sources.catalog import WATERMARKS
from scholarspark.sources.tables import read_table


def extract_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each source record to the requested JSON fields, dropping abstracts and other extra fields."""
    projected = payloads.project_json_fields(read_source_lines(spark, sf_dir))
    return projected.select("line_id", "kept_fields", "dropped_count", "item_json")


def extract_type_window(
    spark: SparkSession, sf_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return journal articles published within the scope's date range."""
    articles = extract.filter_by_type_and_date(
        extract.parse_typed_items(read_source_lines(spark, sf_dir)), scope
    )
    return articles.select("line_id", "batch_id", "published_date")


def extract_title_search(
    spark: SparkSession, sf_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return records whose title contains any search word, flagging full-phrase matches."""
    works = flatten.with_clean_text(
        read_source_items(spark, sf_dir, flatten.TEXT_FIELDS)
    )
    matches = extract.search_titles(works, scope.search_text)
    return matches.select("line_id", "title", "matched_words", "has_phrase")


def extract_since_mark(
    spark: SparkSession, sf_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return lines indexed at or after the scope's saved watermark, or all lines if it has none."""
    watermark = get_start_position(
        create_warehouse(spark, sf_dir, WATERMARKS), scope
    ).mark_used
    recent = extract.filter_indexed_since(
        extract.parse_typed_items(read_source_lines(spark, sf_dir)), watermark
    )
    return recent.select("line_id", "batch_id", "indexed_at")


def extract_oldest_n(
    spark: SparkSession, sf_dir: str, max_records: int = DEFAULT_MAX_RECORDS
) -> DataFrame:
    """Return the earliest-indexed lines across the source, which a run capped by ``max_records`` loads first."""
    works = flatten.flatten_lines(read_source_lines(spark, sf_dir)).select(
        "line_id", KEY, "indexed_at"
    )
    return extract.take_oldest_indexed(works, max_records)


def _read_scopes_with_watermarks(spark: SparkSession, sf_dir: str) -> DataFrame:
    return with_watermarks(
        read_table(spark, sf_dir, "extract_scopes"),
        read_table(spark, sf_dir, "extract_state"),
    )


def scoped_mark_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each extraction scope's saved watermark and whether its next run is full or incremental."""
    return _read_scopes_with_watermarks(spark, sf_dir).select(
        "scope_id", "state_key", "saved_mark", "mark_used", "mode"
    )


def extract_all_scopes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the records each scope would fetch, using its own search text, date range and watermark."""
    return extract.fetch_for_scopes(
        read_source_lines(spark, sf_dir), _read_scopes_with_watermarks(spark, sf_dir)
    )
