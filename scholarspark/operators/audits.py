"""Ingestion audits: ledger reconciliation, concurrent runs, late-arriving records and stalled watermarks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    least,
    lit,
    lower,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from scholarspark.functions.numbers import floor_divide
from scholarspark.functions.times import seconds_between, utc_date
from scholarspark.operators.extract import DEFAULT_MAX_RECORDS
from scholarspark.operators.frames import join_summary
from scholarspark.operators.gold import publication_month
from scholarspark.operators.intervals import find_overlapping_pairs
from scholarspark.operators.ledger import COUNT_COLUMNS, SUCCESS
from scholarspark.operators.ordered import SlicedWindow, text_slice_id
from scholarspark.operators.validation import is_valid
from scholarspark.schemas import KEY

_SECONDS_PER_DAY = 86_400


def reconcile_ledger(bronze: DataFrame, ledger: DataFrame, today: date) -> DataFrame:
    """Reconcile each batch's Bronze rows with its ledger entry and report the first matching ``finding``.

    In priority order, the findings are ``unlogged``, ``rows_without_success``, ``count_mismatch`` and ``ok``.
    Having fewer rows than were fetched is not a mismatch, because later loads replace rows.
    """
    bronze_counts = bronze.groupBy("batch_id").agg(
        count("*").alias("bronze_records"),
        count_if(is_valid(today)).alias("valid_records"),
    )
    row_count = col("bronze_records")
    fetched, inserted, updated = map(zeroifnull, COUNT_COLUMNS)
    finding = (
        when(isnull("status"), "unlogged")
        .when((row_count > 0) & (col("status") != SUCCESS), "rows_without_success")
        .when((fetched != inserted + updated) | (fetched < row_count), "count_mismatch")
        .otherwise("ok")
    )
    return (
        ledger.join(bronze_counts, "batch_id", "full")
        .fillna(0, ["bronze_records", "valid_records"])
        .select(
            "batch_id",
            "status",
            "fetched_count",
            row_count,
            "valid_records",
            (row_count - col("valid_records")).alias("quarantined_records"),
            finding.alias("finding"),
        )
    )


def find_overlapping_runs(ledger: DataFrame) -> DataFrame:
    """Return pairs of completed runs that overlapped in time, violating the single-writer rule."""
    runs = ledger.select(
        "batch_id",
        unix_micros("started_at").alias("start"),
        unix_micros("completed_at").alias("end"),
        lower("search_text").alias("search"),
    )
    return find_overlapping_pairs(runs, "batch_id").select(
        col("first.batch_id").alias("first_batch_id"),
        col("second.batch_id").alias("second_batch_id"),
        (least("first.end", "second.end") - col("second.start")).alias(
            "overlap_micros"
        ),
        coalesce(col("first.search") == col("second.search"), lit(False)).alias(
            "same_search"
        ),
    )


def count_late_records(deliveries: DataFrame) -> DataFrame:
    """Count rows indexed after, at and before the watermark, and rows with no timestamp, per scope and batch.

    The watermark (``prior_mark``) is the maximum ``indexed_at`` across the scope's earlier batches. An
    incremental run misses rows older than the watermark.
    """
    keys = ["scope_id", "batch_id"]
    batch_window = SlicedWindow(
        ["scope_id"], ["batch_id"], text_slice_id(deliveries, "batch_id")
    )
    latest_per_batch = deliveries.groupBy(*keys).agg(
        F.max("indexed_at").alias("newest")
    )
    watermarks = batch_window.with_greatest_before(
        latest_per_batch, "prior_mark", col("newest")
    ).drop("newest")
    indexed_at = col("indexed_at")
    watermark = col("prior_mark")
    is_late = indexed_at < watermark
    return (
        join_summary(deliveries, watermarks, keys)
        .groupBy(*keys, watermark)
        .agg(
            count_if(
                indexed_at.isNotNull() & (watermark.isNull() | (indexed_at > watermark))
            ).alias("fresh_rows"),
            count_if(indexed_at == watermark).alias("boundary_rows"),
            count_if(is_late).alias("late_rows"),
            count_if(indexed_at.isNull()).alias("undated_rows"),
            count_distinct(when(is_late, col(KEY))).alias("late_works"),
            F.max(when(is_late, seconds_between(indexed_at, watermark))).alias(
                "max_lateness_seconds"
            ),
        )
    )


def find_timestamp_ties(
    bronze: DataFrame, max_records: int = DEFAULT_MAX_RECORDS
) -> DataFrame:
    """Find ``indexed_at`` seconds shared by multiple works. A capped run ``stalls`` on ``max_records`` or more.

    ``works_before`` counts the works indexed in all earlier seconds, giving the tie's offset within a backfill.
    """
    second = col("second")
    work_count = col("work_count")
    counts_per_second = (
        bronze.filter(col("indexed_at").isNotNull())
        .groupBy(unix_seconds("indexed_at").alias("second"))
        .agg(count("*").alias("work_count"))
    )
    day_sliced_window = SlicedWindow(
        [], ["second"], floor_divide(second, _SECONDS_PER_DAY)
    )
    return (
        day_sliced_window.with_total_before(
            counts_per_second, "works_before", work_count
        )
        .filter(work_count > 1)
        .select(
            timestamp_seconds(second).alias("indexed_second"),
            work_count,
            "works_before",
            (work_count >= max_records).alias("stalls"),
        )
    )


def index_activity(deliveries: DataFrame) -> DataFrame:
    """Aggregate delivery counts and maximum delay per scope and UTC indexing date. Also supports streaming input."""
    return (
        deliveries.filter(col("indexed_at").isNotNull())
        .groupBy("scope_id", utc_date("indexed_at").alias("indexed_day"))
        .agg(
            count("*").alias("deliveries"),
            count_if(isnull("doi")).alias("missing_doi_rows"),
            F.max("indexed_at").alias("latest_indexed_at"),
            F.max(seconds_between("indexed_at", "received_at")).alias(
                "max_delay_seconds"
            ),
        )
    )


def unvalidated_monthly_totals(bronze: DataFrame) -> DataFrame:
    """Compute monthly metrics over all dated Bronze rows, showing what Gold would report without quarantining."""
    return (
        bronze.filter(col("published_date").isNotNull())
        .groupBy(publication_month())
        .agg(
            count("*").alias("paper_count"),
            F.sum(zeroifnull("citation_count")).alias("total_citations"),
            (F.sum(zeroifnull("citation_count")) / count("*")).alias(
                "average_citations"
            ),
            count_if(col("citation_count") < 0).alias("negative_rows"),
        )
    )
