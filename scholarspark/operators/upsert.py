"""Upsert by key, so that a repeated delivery updates a work instead of duplicating it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    isnull,
    lag,
    lit,
    max_by,
    row_number,
    zeroifnull,
)

from scholarspark import schemas
from scholarspark.functions.numbers import sum_where
from scholarspark.operators.frames import scalar_aggregate
from scholarspark.operators.ordered import SlicedWindow, text_slice_id
from scholarspark.schemas import KEY


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values. Nulls rank lowest.

    Spark applies the rank limit in every input task before the shuffle, so even a heavily skewed key
    shuffles only one row per task.
    """
    rank_window = Window.partitionBy(*keys).orderBy(*(desc(name) for name in order_by))
    return (
        df.withColumn("_rank", row_number().over(rank_window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def to_bronze_rows(deliveries: DataFrame) -> DataFrame:
    """Return the last-arriving record per key as a Bronze row, even if it is older, less complete or invalid."""
    latest = get_latest_per_key(deliveries, [KEY], ["arrival_id"])
    return latest.withColumnRenamed("received_at", "ingested_at").select(
        *schemas.RAW_WORKS.names
    )


def merge_deliveries(bronze: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the result of upserting the flattened deliveries into Bronze."""
    unchanged_rows = bronze.join(deliveries.select(KEY).distinct(), KEY, "left_anti")
    return unchanged_rows.unionByName(to_bronze_rows(deliveries))


def get_matching_bronze_rows(bronze: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the Bronze rows that the deliveries would replace.

    Filtering with a semi join first lets Spark broadcast a small load's keys and only scan Bronze,
    whereas a left outer join from the load would shuffle all of Bronze.
    """
    return bronze.join(deliveries.select(KEY).distinct(), KEY, "left_semi")


def line_count_aggregates(is_new: Column, count_column: str) -> list[Column]:
    """Return aggregate expressions that sum per-key line counts into ``fetched``, ``inserted`` and ``updated``."""
    return [
        zeroifnull(F.sum(count_column)).alias("fetched"),
        sum_where(is_new, count_column).alias("inserted"),
        sum_where(~is_new, count_column).alias("updated"),
    ]


def compute_load_counts(bronze: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Count ``fetched``, ``inserted`` and ``updated`` rows and ``new_keys`` per batch, loaded in ``batch_id`` order.

    A row is an update if its key existed before its batch began, so a new key that appears twice in one
    batch counts as two inserts and ``fetched`` always equals ``inserted`` plus ``updated``.
    """
    existing_keys = get_matching_bronze_rows(bronze, deliveries).select(
        KEY, lit(True).alias("known")
    )
    is_first_batch = col("batch_id") == F.min("batch_id").over(Window.partitionBy(KEY))
    is_new = col("is_new")
    return (
        deliveries.groupBy(KEY, "batch_id")
        .agg(count("*").alias("rows"))
        .join(existing_keys, KEY, "left")
        .withColumn("is_new", col("known").isNull() & is_first_batch)
        .groupBy("batch_id")
        .agg(*line_count_aggregates(is_new, "rows"), count_if(is_new).alias("new_keys"))
    )


def compute_load_metrics(
    bronze: DataFrame, works: DataFrame, order_by: str
) -> DataFrame:
    """Return ``compute_load_counts`` plus each batch's ``citation_change``, using each key's last row by ``order_by``."""
    citations = zeroifnull("citation_count")
    existing = get_matching_bronze_rows(bronze, works).select(
        KEY, citations.alias("stored")
    )
    previous_citations = coalesce(
        lag("citations").over(Window.partitionBy(KEY).orderBy("batch_id")), "stored"
    )
    is_new = isnull("before")
    delta = col("citations") - zeroifnull("before")
    return (
        works.groupBy(KEY, "batch_id")
        .agg(count("*").alias("rows"), max_by(citations, order_by).alias("citations"))
        .join(existing, KEY, "left")
        .withColumn("before", previous_citations)
        .groupBy("batch_id")
        .agg(
            *line_count_aggregates(is_new, "rows"),
            count_if(is_new).alias("new_keys"),
            F.sum(delta).alias("citation_change")
        )
    )


def compute_counts_with_bronze_size(
    bronze: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Return ``compute_load_counts`` plus the number of keys in Bronze after each batch."""
    counts = compute_load_counts(bronze, deliveries)
    batch_window = SlicedWindow([], ["batch_id"], text_slice_id(deliveries, "batch_id"))
    bronze_size = (
        scalar_aggregate(bronze, count("*")) + col("added_before") + col("new_keys")
    )
    running_totals = batch_window.with_total_before(
        counts, "added_before", col("new_keys")
    )
    return running_totals.withColumn("bronze_records", bronze_size).drop("added_before")
