"""High watermarks for incremental extraction, based on the source's indexed timestamp.

A watermark is where the next run starts reading. Unlike an event-time watermark, it never drops data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, current_timestamp, lit, when

from scholarspark.functions.text import build_composite_key, build_hash_key
from scholarspark.functions.times import iso_text, parse_instant
from scholarspark.operators.upsert import get_latest_per_key

# A scope's state key is this prefix followed by this many hex digits of a hash.
STATE_KEY_PREFIX = "indexed_at:"
STATE_KEY_DIGITS = 16


def state_key() -> Column:
    """Build a scope's state key from its search text and date range, so each search has its own watermark."""
    composite_key = build_composite_key(
        col("search_text"), col("from_pub_date"), col("until_pub_date")
    )
    return build_hash_key(STATE_KEY_PREFIX, composite_key, STATE_KEY_DIGITS)


def _saved_watermarks(state: DataFrame, output_column: str) -> DataFrame:
    return state.select(
        "state_key", parse_instant(col("state_value")).alias(output_column)
    )


def with_watermarks(scopes: DataFrame, state: DataFrame) -> DataFrame:
    """Add each scope's ``state_key``, ``saved_mark``, ``mark_used`` and ``mode``.

    An unparseable watermark is treated as missing, and a full refresh ignores the saved watermark.
    """
    return (
        scopes.withColumn("state_key", state_key())
        .join(_saved_watermarks(state, "saved_mark"), "state_key", "left")
        .withColumn("mark_used", when(~col("full_refresh"), col("saved_mark")))
        .withColumn(
            "mode", when(col("mark_used").isNull(), "full").otherwise("incremental")
        )
    )


def compute_watermark_changes(
    deliveries: DataFrame, scopes: DataFrame, state: DataFrame
) -> DataFrame:
    """Return each state key's watermark before and after applying the delivered batches in ``batch_id`` order.

    A batch sets the watermark to its maximum ``indexed_at`` even if that is earlier than the saved value,
    which lets a capped backfill resume. A batch with no ``indexed_at`` values leaves it unchanged.
    """
    batch_watermarks = (
        deliveries.filter(col("indexed_at").isNotNull())
        .groupBy("scope_id", col("batch_id").alias("set_by_batch"))
        .agg(F.max("indexed_at").alias("new_mark"))
        .join(scopes.select("scope_id", state_key().alias("state_key")), "scope_id")
    )
    latest_watermarks = get_latest_per_key(
        batch_watermarks, ["state_key"], ["set_by_batch", "new_mark"]
    )
    return (
        _saved_watermarks(state, "old_mark")
        .join(latest_watermarks, "state_key", "full")
        .select(
            "state_key",
            "old_mark",
            coalesce("new_mark", "old_mark").alias("new_mark"),
            "set_by_batch",
            coalesce(col("new_mark") < col("old_mark"), lit(False)).alias("moved_back"),
        )
    )


def build_state_updates(changes: DataFrame) -> DataFrame:
    """Build state table rows from ``compute_watermark_changes`` output, one for each key set by a batch."""
    return changes.filter(col("set_by_batch").isNotNull()).select(
        "state_key",
        iso_text("new_mark").alias("state_value"),
        current_timestamp().alias("updated_at"),
    )
