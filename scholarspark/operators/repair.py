"""Repair stored Bronze rows by reapplying the flattening rules to their raw payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, struct, when

from scholarspark import schemas
from scholarspark.operators.flatten import flatten_lines
from scholarspark.runtime.scratch import materialize
from scholarspark.schemas import KEY

MERGED = "merged"

_DERIVED_COLUMNS = [
    name for name in schemas.FLAT_WORK.names if name not in (KEY, "raw_payload")
]


def reflatten(bronze: DataFrame) -> DataFrame:
    """Return each row as a ``stored`` struct, with the ``new_key`` and ``new`` values derived from its payload.

    Rows whose payload is not ``readable`` keep their existing key and values.
    """
    lines = bronze.select(
        struct("*").alias("stored"), col("raw_payload").alias("payload")
    )
    is_readable = col("key_kind") != "unreadable"
    stored = col("stored")
    new_values = {
        name: when(is_readable, col(name)).otherwise(stored[name]).alias(name)
        for name in [KEY, *_DERIVED_COLUMNS]
    }
    return flatten_lines(lines, "key_kind").select(
        stored,
        is_readable.alias("readable"),
        new_values.pop(KEY).alias("new_key"),
        struct(*new_values.values()).alias("new"),
    )


def with_repair_actions(reflattened: DataFrame) -> DataFrame:
    """Add ``changed_columns`` and the ``action``: merged, unreadable, rekeyed, corrected or unchanged.

    When rows resolve to the same key, the most recently ingested one survives; ties go to the greatest stored key.
    """
    stored, new = col("stored"), col("new")
    latest_key = F.max(struct(stored.ingested_at, stored[KEY].alias("key")))["key"]
    survivors = reflattened.groupBy("new_key").agg(
        latest_key.alias("survivor"), count("*").alias("rows")
    )
    changed_columns = (
        when(~new[name].eqNullSafe(stored[name]), name) for name in _DERIVED_COLUMNS
    )
    action = (
        when(stored[KEY] != col("survivor"), MERGED)
        .when(~col("readable"), "unreadable")
        .when(col("new_key") != stored[KEY], "rekeyed")
        .when(col("changed_columns") != "", "corrected")
        .otherwise("unchanged")
    )
    # Materialize the few duplicate keys so Spark knows their size and can broadcast them instead of shuffling all rows.
    duplicate_keys = materialize(
        survivors.filter("rows > 1").drop("rows"), "contested-keys"
    )
    joined = reflattened.join(duplicate_keys, "new_key", "left")
    return joined.withColumn(
        "changed_columns", concat_ws(",", *changed_columns)
    ).withColumn("action", action)


def select_repaired_rows(repair_actions: DataFrame) -> DataFrame:
    """Return the survivors of ``with_repair_actions`` as Bronze rows, preserving payloads and ingestion metadata."""
    survivors = repair_actions.filter(col("action") != MERGED).select(
        "stored.*", "new_key", "new"
    )
    new_values = {KEY: col("new_key")} | {
        name: col("new")[name] for name in _DERIVED_COLUMNS
    }
    return survivors.withColumns(new_values).drop("new_key", "new")


def select_merged_rows(repair_actions: DataFrame) -> DataFrame:
    """Return the merged duplicates from ``with_repair_actions`` as stored, with the target key in ``merged_into``."""
    return repair_actions.filter(col("action") == MERGED).select(
        "stored.*", col("new_key").alias("merged_into")
    )
