"""Mitigate data skew by detecting hot keys and redistributing their rows, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
    xxhash64,
)

from scholarspark.operators.frames import broadcast_if_small
from scholarspark.operators.ordered import SlicedWindow
from scholarspark.runtime.scratch import materialize

# Maximum number of rows that can share an id without being salted.
MAX_REPEATS = 4

_SLICE_BITS = 16


def split_hot_keys(
    df: DataFrame, key: Column, threshold: int, weight: Column | int = 1
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into regular rows and hot-key rows; the latter is ``None`` if there are no hot keys.

    A key is hot if the total ``weight`` of its rows exceeds ``threshold``. Null keys form their own group.
    """
    counts_df = df.groupBy(key.alias("crowded_key")).agg(
        F.sum(lit(weight)).alias("count")
    )
    hot_keys_df = counts_df.filter(col("count") > threshold)
    if hot_keys_df.isEmpty():
        return df, None
    hot_keys_df = broadcast_if_small(
        materialize(hot_keys_df.drop("count"), "crowded-keys")
    )
    condition = key.eqNullSafe(col("crowded_key"))
    return df.join(hot_keys_df, condition, "anti"), df.join(
        hot_keys_df, condition, "semi"
    )


def add_group_row_numbers(
    df: DataFrame, group_col: str, weight: Column | int = 1
) -> DataFrame:
    """Add a zero-based ``number`` per group in the current row order, without moving the group to one partition.

    Each row advances the count by ``weight``. Rows are materialized first so executor loss cannot renumber them.
    """
    indexed_df = materialize(
        df.withColumn("place", monotonically_increasing_id()), "numbered"
    )
    window = SlicedWindow([group_col], ["place"], shiftright("place", _SLICE_BITS))
    return window.with_total_before(indexed_df, "number", lit(weight)).drop("place")


def salt_duplicates(df: DataFrame, key: Column, hash_col: str) -> DataFrame:
    """Salt ``hash_col``, a hash whose inputs include ``key``, so that heavily duplicated rows get distinct values.

    The first copy keeps its original hash, and the salted values are deterministic across runs.
    """
    regular_df, hot_df = split_hot_keys(df, key, MAX_REPEATS)
    if hot_df is None:
        return df
    salted = when(col("number") == 0, col(hash_col)).otherwise(
        xxhash64(hash_col, "number")
    )
    return regular_df.unionByName(
        add_group_row_numbers(hot_df, hash_col)
        .withColumn(hash_col, salted)
        .drop("number")
    )
