"""General DataFrame helpers that avoid cross joins, skewed partitions and recomputation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, explode_outer, first


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into a single row; an empty DataFrame contributes nulls."""
    unioned = union_by_name(*summaries)
    return unioned.agg(
        *(first(name, ignorenulls=True).alias(name) for name in unioned.columns)
    )


def scalar_aggregate(rows: DataFrame, aggregate: Column) -> Column:
    """Return a whole-table aggregate as a scalar subquery."""
    return rows.agg(aggregate).scalar()


def broadcast_if_small(rows: DataFrame, max_rows: int = 10_000) -> DataFrame:
    """Add a broadcast hint if there are at most ``max_rows`` rows. Triggers a count and assumes narrow rows."""
    return broadcast(rows) if rows.limit(max_rows + 1).count() <= max_rows else rows


def join_summary(
    rows: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate with one row per key, tolerating skewed join keys.

    A plain join reuses the aggregate's partitioning, which prevents adaptive query execution (AQE) from
    splitting a skewed partition. Null-safe join keys force a separate shuffle on both sides, so AQE
    can broadcast the summary if it is small and split the skewed partition otherwise.
    """
    key_aliases = {key: f"_summary_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(summary.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def pushdown_barrier(value: Column) -> Column:
    """Block predicate pushdown so that downstream filters read the column instead of recomputing it.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference,
    which would parse the same JSON dozens of times. Filters on a generator's output are not pushed down.
    """
    return explode_outer(array(value))


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, so expensive derived columns are not recomputed."""
    return (
        rows.withColumn("_keep", pushdown_barrier(condition))
        .filter("_keep")
        .drop("_keep")
    )
