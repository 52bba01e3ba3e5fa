"""Column profiling: completeness and cardinality metrics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    length,
    lit,
    sha2,
    unhex,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, StructField, TimestampType

from scholarspark.functions.json_values import to_json_with_nulls
from scholarspark.functions.numbers import sum_where
from scholarspark.operators.frames import union_by_name

PROFILE_METRICS = ("row_count", "null_count", "empty_count", "distinct_values")

_DIGEST_BYTES = 32


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``PROFILE_METRICS`` per ``table_name`` and ``column_name`` for non-empty tables.

    Also returns ``repeated_values``, the number of non-null values that occur in more than one row.
    Each table is scanned once, and all values go through a single shuffle after map-side aggregation.
    Values are keyed by column index, which is much smaller to shuffle than the table and column names.
    """
    columns = [(table, name) for table, df in tables.items() for name in df.columns]
    unpivoted = (
        df.select(*map(_as_bytes, df.schema))
        .select(
            *(
                _comparison_key(name).alias(str(columns.index((table, name))))
                for name in df.columns
            )
        )
        .unpivot([], None, "column_no", "value")
        for table, df in tables.items()
    )
    column_no = col("column_no")
    value = col("value")
    value_counts = (
        union_by_name(*unpivoted)
        .withColumn("column_no", column_no.cast("int"))
        .groupBy(column_no, value)
        .count()
    )
    metrics = value_counts.groupBy(column_no).agg(
        F.sum("count").alias("row_count"),
        sum_where(value.isNull(), "count").alias("null_count"),
        sum_where(length(value) == 0, "count").alias("empty_count"),
        count(value).alias("distinct_values"),
        count_if(value.isNotNull() & (col("count") > 1)).alias("repeated_values"),
    )
    return metrics.select(
        lit([table for table, _ in columns])[column_no].alias("table_name"),
        lit([name for _, name in columns])[column_no].alias("column_name"),
        *PROFILE_METRICS,
        "repeated_values",
    )


def _as_bytes(field: StructField) -> Column:
    """Serialize a column to binary so that equal values have equal bytes and empty values have zero length."""
    value = col(field.name)
    if isinstance(field.dataType, ArrayType):
        value = when(array_size(value) == 0, "").otherwise(to_json_with_nulls(value))
    elif isinstance(field.dataType, TimestampType):
        value = unix_micros(value)
    return value.cast("string").cast("binary").alias(field.name)


def _comparison_key(name: str) -> Column:
    """Hash a value with SHA-256 unless it is shorter than a digest, so unhashed values cannot collide with digests."""
    value = col(name)
    return when(length(value) >= _DIGEST_BYTES, unhex(sha2(value, 256))).otherwise(
        value
    )
