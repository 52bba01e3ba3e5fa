"""Top-k selection that also scales to results too large for a single task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from scholarspark.runtime.scratch import ScratchSpace, materialize

# Spark's built-in top-k finishes in a single task, which works well up to about this many rows.
MAX_ROWS_IN_ONE_TASK = 1_000
# That task merges results from at most this many task groups, regardless of the number of scan tasks.
_TASK_GROUPS = 256
# ``monotonically_increasing_id`` stores the row offset in this many low bits, below the partition id.
_ROW_BITS = 33


def take_ordered(
    df: DataFrame,
    order: Column,
    count: int,
    max_in_one_task: int = MAX_ROWS_IN_ONE_TASK,
) -> DataFrame:
    """Return exactly the first ``count`` rows by ``order``, or all rows if there are fewer.

    For a small count, top-k is applied per task, then per task group, and finally in a single task.
    For a large count, the rows are range-partitioned, sorted and materialized. The partition sizes then
    determine the cutoff partition and row offset.
    """
    if count <= max_in_one_task:
        grouped = df.withColumn("_group", spark_partition_id() % _TASK_GROUPS)
        ranked = grouped.withColumn(
            "_rank", row_number().over(Window.partitionBy("_group").orderBy(order))
        )
        return (
            ranked.filter(col("_rank") <= count)
            .drop("_group", "_rank")
            .orderBy(order)
            .limit(count)
        )
    with ScratchSpace(df.sparkSession, "unsorted") as scratch:
        sorted_df = (
            scratch.store(df)
            .orderBy(order)
            .withColumn("_place", monotonically_increasing_id())
        )
        sorted_df = materialize(sorted_df, "sorted")
    remaining = count
    for partition_id, size in sorted(
        sorted_df.groupBy(shiftright("_place", _ROW_BITS)).count().collect()
    ):
        if remaining <= size:
            return sorted_df.filter(
                col("_place") < (partition_id << _ROW_BITS) + remaining
            ).drop("_place")
        remaining -= size
    return sorted_df.drop("_place")
