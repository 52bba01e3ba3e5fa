"""An interval self-join that generates only overlapping pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from scholarspark.operators.ordered import (
    ROWS_PER_SLICE,
    SlicedWindow,
    quantile_slice_id,
)
from scholarspark.runtime.scratch import materialize

_PARTNERS_PER_ROW = 10_000


def find_overlapping_pairs(
    intervals: DataFrame, id_column: str, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Return pairs of overlapping ``[start, end)`` intervals as the structs ``first`` and ``second``.

    ``first`` has the earlier start, with ties broken by the lower id. Empty intervals are ignored.

    A sweep line indexes the intervals by start and counts the starts before each end. An interval's later
    matches then form a contiguous index range, retrieved with an equi-join. There are no candidate pairs to
    filter, so long intervals and dense regions cost only as much as the pairs they produce.
    """
    intervals = intervals.filter(col("end") > col("start"))
    endpoints = array(
        struct(col("start").alias("point"), lit(1).alias("opens")),
        struct(col("end").alias("point"), lit(0).alias("opens")),
    )
    events = intervals.select(
        id_column, struct("*").alias("interval"), inline(endpoints)
    )
    # At the same point, ends sort before starts, so adjacent intervals do not overlap.
    slice_id = quantile_slice_id(events, "point", events.count(), rows_per_slice)
    sweep_window = SlicedWindow([], ["point", "opens", id_column], slice_id)
    indexed = materialize(
        sweep_window.with_total_before(events, "started", col("opens"))
        .groupBy("interval")
        .agg(
            F.min("started").alias("number"),
            (F.max("started") - 1).alias("last_partner"),
        ),
        "numbered-intervals",
    )
    index = col("number")
    last_match = col("last_partner")
    block_start = col("block")
    matches = (
        indexed.filter(last_match > index)
        .withColumn(
            "block", explode(sequence(index + 1, last_match, lit(_PARTNERS_PER_ROW)))
        )
        .repartition(index, block_start)
        .select(
            col("interval").alias("first"),
            explode(
                sequence(
                    block_start, least(block_start + _PARTNERS_PER_ROW - 1, last_match)
                )
            ).alias("number"),
        )
    )
    return matches.join(
        indexed.select(index, col("interval").alias("second")), "number"
    ).drop("number")
