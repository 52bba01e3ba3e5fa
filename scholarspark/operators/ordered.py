"""Previous value, next value and running total over groups that may be too long for one task.

A window sends each whole group to one task. Here a long group is cut into slices of consecutive
rows. Each slice is summarized, a window over the few summaries finds what every slice inherits from
its neighbours, and that value enters the slice as one extra row.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    desc,
    from_json,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from scholarspark.operators.frames import union_by_name

ROWS_PER_SLICE = 20_000
# Bounds on what is measured and shipped in a plan. Beyond them tasks get longer; results stay exact.
_MAX_SLICES = 20_000
_MAX_LARGE_GROUPS = 10_000
_TEXT_SLICES = 256


def quantile_slice_id(
    rows: DataFrame, position: str, row_count: int, rows_per_slice: int = ROWS_PER_SLICE
) -> Column:
    """A slice number that rises with the integer ``position`` and cuts ``rows`` at its quantiles."""
    slices = min(math.ceil(row_count / rows_per_slice), _MAX_SLICES)
    shares = [n / slices for n in range(1, slices)]
    bounds = (
        sorted(set(rows.approxQuantile(position, shares, 0.25 / slices)))
        if shares
        else []
    )
    return _search_sorted_bounds(position, bounds, "double")


def text_slice_id(rows: DataFrame, column: str) -> Column:
    """A slice number that rises with a text column, null first, and cuts its distinct values at a random few.

    Unlike a prefix, it divides them evenly whatever they have in common.
    """
    drawn = (
        rows.select(column)
        .dropna()
        .distinct()
        .orderBy(xxhash64(column))
        .take(_TEXT_SLICES)
    )
    return _search_sorted_bounds(column, sorted(text for (text,) in drawn), "string")


def _search_sorted_bounds(column: str, bounds: list, bound_type: str) -> Column:
    bound_list = from_json(lit(json.dumps(bounds)), f"array<{bound_type}>")
    steps = lit([2**power for power in reversed(range(len(bounds).bit_length() + 1))])

    def binary_search(passed: Column, step: Column) -> Column:
        return when(
            get(bound_list, passed + step - 1) <= col(column), passed + step
        ).otherwise(passed)

    return aggregate(steps, lit(0), binary_search)


@dataclass(frozen=True)
class SlicedWindow:
    """Rows grouped by ``keys`` and sorted by ``order``, which must be free of ties within a group.

    ``slice_id`` never falls along the order. It is null for a group that stays in one piece, and
    ``None`` if all do.
    """

    keys: Sequence[str]
    order: Sequence[str]
    slice_id: Column | None

    @classmethod
    def measured(
        cls,
        rows: DataFrame,
        key: str,
        position: str,
        rows_per_slice: int = ROWS_PER_SLICE,
    ) -> Self:
        """Order each key by ``position`` (null first), slicing the keys that are long in ``rows``."""
        group = xxhash64(key)
        sizes = rows.groupBy(group.alias("group")).agg(count("*").alias("size"))
        long_groups = (
            sizes.filter(col("size") > rows_per_slice)
            .orderBy(desc("size"))
            .take(_MAX_LARGE_GROUPS)
        )
        if not long_groups:
            return cls([key], [position], None)
        is_long = group.isin([found.group for found in long_groups])
        long_rows = sum(found.size for found in long_groups)
        slice_id = quantile_slice_id(
            rows.filter(is_long), position, long_rows, rows_per_slice
        )
        return cls([key], [position], when(is_long, slice_id))

    def with_previous(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the value of the row before; null for a group's first row."""
        last = max_by("_value", struct(*self.order))
        return self._scan(
            rows, name, value, last, lambda window: lag("_value").over(window)
        )

    def with_next(self, rows: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the value of the row after; null for a group's last row."""
        first = min_by("_value", struct(*self.order))
        return self._scan(
            rows, name, value, first, lambda window: lead("_value").over(window), side=1
        )

    def with_total_before(
        self, rows: DataFrame, name: str, amount: Column
    ) -> DataFrame:
        """Add the sum of the amount over all earlier rows of the group."""

        def total_before(window: WindowSpec) -> Column:
            return coalesce(
                F.sum("_value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
                lit(0),
            )

        return self._scan(rows, name, amount, F.sum("_value"), total_before)

    def with_greatest_before(
        self, rows: DataFrame, name: str, value: Column
    ) -> DataFrame:
        """Add the greatest value of all earlier rows of the group; null if they have none."""

        def greatest_before(window: WindowSpec) -> Column:
            return F.max("_value").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        return self._scan(rows, name, value, F.max("_value"), greatest_before)

    def _scan(
        self,
        rows: DataFrame,
        name: str,
        value: Column,
        slice_summary: Column,
        over: Callable[[WindowSpec], Column],
        side: int = -1,
    ) -> DataFrame:
        """Apply a window function to ``value``; the inherited row sorts on ``side`` of its slice."""
        rows = rows.withColumn("_value", value)
        if self.slice_id is None:
            return rows.withColumn(
                name, over(Window.partitionBy(*self.keys).orderBy(*self.order))
            ).drop("_value")

        rows = rows.withColumns({"_slice": self.slice_id, "_side": lit(0)})
        inherited = (
            rows.filter(col("_slice").isNotNull())
            .groupBy(*self.keys, "_slice")
            .agg(slice_summary.alias("_value"))
            .withColumns(
                {
                    "_value": over(Window.partitionBy(*self.keys).orderBy("_slice")),
                    "_side": lit(side),
                }
            )
        )
        within_slice = Window.partitionBy(*self.keys, "_slice").orderBy(
            "_side", *self.order
        )
        scanned = union_by_name(rows, inherited).withColumn(name, over(within_slice))
        return scanned.filter(col("_side") == 0).drop("_value", "_slice", "_side")
