"""Traverse pagination cursor chains, where each page has at most one successor within its batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    inline,
    isnotnull,
    lit,
    nullifzero,
    struct,
    when,
    zeroifnull,
)

from scholarspark.operators.frames import join_summary
from scholarspark.runtime.scratch import ScratchSpace, materialize

# Batches with at most this many pages are collected into a single row for traversal.
MAX_PAGES_IN_ROW = 200


def with_steps(
    pages: DataFrame, start_cursor: str, max_pages_in_row: int = MAX_PAGES_IN_ROW
) -> DataFrame:
    """Add ``step``, the zero-based position in the ``successor`` chain from ``start_cursor``; null if unreachable.

    ``pages`` has one row per ``batch_id`` and ``cursor`` and is read several times, so it should be materialized.
    """
    page_counts = pages.groupBy("batch_id").agg(count("*").alias("_pages"))
    [max_page_count] = page_counts.agg(zeroifnull(F.max("_pages"))).first()
    if max_page_count <= max_pages_in_row:
        return _traverse_in_row(pages, start_cursor)
    pages_with_counts = join_summary(pages, page_counts, ["batch_id"])
    fits_in_row = col("_pages") <= max_pages_in_row
    small_batches, large_batches = (
        pages_with_counts.filter(condition).drop("_pages")
        for condition in (fits_in_row, ~fits_in_row)
    )
    return _traverse_in_row(small_batches, start_cursor).unionByName(
        _traverse_by_pointer_doubling(large_batches, start_cursor, max_page_count)
    )


def _traverse_in_row(pages: DataFrame, start_cursor: str) -> DataFrame:
    def append_successor(visited: Column, _: Column) -> Column:
        current_cursor = element_at(visited, -1)
        return array_union(
            visited,
            F.filter("pages", lambda page: page["cursor"] == current_cursor)[
                "successor"
            ],
        )

    return (
        pages.groupBy("batch_id")
        .agg(collect_list(struct(*pages.columns)).alias("pages"))
        .withColumn(
            "walked",
            array_compact(aggregate("pages", lit([start_cursor]), append_successor)),
        )
        .select(inline("pages"), "walked")
        .withColumn("step", nullifzero(array_position("walked", col("cursor"))) - 1)
        .drop("walked")
    )


def _traverse_by_pointer_doubling(
    pages: DataFrame, start_cursor: str, max_page_count: int
) -> DataFrame:
    """Add ``step``. After k iterations each ``jump`` spans 2**k pages and each chain's first 2**k are numbered."""
    page_keys = ["batch_id", "cursor"]
    with ScratchSpace(pages.sparkSession, "chains") as scratch:
        initial_step = when(col("cursor") == start_cursor, 0).cast("long")
        state = scratch.store(
            pages.select(
                *page_keys, col("successor").alias("jump"), initial_step.alias("step")
            )
        )
        for iteration in range((max_page_count - 1).bit_length()):
            by_jump_target = state.filter(isnotnull("step")).groupBy(
                "batch_id", col("jump").alias("cursor")
            )
            target_steps = by_jump_target.agg(
                (F.min("step") + 2**iteration).alias("landed")
            )
            next_jumps = state.select(
                "batch_id",
                col("cursor").alias("jump"),
                col("jump").alias("double_jump"),
            )
            state = scratch.store(
                state.join(target_steps, page_keys, "left")
                .join(next_jumps, ["batch_id", "jump"], "left")
                .select(
                    *page_keys,
                    col("double_jump").alias("jump"),
                    coalesce("step", "landed").alias("step")
                )
            )
        return materialize(pages.join(state.drop("jump"), page_keys), "reached-pages")
