"""Extract work items from saved metadata API responses and audit their cursor pagination."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from scholarspark.functions.json_source import parse_response_page
from scholarspark.functions.numbers import sum_where
from scholarspark.operators.chains import MAX_PAGES_IN_ROW, with_steps
from scholarspark.operators.frames import pushdown_barrier
from scholarspark.runtime.scratch import materialize

FIRST_CURSOR = "*"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response into ``items``, ``item_count``, ``next_cursor`` and a ``usable`` flag."""
    success_body = when(col("http_status") == 200, col("response_body"))
    parsed = responses.withColumn(
        "content", pushdown_barrier(parse_response_page(success_body))
    )
    cursor = col("request_cursor").alias("cursor")
    is_usable = isnotnull("content").alias("usable")
    return parsed.select("response_id", "batch_id", cursor, is_usable, "content.*")


def deduplicate_pages(parsed: DataFrame) -> DataFrame:
    """Keep the earliest saved usable response for each page in ``parse_responses`` output."""
    page_window = Window.partitionBy("batch_id", "cursor").orderBy("response_id")
    ranked = parsed.filter("usable").withColumn(
        "copy_no", row_number().over(page_window)
    )
    return ranked.filter("copy_no = 1").drop("copy_no")


def explode_items(pages: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode parsed pages into one row per work item, with its 1-based position and raw JSON."""
    items = pages.select("response_id", "batch_id", *extra_columns, inline("items"))
    return items.select(
        "response_id",
        "item_position",
        "batch_id",
        "raw_doi",
        "item_json",
        *extra_columns
    )


def extract_page_items(responses: DataFrame) -> DataFrame:
    """Extract items from saved responses, skipping failed requests, malformed bodies and duplicate pages."""
    return explode_items(deduplicate_pages(parse_responses(responses)))


def trace_cursor_chains(
    parsed: DataFrame, max_pages_in_row: int = MAX_PAGES_IN_ROW
) -> DataFrame:
    """Return the first usable ``page`` and its chain ``step`` per batch and cursor in ``parse_responses`` output."""
    page = struct("response_id", "item_count", "next_cursor")
    requests = (
        parsed.groupBy("batch_id", "cursor")
        .agg(
            F.min(when(col("usable"), page)).alias("page"),
            count_if(~col("usable")).alias("unusable"),
        )
        .withColumn(
            "successor", when(col("page.item_count") > 0, col("page.next_cursor"))
        )
    )
    return with_steps(materialize(requests, "requests"), FIRST_CURSOR, max_pages_in_row)


def summarize_cursor_chains(chains: DataFrame) -> DataFrame:
    """Aggregate ``trace_cursor_chains`` output per batch into ``audit_pagination`` metrics and any ``missing_cursor``."""
    item_count = col("page.item_count")
    has_page = isnotnull("page")
    is_reachable = isnotnull("step")
    was_read = is_reachable & has_page
    terminal_reason = F.max(
        when(
            was_read,
            when(item_count == 0, "empty_page").when(isnull("successor"), "no_cursor"),
        )
    )
    # Without a terminal page, the chain either requested one more cursor than it found pages, or has a cycle.
    next_cursor = when(was_read & (col("successor") != FIRST_CURSOR), col("successor"))
    has_missing_page = count_distinct(next_cursor) + 1 > count_if(was_read)
    last_cursor = coalesce(
        max_by("successor", when(was_read, col("step"))), lit(FIRST_CURSOR)
    )
    return chains.groupBy("batch_id").agg(
        count_if(was_read).alias("pages_read"),
        sum_where(was_read, item_count).alias("item_count"),
        coalesce(
            terminal_reason,
            when(has_missing_page, "missing_page").otherwise("repeated_cursor"),
        ).alias("stop_reason"),
        count_if(~is_reachable & has_page).alias("unreached_pages"),
        F.sum("unusable").alias("unusable_responses"),
        when(has_missing_page, last_cursor).alias("missing_cursor"),
    )


def audit_pagination(
    responses: DataFrame, max_pages_in_row: int = MAX_PAGES_IN_ROW
) -> DataFrame:
    """Report, per batch, the pages reachable from the first page, why pagination stopped and what was missed.

    The stop reason is one of ``missing_page``, ``empty_page``, ``no_cursor`` or ``repeated_cursor``.
    """
    return summarize_cursor_chains(
        trace_cursor_chains(parse_responses(responses), max_pages_in_row)
    ).drop("missing_cursor")
