"""Filter raw source lines for extraction by work type, publication date, title words and watermark."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    lower,
    size,
    struct,
)

from scholarspark.functions.text import words
from scholarspark.functions.times import timestamp_literal
from scholarspark.operators import flatten
from scholarspark.operators.frames import (
    broadcast_if_small,
    pushdown_barrier,
    filter_without_pushdown,
)
from scholarspark.operators.limits import take_ordered
from scholarspark.schemas import KEY

JOURNAL_ARTICLE = "journal-article"
DEFAULT_MAX_RECORDS = 100


@dataclass(frozen=True)
class Scope:
    """Search criteria for one extraction. Each scope has its own watermark."""

    search_text: str = "artificial intelligence"
    from_pub_date: date = date(2024, 1, 1)
    until_pub_date: date | None = None


def parse_typed_items(lines: DataFrame) -> DataFrame:
    """Parse the fields that can be read and filtered on without text cleaning."""
    items = flatten.parse_items(lines, flatten.KEY_FIELDS + flatten.TYPED_FIELDS)
    return flatten.with_typed_fields(flatten.with_publication_date(items))


def _published_between(start_date: Column, end_date: Column) -> Column:
    published_date = col("published_date")
    return (published_date >= start_date) & (
        end_date.isNull() | (published_date <= end_date)
    )


def filter_by_type_and_date(
    items: DataFrame, scope: Scope, work_type: str = JOURNAL_ARTICLE
) -> DataFrame:
    """Filter typed items by work type and the scope's publication date range (inclusive)."""
    in_date_range = _published_between(
        lit(scope.from_pub_date), lit(scope.until_pub_date)
    )
    return filter_without_pushdown(
        items, (col("work_type") == work_type) & in_date_range
    )


def filter_indexed_since(items: DataFrame, watermark: datetime | None) -> DataFrame:
    """Keep typed items indexed at or after the watermark. Rereading the boundary is safer than missing a record."""
    return (
        items
        if watermark is None
        else filter_without_pushdown(
            items, col("indexed_at") >= timestamp_literal(watermark)
        )
    )


def search_titles(
    works: DataFrame, search_text: str, *, whole_phrase: bool = False
) -> DataFrame:
    """Return works whose title contains any search word, or the full phrase if ``whole_phrase`` is set.

    Adds ``matched_words`` and ``has_phrase``. Matching is case-insensitive but accent-sensitive.
    """
    scored_works = works.withColumns(
        {
            "matched_words": size(
                array_intersect(words("title"), words(lit(search_text)))
            ),
            "has_phrase": lower("title").contains(lower(lit(search_text))),
        }
    )
    return filter_without_pushdown(
        scored_works, col("has_phrase") if whole_phrase else col("matched_words") > 0
    )


def _backlog_order() -> Column:
    return struct(isnull("indexed_at").alias("undated"), "indexed_at", KEY, "line_id")


def take_oldest_indexed(works: DataFrame, max_records: int) -> DataFrame:
    """Take the earliest-indexed works, so a limited run's watermark skips none. A limit below 1 returns no rows."""
    return take_ordered(works, _backlog_order(), max(max_records, 0))


def fetch(
    lines: DataFrame,
    scope: Scope,
    watermark: datetime | None,
    max_records: int | None = None,
) -> DataFrame:
    """Extract the lines for one run of the scope, returning ``payload``, key, ``indexed_at`` and ``fetch_order``.

    The cheap filters run first, so text cleaning only applies to lines that pass them.
    """
    recent_items = filter_indexed_since(
        filter_by_type_and_date(parse_typed_items(lines), scope), watermark
    )
    matches = flatten.with_record_key(
        search_titles(flatten.with_clean_text(recent_items), scope.search_text)
    )
    matches = matches.select("line_id", "payload", KEY, "indexed_at")
    sort_key = col("line_id")
    if max_records is not None:
        matches = take_oldest_indexed(matches, max_records)
        sort_key = _backlog_order()
    return matches.withColumn("fetch_order", sort_key).drop("line_id")


def fetch_for_scopes(
    lines: DataFrame,
    scopes_with_watermarks: DataFrame,
    work_type: str = JOURNAL_ARTICLE,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Match each scope from ``marks.with_watermarks`` to the lines it would fetch, in a single scan.

    Lines and scopes are equi-joined on title words. Only the lexicographically smallest shared word is
    kept as a match, so each pair appears once and no deduplication shuffle is needed.
    """
    articles = filter_without_pushdown(
        parse_typed_items(lines), col("work_type") == work_type
    )
    match_fields = struct(
        KEY,
        "published_date",
        "indexed_at",
        array_distinct(words("title")).alias("title_words"),
    )
    title_words = (
        flatten.with_record_key(flatten.with_clean_text(articles))
        .select("line_id", *carried, pushdown_barrier(match_fields).alias("facts"))
        .select("line_id", *carried, "facts.*")
        .withColumn("word", explode("title_words"))
    )
    tokenized_scopes = scopes_with_watermarks.withColumn(
        "search_words", array_distinct(words("search_text"))
    )
    search_words = broadcast_if_small(
        tokenized_scopes.withColumn("word", explode("search_words"))
    )
    watermark = col("mark_used")
    return (
        title_words.join(search_words, "word")
        .filter(
            col("word") == array_min(array_intersect("title_words", "search_words"))
        )
        .filter(_published_between(col("from_pub_date"), col("until_pub_date")))
        .filter(watermark.isNull() | (col("indexed_at") >= watermark))
        .withColumn("at_boundary", coalesce(col("indexed_at") == watermark, lit(False)))
        .select(
            "scope_id",
            "line_id",
            KEY,
            "published_date",
            "indexed_at",
            "at_boundary",
            *carried
        )
    )
