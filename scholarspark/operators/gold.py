"""The Gold layer: monthly, publisher and citation aggregates over Silver works."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    count_distinct,
    desc,
    percentile,
    trunc,
    try_divide,
    when,
    year,
    zeroifnull,
)

from scholarspark.functions.numbers import sum_where, round_two_decimals
from scholarspark.operators.frames import union_by_name


def publication_month() -> Column:
    return trunc("published_date", "month").alias("publication_month")


def publication_year() -> Column:
    return year("published_date").alias("publication_year")


def paper_totals() -> list[Column]:
    """Return aggregate expressions for paper count and total citations."""
    return [
        count("*").alias("paper_count"),
        F.sum("citation_count").alias("total_citations"),
    ]


def average_citations() -> Column:
    return round_two_decimals(try_divide("total_citations", "paper_count")).alias(
        "average_citations"
    )


def monthly_totals(works: DataFrame) -> DataFrame:
    """Return unsorted paper and citation totals per month, omitting the average to keep the result additive."""
    return works.groupBy(publication_month()).agg(*paper_totals())


def papers_by_month(works: DataFrame) -> DataFrame:
    """Return paper and citation metrics for each month with papers, in chronological order."""
    return (
        monthly_totals(works)
        .select("*", average_citations())
        .orderBy("publication_month")
    )


def publisher_order() -> list[Column]:
    return [desc("paper_count"), desc("total_citations"), asc("publisher")]


def publisher_stats(works: DataFrame) -> DataFrame:
    """Return paper, citation and distinct venue counts per publisher, by descending paper count."""
    return (
        works.groupBy("publisher")
        .agg(*paper_totals(), count_distinct("venue").alias("venue_count"))
        .select(
            "publisher",
            "paper_count",
            "total_citations",
            average_citations(),
            "venue_count",
        )
        .orderBy(*publisher_order())
    )


def citation_metrics(works: DataFrame) -> DataFrame:
    """Summarize the citation distribution in one row. Empty input gives a count of 0 and nulls.

    All metrics, including the exact median, are computed from a histogram of citation counts. It stays small
    at any scale, because k distinct counts require at least k(k-1)/2 citations in total.
    """
    citations = col("citation_count")
    histogram = works.groupBy(citations).agg(count("*").alias("papers"))
    metrics = histogram.agg(
        zeroifnull(F.sum("papers")).alias("paper_count"),
        F.sum(citations * col("papers")).alias("total_citations"),
        percentile(citations, 0.5, col("papers")).alias("median_citations"),
        F.max(citations).alias("maximum_citations"),
        sum_where(citations > 0, "papers").alias("cited"),
    )
    return metrics.select(
        "paper_count",
        "total_citations",
        average_citations(),
        "median_citations",
        "maximum_citations",
        round_two_decimals(try_divide(col("cited") * 100, "paper_count")).alias(
            "cited_paper_percentage"
        ),
    )


def apply_aggregate_deltas(
    stored: DataFrame, added: DataFrame, retracted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update stored paper and citation totals by adding new versions and subtracting superseded ones.

    The result matches a full rebuild without reading unchanged works. Groups with no papers left are dropped.
    """
    metric_columns = ("paper_count", "total_citations")
    negated = retracted.withColumns({name: -col(name) for name in metric_columns})
    return (
        union_by_name(stored, added, negated)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
        .filter(col("paper_count") > 0)
    )


def find_changed_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the months whose paper or citation totals differ between two snapshots of the monthly table."""

    def suffix_metrics(snapshot: DataFrame, suffix: str) -> DataFrame:
        aliases = {
            "paper_count": f"papers_{suffix}",
            "total_citations": f"citations_{suffix}",
        }
        return snapshot.select("publication_month", *aliases).withColumnsRenamed(
            aliases
        )

    change_type = (
        when(col("papers_before") == 0, "added")
        .when(col("papers_after") == 0, "removed")
        .otherwise("restated")
    )
    metric_columns = [
        "papers_before",
        "papers_after",
        "citations_before",
        "citations_after",
    ]
    return (
        suffix_metrics(before, "before")
        .join(suffix_metrics(after, "after"), "publication_month", "full")
        .fillna(0, metric_columns)
        .filter("papers_before != papers_after OR citations_before != citations_after")
        .select("publication_month", change_type.alias("change_type"), *metric_columns)
    )
