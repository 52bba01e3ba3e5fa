"""Citation percentiles and quantiles, publisher concentration and dashboard aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_distinct,
    explode,
    grouping_id,
    isnull,
    lit,
    min_by,
    row_number,
    size,
    try_divide,
    when,
)

from scholarspark.operators.frames import join_summary
from scholarspark.operators.gold import paper_totals, publication_year, publisher_order
from scholarspark.schemas import KEY

UNMATCHED = "Unmatched"


def citation_percentiles(works: DataFrame) -> DataFrame:
    """Rank each work by citations within its publication year, so works of different ages are comparable.

    ``share_below`` is the share of the cohort with fewer citations, ``relative_citations`` is the ratio to the
    cohort mean, and ``is_top_tenth`` is true if at most 10% of the cohort has at least as many citations.
    All are computed from a per-year histogram of citation counts, which avoids sorting individual works.
    """
    citations = col("citation_count")
    papers = col("papers")
    cohort_size = col("cohort_size")
    cohort_window = Window.partitionBy("publication_year")
    works_with_year = works.select(KEY, publication_year(), citations)
    ranks = (
        works_with_year.groupBy("publication_year", citations)
        .agg(count("*").alias("papers"))
        .withColumns(
            {
                "cohort_size": F.sum(papers).over(cohort_window),
                "cohort_citations": F.sum(papers * citations).over(cohort_window),
                "below": F.sum(papers).over(cohort_window.orderBy(citations)) - papers,
            }
        )
    )
    return join_summary(
        works_with_year, ranks, ["publication_year", "citation_count"]
    ).select(
        *works_with_year.columns,
        cohort_size,
        (col("below") / cohort_size).alias("share_below"),
        try_divide(citations, col("cohort_citations") / cohort_size).alias(
            "relative_citations"
        ),
        ((cohort_size - col("below")) * 10 <= cohort_size).alias("is_top_tenth"),
    )


def citation_quantiles(
    works: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute citation quantiles per publisher, plus an overall row with a null publisher.

    Citation counts have low cardinality, so histograms give exact results and are smaller than quantile
    sketches, which would all have to be merged in a single task for the overall row.
    """
    citations = col("citation_count")
    papers = col("papers")
    histogram = (
        works.groupBy("publisher", citations)
        .count()
        .groupingSets([["publisher", citations], [citations]], "publisher", citations)
        .agg(F.sum("count").alias("papers"))
    )
    publisher_window = Window.partitionBy("publisher")

    def quantile(percentile: int) -> Column:
        return F.min(
            when(col("up_to_here") * 100 >= col("in_all") * percentile, citations)
        ).alias(f"p{percentile}")

    return (
        histogram.withColumn(
            "up_to_here", F.sum(papers).over(publisher_window.orderBy(citations))
        )
        .withColumn("in_all", F.sum(papers).over(publisher_window))
        .groupBy("publisher")
        .agg(
            F.sum(papers).alias("paper_count"),
            F.max(citations).alias("maximum_citations"),
            *map(quantile, percentiles),
        )
    )


def publisher_concentration(works: DataFrame) -> DataFrame:
    """Compute each year's top publisher, top-five share and Herfindahl-Hirschman index (sum of squared shares)."""
    paper_count = col("paper_count")
    publisher_totals = works.groupBy(publication_year(), "publisher").agg(
        *paper_totals()
    )
    yearly_totals = publisher_totals.groupBy("publication_year").agg(
        F.sum(paper_count).alias("paper_count"),
        count("*").alias("publisher_count"),
        F.sum(paper_count.cast("double") * paper_count).alias("squares"),
    )
    rank_window = Window.partitionBy("publication_year").orderBy(*publisher_order())
    top_publishers = (
        publisher_totals.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= 5)
        .groupBy("publication_year")
        .agg(
            min_by("publisher", "place").alias("leading_publisher"),
            F.sum(paper_count).alias("top_five"),
        )
    )
    return yearly_totals.join(top_publishers, "publication_year").select(
        "publication_year",
        paper_count,
        "publisher_count",
        "leading_publisher",
        (col("top_five") / paper_count).alias("top_five_share"),
        (col("squares") / paper_count / paper_count).alias("concentration"),
    )


def dashboard_cube(tagged_works: DataFrame) -> DataFrame:
    """Aggregate paper, citation and venue counts over every combination of year, publisher and topic.

    ``total_level`` is a bitmask of the rolled-up dimensions: year (4), publisher (2) and topic (1). Years and
    publishers are additive, but topics overlap, so each work also gets a null-topic row for the all-topic
    totals. The grouping sets then expand pre-aggregated rows instead of individual works.
    """
    topics = when(size("topics") > 0, col("topics")).otherwise(lit([UNMATCHED]))
    pre_aggregated = (
        tagged_works.withColumn(
            "topic", explode(array_append(topics, lit(None).cast("string")))
        )
        .groupBy(publication_year(), "publisher", "topic", "venue")
        .agg(*paper_totals())
    )
    dimensions = ["publication_year", "publisher", "topic"]
    grouping_sets = [
        dimensions,
        ["publication_year", "topic"],
        ["publisher", "topic"],
        ["topic"],
    ]
    measures = ["paper_count", "total_citations"]
    return (
        pre_aggregated.groupingSets(grouping_sets, *dimensions)
        .agg(
            (grouping_id() + isnull("topic").cast("int"))
            .cast("int")
            .alias("total_level"),
            *(F.sum(name).alias(name) for name in measures),
            count_distinct("venue").alias("venue_count"),
        )
        .select("total_level", *dimensions, *measures, "venue_count")
    )
