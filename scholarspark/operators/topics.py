"""Topic tables built from Silver works tagged by ``Tagger.tag``."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    explode,
    greatest,
    inline,
    lead,
    lit,
    map_from_entries,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from scholarspark.functions.numbers import sum_where
from scholarspark.operators.frames import scalar_aggregate
from scholarspark.operators.gold import publication_month, publication_year
from scholarspark.schemas import KEY


def topic_matches(tagged: DataFrame) -> DataFrame:
    """Return one row per work and matching dictionary row, showing why each topic was assigned."""
    matches = tagged.select(
        KEY, publication_month(), "citation_count", inline("matches")
    )
    return matches.select(
        KEY, "topic", "keyword", "publication_month", "citation_count"
    )


def topic_month_totals(tagged: DataFrame) -> DataFrame:
    """Count distinct papers per month and topic, summing citations once per matching keyword.

    Only a work's first match for a topic adds to the paper count, which avoids a distinct aggregation.
    """
    topics = col("matches.topic")

    def flag_first_match(topic: Column, index: Column) -> Column:
        is_duplicate = exists(
            F.slice(topics, 1, index), lambda other: other.eqNullSafe(topic)
        )
        return struct(topic.alias("topic"), (~is_duplicate).alias("is_first"))

    return (
        tagged.select(
            publication_month(),
            "citation_count",
            inline(transform(topics, flag_first_match)),
        )
        .groupBy("publication_month", "topic")
        .agg(
            count_if("is_first").alias("paper_count"),
            F.sum("citation_count").alias("total_citations"),
        )
    )


def topic_trends(tagged: DataFrame) -> DataFrame:
    """Return monthly topic totals sorted by month, then by descending paper count."""
    order_by = ["publication_month", desc("paper_count"), asc_nulls_last("topic")]
    return topic_month_totals(tagged).orderBy(*order_by)


def _count_monthly_papers(tagged: DataFrame) -> DataFrame:
    topic_months = tagged.select(explode("topics").alias("topic"), publication_month())
    return topic_months.groupBy("topic", "publication_month").agg(
        count("*").alias("paper_count")
    )


def _month_range(start: Column, num_months: Column) -> Column:
    return transform(
        sequence(lit(0), num_months - 1), lambda offset: add_months(start, offset)
    )


def _months_between(start: Column, end: Column) -> Column:
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def topic_growth(works: DataFrame, tagged: DataFrame) -> DataFrame:
    """Return each topic's gap-filled monthly series with its share of ``works`` and year-over-year growth.

    A series runs from the topic's first month to the latest month of any work. ``growth`` compares the trailing
    12 months with the prior 12. Window functions run over one row per topic and month, not over individual works.
    """
    month = col("publication_month")
    topic_window = Window.partitionBy("topic").orderBy("publication_month")
    monthly_totals = works.groupBy(publication_month()).agg(
        count("*").alias("all_papers")
    )
    series_end = add_months(scalar_aggregate(works, F.max("published_date")), 1)
    # Fill gaps by expanding each row to cover the empty months before the topic's next month with papers.
    months_to_next = _months_between(
        month, coalesce(lead(month).over(topic_window), col("series_end"))
    )
    series = (
        _count_monthly_papers(tagged)
        .withColumn("series_end", series_end)
        .withColumn("months", _month_range(month, months_to_next))
        .select(
            "topic",
            "paper_count",
            posexplode("months").alias("gap", "publication_month"),
        )
        .withColumn(
            "paper_count", when(col("gap") == 0, col("paper_count")).otherwise(0)
        )
    )

    def sum_papers_between(start_offset: int, end_offset: int) -> Column:
        return zeroifnull(
            F.sum("paper_count").over(
                topic_window.rowsBetween(start_offset, end_offset)
            )
        )

    return (
        series.join(monthly_totals, "publication_month", "left")
        .select(
            "topic",
            month,
            "paper_count",
            (col("paper_count") / col("all_papers")).alias("paper_share"),
            sum_papers_between(-11, 0).alias("last_12_months"),
            sum_papers_between(-23, -12).alias("prior_12_months"),
        )
        .withColumn(
            "growth",
            try_divide(
                col("last_12_months") - col("prior_12_months"), "prior_12_months"
            ),
        )
    )


def topic_cooccurrence(works: DataFrame, tagged: DataFrame) -> DataFrame:
    """Compute the Jaccard index and lift for each pair of topics that co-occur in ``works``.

    Works are pre-aggregated by topic set, so pairs are generated once per distinct set and their
    number is bounded by the dictionary rather than by the number of works.
    """
    topic_sets = tagged.groupBy(sort_array("topics").alias("topics")).agg(
        count("*").alias("papers")
    )
    # Self-pairs provide each topic's total paper count.
    pair_counts = (
        topic_sets.select(
            "topics", "papers", posexplode("topics").alias("offset", "topic_a")
        )
        .withColumn(
            "topic_b", explode(F.slice("topics", col("offset") + 1, size("topics")))
        )
        .groupBy("topic_a", "topic_b")
        .agg(F.sum("papers").alias("shared_papers"))
    )
    is_self_pair = col("topic_a") == col("topic_b")
    topic_total = F.max(when(is_self_pair, col("shared_papers")))
    shared, papers_a, papers_b = (
        col(name).cast("double") for name in ("shared_papers", "papers_a", "papers_b")
    )
    return (
        pair_counts.withColumns(
            {
                f"papers_{side}": topic_total.over(Window.partitionBy(f"topic_{side}"))
                for side in "ab"
            }
        )
        .filter(~is_self_pair)
        .withColumn("jaccard", shared / (papers_a + papers_b - shared))
        .withColumn(
            "lift", shared * scalar_aggregate(works, count("*")) / (papers_a * papers_b)
        )
    )


def top_cited(tagged: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most cited papers per topic and year. Each task keeps only its local top N before the shuffle."""
    rank_window = Window.partitionBy("topic", "publication_year").orderBy(
        desc("citation_count"), KEY
    )
    return (
        tagged.select(
            explode("topics").alias("topic"),
            publication_year(),
            KEY,
            "title",
            "citation_count",
        )
        .withColumn("citation_rank", row_number().over(rank_window))
        .filter(col("citation_rank") <= top_n)
        .select(
            "topic", "publication_year", "citation_rank", KEY, "title", "citation_count"
        )
    )


def publication_forecast(
    tagged: DataFrame, year: int, history_years: int = 2
) -> DataFrame:
    """Forecast each topic's monthly paper counts for ``year`` from a linear least-squares fit of the preceding years.

    Months without papers count as 0. They contribute nothing to the regression sums, so the fit
    does not require gap filling.
    """
    history_start = date(year - history_years, 1, 1)
    history_months = 12 * history_years
    mean_index = (history_months - 1) / 2
    sum_of_squares = history_months * (history_months**2 - 1) / 12

    def to_centered_index(month: Column) -> Column:
        return _months_between(lit(history_start), month) - mean_index

    month = col("publication_month")
    paper_count = col("paper_count")
    in_history = F.year(month) < year
    trend_lines = (
        _count_monthly_papers(
            tagged.filter(
                col("published_date").between(history_start, date(year, 12, 31))
            )
        )
        .groupBy("topic")
        .agg(
            sum_where(in_history, paper_count).alias("history_papers"),
            (
                sum_where(in_history, paper_count * to_centered_index(month))
                / sum_of_squares
            ).alias("slope"),
            map_from_entries(
                collect_list(when(~in_history, struct(month, paper_count)))
            ).alias("recorded"),
        )
        .filter(col("history_papers") > 0)
    )
    prediction = col("history_papers") / history_months + col(
        "slope"
    ) * to_centered_index(col("forecast_month"))
    return trend_lines.withColumn(
        "forecast_month", explode(_month_range(lit(date(year, 1, 1)), lit(12)))
    ).select(
        "topic",
        "forecast_month",
        greatest(prediction, lit(0.0)).alias("forecast_papers"),
        "history_papers",
        zeroifnull(try_element_at("recorded", col("forecast_month"))).alias(
            "actual_papers"
        ),
    )
