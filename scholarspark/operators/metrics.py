"""Compute report metrics from the warehouse tables."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count_if,
    current_timestamp,
    desc,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from scholarspark.functions.numbers import sum_where
from scholarspark.operators.frames import join_summaries, union_by_name
from scholarspark.operators.gold import publication_month, publisher_order
from scholarspark.operators.ledger import get_latest_run
from scholarspark.operators.silver import silver_works
from scholarspark.operators.tagging import Tagger
from scholarspark.operators.topics import topic_month_totals
from scholarspark.operators.validation import is_valid

# Maps each row count metric in the report to its source table.
LAYER_COUNTS = {
    "bronze_records": "raw_works",
    "silver_valid_works": "silver_works",
    "quarantined_records": "quarantine_works",
    "silver_authors": "silver_authors",
    "gold_month_rows": "papers_by_month",
    "gold_topic_month_rows": "topic_trends",
}


def row_counts(
    tables: Mapping[str, DataFrame], known_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Return one row with a row count column per table. Tables in ``known_counts`` are not scanned."""
    known = known_counts or {}
    tables_to_count = (
        table.limit(0) if name in known else table for name, table in tables.items()
    )
    table_ids = union_by_name(
        *(
            table.select(lit(i).alias("origin"))
            for i, table in enumerate(tables_to_count)
        )
    )
    counts = (
        count_if(col("origin") == i) + known.get(name, 0)
        for i, name in enumerate(tables)
    )
    return table_ids.agg(*counts).toDF(*tables)


def layer_counts(
    tables: Mapping[str, DataFrame], known_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Return the ``LAYER_COUNTS`` metrics as one row, given the tables keyed by name."""
    return row_counts(
        {name: tables[name] for name in LAYER_COUNTS.values()}, known_counts
    ).toDF(*LAYER_COUNTS)


def compute_expected_layer_counts(
    bronze: DataFrame, tagger: Tagger, today: date
) -> DataFrame:
    """Compute the expected ``layer_counts`` from two scans of Bronze, without building any tables."""
    valid = is_valid(today)
    named_authors = F.filter(
        "authors", lambda author: isnotnull(coalesce(author.given, author.family))
    )
    by_month = bronze.groupBy(when(valid, publication_month()).alias("month")).agg(
        F.count("*").alias("works"), F.sum(array_size(named_authors)).alias("authors")
    )
    in_silver = isnotnull("month")
    counts = by_month.agg(
        zeroifnull(F.sum("works")).alias("bronze_records"),
        sum_where(in_silver, "works").alias("silver_valid_works"),
        sum_where(~in_silver, "works").alias("quarantined_records"),
        sum_where(in_silver, "authors").alias("silver_authors"),
        F.count("month").alias("gold_month_rows"),
    )
    topic_months = topic_month_totals(tagger.tag(silver_works(bronze, today)))
    return join_summaries(
        counts, topic_months.agg(F.count("*").alias("gold_topic_month_rows"))
    )


def publication_window(works: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest publication dates; both are null for empty input."""
    return works.agg(
        F.min("published_date").alias("window_from"),
        F.max("published_date").alias("window_to"),
    )


def top_publishers(publisher_stats: DataFrame, count: int = 5) -> DataFrame:
    """Return the top publishers by paper count, breaking ties by most citations and then by name."""
    top_rows = publisher_stats.orderBy(*publisher_order()).limit(count)
    return top_rows.select("publisher", "paper_count", "total_citations")


def topic_totals(topic_trends: DataFrame) -> DataFrame:
    """Return paper counts per topic across all months, descending. A work counts toward each of its topics."""
    totals = topic_trends.groupBy("topic").agg(
        F.sum("paper_count").alias("paper_count")
    )
    return totals.orderBy(desc("paper_count"), asc_nulls_last("topic"))


def _collect_sorted_list(
    df: DataFrame, output_column: str, *sort_keys: Column | str
) -> DataFrame:
    """Collect a small table (top-k, or one row per dictionary topic) into an array in ascending key order."""
    entries = collect_list(struct(*sort_keys, struct(*df.columns).alias("entry")))
    return df.agg(sort_array(entries)["entry"].alias(output_column))


def compute_report_metrics(
    tables: Mapping[str, DataFrame], known_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Compute all report metrics as a single row from Bronze, the derived tables and the run ledger."""
    papers_desc = -col("paper_count")
    top_publishers_df = top_publishers(tables["publisher_stats"])
    latest_run = get_latest_run(tables["ingestion_runs"])
    return join_summaries(
        layer_counts(tables, known_counts),
        publication_window(tables["silver_works"]),
        tables["citation_metrics"],
        _collect_sorted_list(
            top_publishers_df,
            "top_publishers",
            papers_desc,
            -col("total_citations"),
            "publisher",
        ),
        _collect_sorted_list(
            topic_totals(tables["topic_trends"]),
            "topic_totals",
            papers_desc,
            isnull("topic"),
            "topic",
        ),
        latest_run.toDF(*(f"latest_{name}" for name in latest_run.columns)),
    ).withColumn("generated_at", current_timestamp())
