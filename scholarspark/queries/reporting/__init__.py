"""End-to-end builds and pipeline runs, the metrics report, and its individual sections."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from scholarspark.operators import gold, metrics
from scholarspark.operators.frames import join_summaries
from scholarspark.operators.ledger import get_latest_run
from scholarspark.operators.topics import topic_month_totals
from scholarspark.plans.build import build, rebuild_tables
from scholarspark.plans.documentation import publish_catalog
from scholarspark.plans.refresh import bootstrap, refresh
from scholarspark.plans.report import publish_report
from scholarspark.queries.common import (
    AS_OF_DATE,
    load_current_tagger,
    export_dictionary_csv,
    create_warehouse,
    read_saved_responses,
    read_source_lines,
    read_tagged_works,
    read_valid_works,
)
from scholarspark.runtime.records import from_records, collect_single_record
from scholarspark.schemas import BOOLEAN, TIMESTAMP, LONG, TEXT, struct
from scholarspark.sources.catalog import BRONZE, BUILT_TABLES, LEDGER, WATERMARKS
from scholarspark.sources.tables import read_table
from scholarspark.sources.warehouse import Warehouse

_TABLE_COUNTS_SCHEMA = struct(layer=TEXT, table_name=TEXT, row_count=LONG)


def _get_table_row_counts(warehouse: Warehouse) -> list[dict]:
    counts = collect_single_record(
        metrics.row_counts(warehouse.snapshot().read_all(*BUILT_TABLES))
    )
    return [
        {
            "layer": table.layer,
            "table_name": table.name,
            "row_count": counts[table.name],
        }
        for table in BUILT_TABLES
    ]


def materialize_layers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize the dictionary and all derived tables by layer, without quality checks, and return row counts."""
    warehouse = create_warehouse(spark, sf_dir, BRONZE)
    rebuild_tables(warehouse, AS_OF_DATE, export_dictionary_csv(spark, sf_dir))
    return from_records(spark, _get_table_row_counts(warehouse), _TABLE_COUNTS_SCHEMA)


def warehouse_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild and validate the warehouse, returning each table's row, check and failed check counts."""
    warehouse = create_warehouse(spark, sf_dir, BRONZE)
    quality_result = build(warehouse, AS_OF_DATE, export_dictionary_csv(spark, sf_dir))
    rows = _get_table_row_counts(warehouse)
    for row in rows:
        outcomes = [
            check.passed
            for check in quality_result.checks
            if check.table_name == row["table_name"]
        ]
        row.update(check_count=len(outcomes), failed_checks=outcomes.count(False))
    return from_records(
        spark, rows, struct(_TABLE_COUNTS_SCHEMA, check_count=LONG, failed_checks=LONG)
    )


def metrics_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the tables, write ``latest_metrics.json`` from them, and return its metrics."""
    warehouse = create_warehouse(spark, sf_dir, BRONZE, LEDGER)
    rebuild_tables(warehouse, AS_OF_DATE, export_dictionary_csv(spark, sf_dir))
    return publish_report(warehouse)


def warehouse_catalog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the tables and document each stored column's type, completeness, cardinality and quality checks."""
    warehouse = create_warehouse(spark, sf_dir, BRONZE)
    rebuild_tables(warehouse, AS_OF_DATE, export_dictionary_csv(spark, sf_dir))
    return publish_catalog(warehouse, AS_OF_DATE)


def refresh_and_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh an existing warehouse and return load metrics, layer counts and whether the report was written."""
    warehouse = create_warehouse(spark, sf_dir, BRONZE, WATERMARKS, LEDGER)
    result = refresh(
        warehouse,
        read_source_lines(spark, sf_dir),
        AS_OF_DATE,
        dictionary_csv=export_dictionary_csv(spark, sf_dir),
    )
    counts = metrics.layer_counts(
        warehouse.snapshot().read_all(BRONZE, *BUILT_TABLES), result.verdict.row_counts
    )
    outcome = {
        "failed_checks": ";".join(result.verdict.failed_checks),
        "report_written": result.verdict.passed,
    }
    load_schema = struct(fetched=LONG, inserted=LONG, updated=LONG, new_mark=TIMESTAMP)
    schema = struct(
        load_schema, counts.schema, failed_checks=TEXT, report_written=BOOLEAN
    )
    return from_records(
        spark, [asdict(result.load) | collect_single_record(counts) | outcome], schema
    )


def bootstrap_and_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bootstrap a warehouse from saved responses and return summary metrics and whether the report was written."""
    warehouse = create_warehouse(spark, sf_dir)
    responses = read_saved_responses(spark, sf_dir)
    quality_result = bootstrap(
        warehouse, responses, AS_OF_DATE, export_dictionary_csv(spark, sf_dir)
    )
    tables = warehouse.snapshot().read_all(BRONZE, LEDGER, *BUILT_TABLES)
    summary = join_summaries(
        tables[LEDGER.name].agg(zeroifnull(F.sum("fetched_count")).alias("fetched")),
        metrics.layer_counts(tables),
        metrics.publication_window(tables["silver_works"]),
        tables["citation_metrics"].select("total_citations", "median_citations"),
        metrics.top_publishers(tables["publisher_stats"], 1).select(
            col("publisher").alias("leading_publisher")
        ),
    )
    failed_check_count = lit(len(quality_result.failed_checks)).cast("long")
    return summary.withColumns(
        {
            "failed_checks": failed_check_count,
            "report_written": lit(quality_result.passed),
        }
    )


def layer_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row counts for Bronze, Silver, the quarantine and the two monthly Gold tables."""
    return metrics.compute_expected_layer_counts(
        read_table(spark, sf_dir, BRONZE.name),
        load_current_tagger(spark, sf_dir),
        AS_OF_DATE,
    )


def publication_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the earliest and latest publication dates across all valid works."""
    return metrics.publication_window(read_valid_works(spark, sf_dir))


def top_publishers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five publishers by paper count, breaking ties by most citations, then by name."""
    return metrics.top_publishers(gold.publisher_stats(read_valid_works(spark, sf_dir)))


def topic_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return paper counts per dictionary topic across all months, in descending order."""
    return metrics.topic_totals(topic_month_totals(read_tagged_works(spark, sf_dir)))


def latest_ingestion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most recently started ingestion run, regardless of status."""
    return get_latest_run(read_table(spark, sf_dir, "ingestion_runs"))
