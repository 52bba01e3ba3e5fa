"""Change data capture and incremental table maintenance for staged deliveries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from scholarspark.operators import changes
from scholarspark.plans import maintenance
from scholarspark.queries.common import (
    AS_OF_DATE,
    read_bronze_and_deliveries,
    create_warehouse,
    read_valid_works,
)
from scholarspark.runtime.scratch import new_scratch_folder
from scholarspark.sources.catalog import BRONZE, CITATION_HISTORY
from scholarspark.sources.export import YEAR_COLUMN, YearlyExport, summarize_years
from scholarspark.sources.tables import read_table

RECENT_MONTH_STARTS = (date(2026, 7, 1), date(2026, 8, 1), date(2026, 9, 1))


def bronze_change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each delivery's change type and changed columns, distinguishing changes from redeliveries."""
    return changes.build_change_feed(*read_bronze_and_deliveries(spark, sf_dir))


def monthly_restatement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the stored monthly table after a load and return the restated months."""
    deliveries = read_table(spark, sf_dir, "staged_works")
    return maintenance.restate_months(
        create_warehouse(spark, sf_dir, BRONZE), deliveries, AS_OF_DATE
    )


def citation_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update and return each work's citation count history, with a validity period per value (SCD Type 2)."""
    warehouse = create_warehouse(spark, sf_dir, BRONZE)
    maintenance.extend_citation_history(
        warehouse, read_table(spark, sf_dir, "staged_works")
    )
    return warehouse.read(CITATION_HISTORY)


def citations_as_of(
    spark: SparkSession, sf_dir: str, cutoffs: Sequence[date] = RECENT_MONTH_STARTS
) -> DataFrame:
    """Return point-in-time publisher metrics for each cutoff date."""
    return changes.publishers_as_of(
        *read_bronze_and_deliveries(spark, sf_dir), cutoffs, AS_OF_DATE
    )


def partitioned_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export valid works by year, rewrite only the partitions affected by the load, and summarize the output."""
    export = YearlyExport(spark, new_scratch_folder(spark, "export"))
    export.create(read_valid_works(spark, sf_dir))
    rewritten_years = maintenance.refresh_export(
        export, *read_bronze_and_deliveries(spark, sf_dir), AS_OF_DATE
    )
    return summarize_years(export.read()).withColumn(
        "rewritten", col(YEAR_COLUMN).isin(rewritten_years)
    )
