"""Data quality checks with their failing rows, and quarantine reports."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scholarspark.operators import quality, quarantine, silver
from scholarspark.operators.audits import unvalidated_monthly_totals
from scholarspark.operators.frames import union_by_name
from scholarspark.operators.upsert import merge_deliveries
from scholarspark.plans import build
from scholarspark.queries.common import (
    AS_OF_DATE,
    read_bronze_and_deliveries,
    read_valid_works,
)
from scholarspark.runtime.records import from_records
from scholarspark.schemas import BOOLEAN, KEY, LONG, TEXT, struct
from scholarspark.sources.tables import read_table


def quality_gate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all of a build's quality checks on Bronze and the derived tables, and return each check's failure count."""
    bronze, dictionary = (
        read_table(spark, sf_dir, name) for name in ("raw_works", "topic_keywords")
    )
    quality_result = build.trial_build(bronze, dictionary, AS_OF_DATE)
    schema = struct(table_name=TEXT, check_name=TEXT, failures=LONG, passed=BOOLEAN)
    return from_records(
        spark, [asdict(check) for check in quality_result.checks], schema
    )


def check_not_null(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per Bronze record and missing required column, with the record's batch ID."""
    required_columns = (KEY, "raw_payload", "doi", "title", "published_date")
    missing = quality.find_missing_values(
        read_table(spark, sf_dir, "raw_works"), required_columns
    )
    return missing.select(KEY, "column_name", "batch_id")


def check_unique(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return duplicate values in columns that should be unique: DOIs, venue IDs and staged merge keys."""
    bronze, deliveries = read_bronze_and_deliveries(spark, sf_dir)
    works = read_valid_works(spark, sf_dir)

    def find_duplicates(table_name: str, df: DataFrame, column: str) -> DataFrame:
        labels = (lit(table_name).alias("table_name"), lit(column).alias("column_name"))
        return quality.repeated_values(df, column).select(*labels, "*")

    return union_by_name(
        find_duplicates("raw_works", bronze, "doi"),
        find_duplicates("silver_works", works, "doi"),
        find_duplicates("silver_venues", silver.silver_venues(works), "venue_id"),
        find_duplicates("staged_works", deliveries, KEY),
    )


def check_duplicate_dois(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return duplicate DOIs in Bronze, which indicate that one work was stored under multiple keys."""
    duplicates = quality.repeated_values(read_table(spark, sf_dir, "raw_works"), "doi")
    return duplicates.withColumnRenamed("repeated_value", "doi")


def check_relationships(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the authorships that would be orphaned by refreshing Silver works but not the author table."""
    refreshed_works = silver.silver_works(
        merge_deliveries(*read_bronze_and_deliveries(spark, sf_dir)), AS_OF_DATE
    )
    stale_authors = silver.silver_authors(read_valid_works(spark, sf_dir))
    orphans = quality.find_orphans(stale_authors, refreshed_works, KEY)
    return orphans.select("author_record_id", KEY, "author_position", "full_name")


def check_nonnegative(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the months whose Gold metrics would be negative if invalid rows were not quarantined."""
    monthly_totals = unvalidated_monthly_totals(read_table(spark, sf_dir, "raw_works"))
    return monthly_totals.filter(quality.any_negative(build.MONTHLY_METRICS))


def check_not_future(
    spark: SparkSession, sf_dir: str, as_of_date: date = AS_OF_DATE
) -> DataFrame:
    """Return valid works dated after ``as_of_date``, which pass year validation but fail a build."""
    works = silver.silver_works(read_table(spark, sf_dir, "raw_works"), as_of_date)
    return quality.find_future_works(works, as_of_date).select(
        KEY, "publisher", "published_date", "days_ahead"
    )


def quarantine_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize invalid records by publisher and reason, with the share of each publisher's records affected."""
    return quarantine.summarize_reasons_by_publisher(
        read_table(spark, sf_dir, "raw_works"), AS_OF_DATE
    )


def quarantine_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return works that the staged load releases, newly quarantines, or keeps quarantined for different reasons."""
    return quarantine.find_quarantine_transitions(
        *read_bronze_and_deliveries(spark, sf_dir), AS_OF_DATE
    )


def missing_doi_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest a DOI for each record missing one, when exactly one valid work matches on title and year."""
    return quarantine.suggest_dois(read_table(spark, sf_dir, "raw_works"), AS_OF_DATE)
