"""Audit queries for ingestion runs."""

from pyspark.sql import DataFrame, SparkSession

from scholarspark.operators import audits
from scholarspark.queries.common import AS_OF_DATE
from scholarspark.sources.tables import read_table


def ledger_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile Bronze with the ledger per batch to find unlogged loads, rows from failed runs and count mismatches."""
    bronze = read_table(spark, sf_dir, "raw_works")
    ledger = read_table(spark, sf_dir, "ingestion_runs")
    return audits.reconcile_ledger(bronze, ledger, AS_OF_DATE)


def overlapping_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairs of ingestion runs that overlapped in time."""
    return audits.find_overlapping_runs(read_table(spark, sf_dir, "ingestion_runs"))


def late_record_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count deliveries that are behind their scope's watermark, which only a backfill would pick up."""
    return audits.count_late_records(read_table(spark, sf_dir, "staged_works"))


def mark_stall_seconds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find seconds in which many works were indexed, which can stall the watermark of a run with a record limit."""
    return audits.find_timestamp_ties(read_table(spark, sf_dir, "raw_works"))
