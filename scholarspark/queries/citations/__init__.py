"""Citation distribution, publisher concentration and dashboard cube queries."""

from pyspark.sql import DataFrame, SparkSession

from scholarspark.operators import citations
from scholarspark.queries.common import read_tagged_works, read_valid_works


def citation_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each paper's citation percentile within its publication year."""
    return citations.citation_percentiles(read_valid_works(spark, sf_dir))


def approx_citation_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of citation counts, per publisher and overall."""
    return citations.citation_quantiles(read_valid_works(spark, sf_dir))


def publisher_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return publisher concentration metrics for each year."""
    return citations.publisher_concentration(read_valid_works(spark, sf_dir))


def dashboard_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate papers, citations and venues by year, publisher and topic, without double counting in totals."""
    return citations.dashboard_cube(read_tagged_works(spark, sf_dir))
