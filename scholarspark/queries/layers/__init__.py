"""Silver, quarantine and Gold tables derived directly from Bronze."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scholarspark.operators import gold, silver, validation
from scholarspark.queries.common import AS_OF_DATE, read_valid_works
from scholarspark.sources.tables import read_table


def silver_works(
    spark: SparkSession, sf_dir: str, as_of_date: date = AS_OF_DATE
) -> DataFrame:
    """Return valid works with normalized identifiers and names, excluding the raw payload."""
    return silver.silver_works(read_table(spark, sf_dir, "raw_works"), as_of_date)


def quarantine_works(
    spark: SparkSession, sf_dir: str, as_of_date: date = AS_OF_DATE
) -> DataFrame:
    """Return each invalid Bronze row unchanged, with every validation rule it fails."""
    return validation.quarantine_works(
        read_table(spark, sf_dir, "raw_works"), as_of_date
    )


def explode_authors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per stored author entry of each valid work, including entries without a name."""
    return silver.explode_authors(read_valid_works(spark, sf_dir))


def silver_authors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per named authorship of a valid work, with its position and a stable ID."""
    return silver.silver_authors(read_valid_works(spark, sf_dir))


def silver_venues(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the paper count and earliest and latest publication dates per venue and publisher."""
    return silver.silver_venues(read_valid_works(spark, sf_dir))


def venue_spelling_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge venues whose spellings differ only in case, so that venue IDs are unique."""
    return silver.merge_venue_spellings(silver_venues(spark, sf_dir))


def papers_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return paper and citation counts per publication month."""
    return gold.papers_by_month(read_valid_works(spark, sf_dir))


def publisher_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all publishers by paper count, with their citation and venue counts."""
    return gold.publisher_stats(read_valid_works(spark, sf_dir))


def citation_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize citations across all valid works, including the exact median and the share of cited papers."""
    return gold.citation_metrics(read_valid_works(spark, sf_dir))
