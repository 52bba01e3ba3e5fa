"""Shared reporting date and input helpers for the built-in queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scholarspark.operators.flatten import parse_items
from scholarspark.operators.silver import silver_works
from scholarspark.operators.tagging import Tagger
from scholarspark.runtime.scratch import new_scratch_folder
from scholarspark.sources.catalog import Table
from scholarspark.sources.dictionary import save_dictionary
from scholarspark.sources.tables import read_table, repartition_for_parsing, table_path
from scholarspark.sources.warehouse import Warehouse

# Validation and reporting date for the built-in queries, fixed to keep their results reproducible.
AS_OF_DATE = date(2026, 9, 12)


def read_source_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_for_parsing(read_table(spark, sf_dir, "work_lines"))


def read_saved_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_for_parsing(read_table(spark, sf_dir, "response_pages"))


def read_source_items(
    spark: SparkSession, sf_dir: str, fields: Sequence[str]
) -> DataFrame:
    return parse_items(read_source_lines(spark, sf_dir), fields)


def read_bronze_and_deliveries(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "raw_works"), read_table(
        spark, sf_dir, "staged_works"
    )


def read_valid_works(spark: SparkSession, sf_dir: str) -> DataFrame:
    return silver_works(read_table(spark, sf_dir, "raw_works"), AS_OF_DATE)


def load_current_tagger(spark: SparkSession, sf_dir: str) -> Tagger:
    return Tagger(read_table(spark, sf_dir, "topic_keywords"))


def read_tagged_works(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return valid works tagged with ``matches`` and ``topics`` from the current dictionary."""
    return load_current_tagger(spark, sf_dir).tag(read_valid_works(spark, sf_dir))


def export_dictionary_csv(spark: SparkSession, sf_dir: str) -> str:
    """Export ``topic_keywords`` as an editable dictionary CSV and return its path."""
    path = new_scratch_folder(spark, "dictionary")
    save_dictionary(read_table(spark, sf_dir, "topic_keywords"), path)
    return path


def create_warehouse(
    spark: SparkSession, sf_dir: str, *seed_tables: Table
) -> Warehouse:
    """Create a scratch warehouse, seeding each given table from the input table of the same name."""
    warehouse = Warehouse(spark, new_scratch_folder(spark, "warehouse"))
    with warehouse.transaction() as transaction:
        for table in seed_tables:
            transaction.attach(table, table_path(sf_dir, table.name))
    return warehouse
