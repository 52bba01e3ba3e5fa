"""Read input tables from a data directory. Each is a Parquet file or folder named ``<table>.parquet``."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from scholarspark import schemas
from scholarspark.runtime.files import Files, join

INPUT_SCHEMAS = {
    "raw_works": schemas.RAW_WORKS,
    "work_lines": schemas.WORK_LINES,
    "staged_works": schemas.STAGED_WORKS,
    "response_pages": schemas.RESPONSE_PAGES,
    "ingestion_runs": schemas.INGESTION_RUNS,
    "run_events": schemas.RUN_EVENTS,
    "topic_labels": schemas.TOPIC_LABELS,
    "topic_keywords": schemas.DICTIONARY,
    "draft_keywords": schemas.DICTIONARY,
    "extract_scopes": schemas.EXTRACT_SCOPES,
    "extract_state": schemas.EXTRACT_STATE,
}

# Spark's default minimum and maximum input split sizes, in bytes.
_SMALLEST_SPLIT = 4 << 20
_LARGEST_SPLIT = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    return join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its schema from ``INPUT_SCHEMAS``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a file-backed DataFrame if needed, so JSON parsing uses every core.

    Parsing costs far more than scanning, so a table that is too small to split, or has too few row groups,
    is repartitioned by its first column, the id. Large tables are never shuffled.
    """
    spark, paths = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    if len(paths) >= cores:
        return df
    bytes_per_core = sum(Files(spark).size(unquote(path)) for path in paths) / cores
    if bytes_per_core >= _LARGEST_SPLIT or (
        bytes_per_core >= _SMALLEST_SPLIT and 2 * _count_nonempty_partitions(df) > cores
    ):
        return df
    return df.repartition(cores, df.columns[0])


def _count_nonempty_partitions(df: DataFrame) -> int:
    return df.select(spark_partition_id()).distinct().count()
