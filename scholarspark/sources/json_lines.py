"""Read JSON Lines files as raw, unparsed lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, struct


def line_order(file_order: Column) -> Column:
    """Return a sort key that orders the lines of a text scan by file, then by position in the file.

    The key combines a line's file, split offset and position in the scan, so it needs no shuffle and is
    deterministic across task retries. It must be selected directly from the scan.
    """
    return struct(
        file_order.alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
    )


def read_json_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed files with one work item per line as ``line_id`` and ``payload`` for ingestion.

    File path order determines delivery order.
    """
    lines = spark.read.schema("payload string").text(path, recursiveFileLookup=True)
    return lines.select(
        line_order(col("_metadata.file_path")).alias("line_id"), "payload"
    )
