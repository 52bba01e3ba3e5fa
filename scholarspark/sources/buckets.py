"""Parquet folders bucketed and sorted by key, so joins on that key do not shuffle them.

Spark only reads bucketing metadata from its catalog. The bucket count is therefore encoded in the
folder name, which lets any session register the folder as an external table.
"""

import posixpath
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def get_bucket_count(folder: str) -> int | None:
    match = re.search(r"-in-(\d+)-buckets$", folder)
    return int(match[1]) if match else None


def write_bucketed(
    rows: DataFrame, folder_stem: str, key: Sequence[str], buckets: int
) -> str:
    """Write one sorted file per bucket into a new folder, and return its path."""
    folder = f"{folder_stem}-in-{buckets}-buckets"
    writer = rows.repartition(buckets, *key).write.bucketBy(buckets, *key).sortBy(*key)
    writer.saveAsTable(_table_name(folder), format="parquet", path=folder)
    return folder


def read_bucketed(
    spark: SparkSession, folder: str, schema: StructType, key: Sequence[str]
) -> DataFrame:
    """Read a folder written by ``write_bucketed`` as an external table, registering the table if needed."""
    table_name = _table_name(folder)
    key_columns = ", ".join(key)
    location = re.sub(r"['\\]", r"\\\g<0>", folder)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet"
        f" CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {get_bucket_count(folder)} BUCKETS LOCATION '{location}'"
    )
    return spark.table(table_name)


def _table_name(folder: str) -> str:
    return "scholarspark_" + re.sub(r"\W", "_", posixpath.basename(folder))
