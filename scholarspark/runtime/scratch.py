"""Working folders below ``spark.checkpoint.dir``, which every executor can reach and none takes down."""

import tempfile
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from scholarspark.runtime.files import Files, join, unique_name


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="scholarspark-")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the shared checkpoint directory."""
    return join(_get_shared_root(spark), "scholarspark", unique_name(prefix))


class ScratchSpace:
    """Storage for a job's intermediate tables. When used as a context manager, deletes them on exit."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = new_scratch_folder(spark, prefix)

    def store(self, df: DataFrame) -> DataFrame:
        """Write a DataFrame to Parquet and read it back to truncate its lineage and give Spark size statistics."""
        path = join(self._folder, unique_name("table"))
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        Files(self._spark).remove(self._folder)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame in scratch storage without cleanup, so the result stays readable after the call."""
    return ScratchSpace(df.sparkSession, prefix).store(df)
