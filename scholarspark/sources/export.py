"""Export valid works as plain Parquet, partitioned by publication year, for external consumers."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, count, zeroifnull

from scholarspark import schemas
from scholarspark.runtime.files import Files, join, unique_name

YEAR_COLUMN = "publication_year"


class YearlyExport:
    """A Parquet export with one ``publication_year=<year>`` partition per year under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root)
        self._spark = spark
        self._files = Files(spark)

    def create(self, works: DataFrame) -> None:
        """Write the initial export. The folder must not exist yet."""
        _write_by_year(works, self.root)

    def replace_years(self, works: DataFrame, years: Collection[int]) -> None:
        """Overwrite only the partitions for ``years`` with the matching rows of ``works``, even if there are none.

        New partitions are fully written before they are swapped in. The old ones are kept for
        rollback in a hidden ``_refresh-*`` folder, which Parquet readers skip.
        """
        if not years:
            return
        refresh_path = join(self.root, unique_name("_refresh"))
        staging_path = join(refresh_path, "incoming")
        backup_path = join(refresh_path, "previous")
        _write_by_year(
            works.filter(F.year("published_date").isin(*years)), staging_path
        )
        self._files.make_folder(backup_path)
        for partition in (f"{YEAR_COLUMN}={year}" for year in years):
            for source, target in ((self.root, backup_path), (staging_path, self.root)):
                if self._files.exists(join(source, partition)):
                    self._files.move(join(source, partition), join(target, partition))

    def read(self) -> DataFrame:
        return self._spark.read.schema(
            schemas.struct(schemas.SILVER_WORKS, **{YEAR_COLUMN: schemas.INT})
        ).parquet(self.root)


def _write_by_year(works: DataFrame, folder: str) -> None:
    # Rebalance so that small partitions get one file each and skewed ones are split across tasks.
    works_with_year = works.withColumn(YEAR_COLUMN, F.year("published_date"))
    works_with_year.hint("rebalance", YEAR_COLUMN).write.partitionBy(
        YEAR_COLUMN
    ).parquet(folder)


def summarize_years(exported_works: DataFrame) -> DataFrame:
    """Compute per-year metrics from ``YearlyExport.read`` for validating the export."""
    return exported_works.groupBy(YEAR_COLUMN).agg(
        count("*").alias("paper_count"),
        F.sum("citation_count").alias("total_citations"),
        F.sum(zeroifnull(array_size("authors"))).alias("author_entries"),
        F.min(schemas.KEY).alias("least_key"),
        F.max(schemas.KEY).alias("greatest_key"),
    )
