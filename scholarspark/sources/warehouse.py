"""A Parquet warehouse with atomic multi-table transactions.

Jobs write new folders and then commit a small versioned manifest that lists each table's folders.
Readers use the latest manifest, so they never see a partial load, and nothing is overwritten or deleted.
Upserts are merge-on-read and write only the incoming rows, so a small load does not rewrite a large Bronze table.
"""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from scholarspark import schemas
from scholarspark.operators.frames import union_by_name
from scholarspark.operators.upsert import get_latest_per_key
from scholarspark.runtime.files import Files, join, unique_name
from scholarspark.runtime.records import from_records
from scholarspark.sources.archive import Archive
from scholarspark.sources.buckets import get_bucket_count, read_bucketed, write_bucketed
from scholarspark.sources.catalog import ALL_TABLES, Table

# Compact the upsert folders into one once more than this many have accumulated since the last full write.
MAX_UPSERT_FOLDERS = 8
# Compaction rewrites the whole table once its upserts reach this fraction of the base folder's size.
REWRITE_SHARE = 0.1


class ConcurrentWriteError(RuntimeError):
    """Another job committed during this transaction. A warehouse supports one writer at a time."""


class Snapshot:
    """A view of all tables at one committed version."""

    def __init__(
        self, spark: SparkSession, version: int, folders: dict[str, list[str]]
    ):
        self.spark = spark
        self.version = version
        self.folders = folders

    def has(self, table: Table) -> bool:
        return table.name in self.folders

    def read(self, table: Table, *, with_bookkeeping: bool = False) -> DataFrame:
        """Read a table with its upserts applied. Returns an empty DataFrame if it was never written."""
        if not self.has(table):
            df = from_records(
                self.spark, [], schemas.struct(table.schema, table.bookkeeping)
            )
        else:
            base_path, *upsert_paths = self.folders[table.name]
            df = self._scan(table, base_path)
            if upsert_paths:
                unchanged_df = df.join(
                    self._scan(table, *upsert_paths), list(table.key), "left_anti"
                )
                latest_df = self._newest_rows(table, upsert_paths)
                if buckets := get_bucket_count(base_path):
                    # A union of co-partitioned inputs preserves the partitioning for later joins and compaction.
                    latest_df = latest_df.repartition(buckets, *table.key)
                df = latest_df.unionByName(unchanged_df)
        return df if with_bookkeeping else df.select(*table.schema.names)

    def read_all(self, *tables: Table) -> dict[str, DataFrame]:
        return {table.name: self.read(table) for table in tables}

    def create_views(self) -> None:
        """Register each stored table as a temporary view of the same name, for use in ``spark.sql``."""
        for table in filter(self.has, ALL_TABLES):
            self.read(table).createOrReplaceTempView(table.name)

    def _scan(self, table: Table, *folders: str) -> DataFrame:
        schema = schemas.struct(table.schema, table.bookkeeping)
        if len(folders) == 1 and get_bucket_count(folders[0]):
            return read_bucketed(self.spark, folders[0], schema, table.key)
        return self.spark.read.schema(schema).parquet(*folders)

    def _newest_rows(self, table: Table, upsert_paths: list[str]) -> DataFrame:
        if len(upsert_paths) == 1:
            return self._scan(table, upsert_paths[0])
        upsert_dfs = (
            self._scan(table, path).withColumn("upsert_no", lit(n))
            for n, path in enumerate(upsert_paths)
        )
        return get_latest_per_key(
            union_by_name(*upsert_dfs), table.key, ["upsert_no"]
        ).drop("upsert_no")


class Transaction(Snapshot):
    """The uncommitted next version. It reads its own writes, which are invisible to other readers."""

    def __init__(self, root: str, base_snapshot: Snapshot):
        super().__init__(
            base_snapshot.spark, base_snapshot.version + 1, dict(base_snapshot.folders)
        )
        self._root = root

    def attach(self, table: Table, path: str) -> None:
        """Register existing Parquet data as the table's contents. The files are never copied or modified."""
        self.folders[table.name] = [path]

    def replace(self, table: Table, df: DataFrame, buckets: int | None = None) -> None:
        """Replace a table's contents. ``buckets`` defaults to its current count, initially the shuffle partition count."""
        buckets = buckets or (
            get_bucket_count(self.folders[table.name][0]) if self.has(table) else None
        )
        if table.bucketed and not buckets:
            buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        self.folders[table.name] = [self._write(table, df, buckets)]

    def upsert(self, table: Table, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have at most one row per key, and return the rows as written."""
        if not table.key:
            raise ValueError(f"{table.name} has no key to upsert by")
        if self.has(table):
            self.folders[table.name] = [
                *self.folders[table.name],
                self._write(table, df),
            ]
        else:
            self.replace(table, df)
        written_df = self._scan(table, self.folders[table.name][-1]).select(
            *table.schema.names
        )
        if len(self.folders[table.name]) > 1 + MAX_UPSERT_FOLDERS:
            self._fold_upserts(table)
        return written_df

    def compact(self, table: Table, buckets: int | None = None) -> None:
        """Rewrite a table into a single folder, so reads do not need a join."""
        folders = self.folders.get(table.name, ())
        if (
            table.bucketed
            and len(folders) == 2
            and not (buckets or get_bucket_count(folders[0]))
        ):
            buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            self.replace(table, self._merged_into_buckets(table, buckets), buckets)
        else:
            self.replace(table, self.read(table, with_bookkeeping=True), buckets)

    def merge_upserts(self, table: Table) -> None:
        """Compact a table if it has any upsert folders."""
        if len(self.folders.get(table.name, ())) > 1:
            self.compact(table)

    def _merged_into_buckets(self, table: Table, buckets: int) -> DataFrame:
        """Merge an attached table with its single upsert, reusing one shuffle for the join and the bucketed write.

        Each task hashes only its bucket's upserted keys, so the base rows are sorted just once, by the writer.
        Merging multiple upserts needs a shuffle that Spark may coalesce, which would produce two files per bucket.
        """
        base_path, *upsert_paths = self.folders[table.name]
        base_df = self._scan(table, base_path).repartition(buckets, *table.key)
        latest_df = self._newest_rows(table, upsert_paths).repartition(
            buckets, *table.key
        )
        upserted_keys = (
            self._scan(table, *upsert_paths)
            .select(*table.key)
            .repartition(buckets, *table.key)
        )
        return latest_df.unionByName(
            base_df.join(
                upserted_keys.hint("shuffle_hash"), list(table.key), "left_anti"
            )
        )

    def _fold_upserts(self, table: Table) -> None:
        base_path, *upsert_paths = self.folders[table.name]
        fs = Files(self.spark)
        if sum(map(fs.size, upsert_paths)) >= REWRITE_SHARE * fs.size(base_path):
            self.compact(table)
        else:
            self.folders[table.name] = [
                base_path,
                self._write(table, self._newest_rows(table, upsert_paths)),
            ]

    def _write(self, table: Table, df: DataFrame, buckets: int | None = None) -> str:
        folder = join(
            self._root, table.layer, table.name, unique_name(f"v{self.version}")
        )
        missing_cols = {
            field.name: lit(None)
            for field in table.bookkeeping
            if field.name not in df.columns
        }
        schema = schemas.struct(table.schema, table.bookkeeping)
        df = df.withColumns(missing_cols).select(*schema.names).to(schema)
        if buckets:
            return write_bucketed(df, folder, table.key, buckets)
        df.write.parquet(folder)
        return folder


class Warehouse:
    """Entry point for the tables, archive and reports under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = Files(spark)
        self.root = self._files.absolute(str(root))
        self.archive = Archive(spark, join(self.root, "raw"))
        self.report_path = join(self.root, "reports", "latest_metrics.json")
        self.verdict_path = join(self.root, "reports", "latest_build.json")
        self.catalog_path = join(self.root, "reports", "latest_catalog.json")

    def snapshot(self) -> Snapshot:
        version = self._newest_version()
        folders = (
            json.loads(self._files.read_text(self._version_path(version)))
            if version
            else {}
        )
        return Snapshot(self.spark, version, folders)

    def read(self, table: Table) -> DataFrame:
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Atomically commit all writes in the block. Nothing is committed if the block raises."""
        transaction = Transaction(self.root, self.snapshot())
        yield transaction
        manifest = json.dumps(transaction.folders, indent=2, sort_keys=True)
        try:
            self._files.create_text(self._version_path(transaction.version), manifest)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"version {transaction.version} was published by another job"
            ) from error

    def _version_path(self, version: int) -> str:
        return join(self.root, "versions", f"{version:010d}.json")

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""
        version, step = 0, 1
        while step:
            if self._files.exists(self._version_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version
