"""Immutable JSON Lines archive of each batch's raw payloads."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    expr,
    from_json,
    instr,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    octet_length,
    replace,
    rtrim,
    sha2,
    split_part,
    struct,
    substring_index,
    to_json,
    unhex,
    when,
)

from scholarspark.operators.frames import broadcast_if_small, union_by_name
from scholarspark.runtime.files import Files, join, unique_name
from scholarspark.sources.catalog import DELIVERY_ID
from scholarspark.sources.json_lines import line_order

_FOLDER_PREFIX = "batch_id="
# Each bundle line is a JSON object: the lineage fields, followed by an ``item`` field with the payload.
_LINEAGE_COLUMNS = {
    "batch_id": "string",
    "response_id": "bigint",
    "step": "bigint",
    "item_position": "bigint",
}
_ITEM_MEMBER = ',"item":'
_FILE_LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary, batch_id string"
_BYTE_ORDER_MARK = "\ufeff"
# ``monotonically_increasing_id`` stores the row number within a partition in the lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


class Archive:
    """Raw text archive with a separate layout for each ingestion path.

    ``batches/batch_id=<id>`` holds the raw lines of one run, and ``imports/import=<name>/batch_id=<id>``
    holds batches archived in bulk. Lines are range-partitioned before writing, so a large batch is
    distributed across many tasks and its part numbers follow delivery order.
    ``bundles/<name>`` holds items from saved responses, where there are too many fetches for one folder each.
    ``portions/batch_id=<id>`` holds streamed lines with their ids, which define the order across micro-batches.

    Each write is staged and then committed with a single rename, so existing folders are complete and immutable.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = str(root)
        layouts = ("batches", "imports", "bundles", "portions")
        self._batches, self._imports, self._bundles, self._portions = (
            join(root, name) for name in layouts
        )
        self._spark = spark
        self._files = Files(spark)

    def batch_ids(self) -> list[str]:
        """Return the ids of the batches archived by ``add_batch``."""
        return [
            unquote(name.removeprefix(_FOLDER_PREFIX))
            for name in self._files.names(self._batches)
        ]

    def batch_path(self, batch_id: str) -> str:
        """Return a batch's existing folder, or the path ``add_batch`` would write it to."""
        name = _folder_name(batch_id)
        import_path = self._files.first_match(self._imports, f"import=*/{name}")
        return (
            join(self._imports, import_path)
            if import_path
            else join(self._batches, name)
        )

    def add_batch(
        self, batch_id: str, lines: DataFrame, order_by: Sequence[str]
    ) -> str:
        """Archive the ``payload`` column as one batch, even if it is empty, and return the folder."""
        folder = self.batch_path(batch_id)
        if not self._files.exists(folder):
            with self._published_as(self._batches, _folder_name(batch_id)) as temp_path:
                _ordered_writer(lines, order_by, lit(False)).text(temp_path)
        return folder

    def add_batches(self, lines: DataFrame, order_by: Sequence[str]) -> None:
        """Archive each ``payload`` under its ``batch_id`` in one pass, skipping batches already archived."""
        for folder in self._folders_of_batches():
            # Selecting only the partition column lists the archived files without opening them.
            files = (
                self._spark.read.schema(_FILE_LISTING_SCHEMA)
                .format("binaryFile")
                .load(folder)
            )
            lines = lines.join(
                files.select(_stored_batch_id()).distinct(), "batch_id", "left_anti"
            )

        sort_key = struct(*order_by)
        has_bom = col("payload").startswith(_BYTE_ORDER_MARK)
        is_batch_start = lit(False)
        if not lines.filter(has_bom).isEmpty():
            first_line = F.min(
                struct(sort_key.alias("place"), has_bom.alias("marked"))
            ).alias("first_line")
            bom_first_lines = (
                lines.groupBy("batch_id").agg(first_line).filter("first_line.marked")
            )
            lines = lines.join(broadcast_if_small(bom_first_lines), "batch_id", "left")
            is_batch_start = sort_key == col("first_line.place")
        with self._published_as(
            self._imports, unique_name("import=lines")
        ) as temp_path:
            _ordered_writer(
                lines, ["batch_id", *order_by], is_batch_start, "batch_id"
            ).partitionBy("batch_id").text(temp_path)

    def add_bundle(self, items: DataFrame) -> DataFrame:
        """Archive ``extract_page_items`` rows with their batch, page and position, and return them as ``read`` does.

        Pages are ordered by ``step`` if present, otherwise by ``response_id``.
        """
        lineage = to_json(
            struct(*(name for name in _LINEAGE_COLUMNS if name in items.columns))
        )
        line = concat(
            rtrim(lineage, lit("}")), lit(_ITEM_MEMBER), "item_json", lit("}")
        )
        name = unique_name("bundle")
        with self._published_as(self._bundles, name) as temp_path:
            items.select(line).write.text(temp_path)
        return self._read_bundles([join(self._bundles, name)])

    def add_portion(self, batch_id: str, lines: DataFrame) -> None:
        """Archive the ``line_id`` and ``payload`` of a micro-batch, unless it is already archived."""
        name = _folder_name(batch_id)
        if not self._files.exists(join(self._portions, name)):
            with self._published_as(self._portions, name) as temp_path:
                lines.select("line_id", "payload").write.json(temp_path)

    def has_portions(self) -> bool:
        """Return whether ``add_portion`` has archived any micro-batches. Only their lines have a ``delivery_id``."""
        return self._files.first_match(self._portions, f"{_FOLDER_PREFIX}*") is not None

    def read(self) -> DataFrame:
        """Read all archived lines as ``batch_id``, ``line_order`` and ``payload``.

        ``line_order`` sorts a batch's lines in delivery order. Streamed lines have a ``delivery_id``
        instead, and items from saved responses also have a ``response_id``.
        """
        bundle_lines = self._read_bundles(
            list(filter(self._files.exists, [self._bundles]))
        )
        dfs = [bundle_lines.withColumn(DELIVERY_ID, lit(None).cast("long"))]
        dfs += map(self._read_batches, self._folders_of_batches())
        if self._files.first_match(self._portions, f"{_FOLDER_PREFIX}*"):
            streamed = self._spark.read.schema(
                "line_id bigint, payload string, batch_id string"
            ).json(self._portions)
            dfs.append(streamed.withColumnRenamed("line_id", DELIVERY_ID))
        return union_by_name(*dfs)

    def _folders_of_batches(self) -> list[str]:
        patterns = {
            self._batches: f"{_FOLDER_PREFIX}*",
            self._imports: f"import=*/{_FOLDER_PREFIX}*",
        }
        return [
            folder
            for folder, pattern in patterns.items()
            if self._files.first_match(folder, pattern)
        ]

    def _read_batches(self, folder: str) -> DataFrame:
        lines = self._spark.read.schema("payload string, batch_id string").text(folder)
        part_number = split_part(col("_metadata.file_name"), lit("-"), lit(2)).cast(
            "int"
        )
        return lines.select(
            _stored_batch_id(), line_order(part_number).alias("line_order"), "payload"
        )

    def _read_bundles(self, folders: list[str]) -> DataFrame:
        line = col("line")
        lineage = concat(substring_index(line, _ITEM_MEMBER, 1), lit("}"))
        lineage = from_json(lineage, ", ".join(map(" ".join, _LINEAGE_COLUMNS.items())))
        item_start = instr(line, _ITEM_MEMBER) + len(_ITEM_MEMBER)
        lines = self._spark.read.schema("line string").text(
            folders, recursiveFileLookup=True
        )
        page_order = "coalesce(origin.step, origin.response_id)"
        return lines.withColumn("origin", lineage).select(
            "origin.batch_id",
            expr(
                f"struct({page_order} AS file, 0 AS split, origin.item_position AS line) AS line_order"
            ),
            line.substr(item_start, length(line) - item_start).alias("payload"),
            "origin.response_id",
        )

    @contextmanager
    def _published_as(self, folder: str, name: str) -> Iterator[str]:
        temp_path = join(folder, unique_name("_draft"))
        try:
            yield temp_path
            self._files.move(temp_path, join(folder, name))
        finally:
            self._files.remove(temp_path)


def _folder_name(batch_id: str) -> str:
    if not re.fullmatch(r"[\w.-]+", batch_id, re.ASCII):
        raise ValueError(f"not a plain batch id: {batch_id!r}")
    return _FOLDER_PREFIX + batch_id


def _stored_batch_id() -> Column:
    """Coalesce ``batch_id`` to an empty string, because Spark reads empty partition values as null."""
    return coalesce("batch_id", lit("")).alias("batch_id")


def _ordered_writer(
    lines: DataFrame, order_by: Sequence[str], is_batch_start: Column, *extra_cols: str
) -> DataFrameWriter:
    """Return a writer for sorted lines. Readers strip a file's leading BOM, so double it if it is part of the payload."""
    single_line = replace(replace("payload", lit("\r"), lit(" ")), lit("\n"), lit(" "))
    is_file_start = (col("_row") % _ROWS_PER_PARTITION == 0) | is_batch_start
    bom = when(
        is_file_start & col("payload").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    ordered = lines.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    ordered = ordered.withColumn("_row", monotonically_increasing_id())
    # Write one file per task and batch, so the part number alone determines file order.
    return ordered.select(
        *extra_cols, concat(bom, single_line).alias("payload")
    ).write.option("maxRecordsPerFile", 0)


def summarize_batches(archived_lines: DataFrame) -> DataFrame:
    """Compute per-batch metrics from ``Archive.read`` for reconciling the archive with its source.

    Lines are compared by SHA-256 to shuffle digests instead of full payloads.
    """
    ordered_checksum = struct("line_order", md5("payload").alias("md5"))
    payload_stats = archived_lines.groupBy("batch_id", unhex(sha2("payload", 256))).agg(
        count("*").alias("lines"),
        F.sum(octet_length("payload")).alias("bytes"),
        F.min(ordered_checksum).alias("first"),
        F.max(ordered_checksum).alias("last"),
    )
    return payload_stats.groupBy("batch_id").agg(
        F.sum("lines").alias("line_count"),
        count("*").alias("distinct_lines"),
        F.sum("bytes").alias("byte_count"),
        F.min("first")["md5"].alias("first_line_md5"),
        F.max("last")["md5"].alias("last_line_md5"),
    )
