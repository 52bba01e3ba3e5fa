"""Incremental SHA-256 for texts that span many rows and are too large to concatenate into one value."""

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from scholarspark.llm.tasks import ship_package


def sha256_of_parts(
    parts_df: DataFrame, key_col: str, order_col: str, text_cols: Sequence[str]
) -> DataFrame:
    """For each key, compute the hex digest of each text column's values, concatenated by ascending ``order_col``.

    Spark's ``sha2`` needs the whole text at once. Hashing is sequential, so a key's parts still go through one
    task, but they are sorted on disk and only one Arrow batch is held in memory at a time. Null keys form their
    own group, and null texts are treated as empty.
    """
    ship_package(parts_df.sparkSession)
    schema = StructType(
        [
            parts_df.schema[key_col],
            *(StructField(name, StringType()) for name in text_cols),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        for key, group_rows in groupby(rows, lambda row: row[0].as_py()):
            hashers = {name: sha256() for name in text_cols}
            for _, *values in group_rows:
                for hasher, value in zip(hashers.values(), values, strict=True):
                    hasher.update(value.as_py() or b"")
            digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
            yield pa.RecordBatch.from_pylist([{key_col: key, **digests}], arrow_schema)

    sorted_df = parts_df.repartition(key_col).sortWithinPartitions(key_col, order_col)
    return sorted_df.select(
        key_col, *(col(c).cast("binary") for c in text_cols)
    ).mapInArrow(hash_partition, schema)
