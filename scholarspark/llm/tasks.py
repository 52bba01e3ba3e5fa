"""Helpers for running Arrow and NumPy code on executors in size-bounded batches."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from scholarspark.llm.columns import named, exclude_column_names
from scholarspark.runtime.files import Files, join, unique_name
from scholarspark.runtime.scratch import new_scratch_folder

# Batch size limit, in bytes of text or list elements. A single larger value is never split.
MAX_BATCH_SIZE = 4 << 20

_PACKAGE = Path(__file__).parents[1]
_ARCHIVE_LABEL = f"{_PACKAGE.name}-code"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on current and future executors, once per application."""
    sc = spark.sparkContext
    if not _PACKAGE.is_dir() or any(_ARCHIVE_LABEL in path for path in sc.listFiles):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    path = join(new_scratch_folder(spark, "code"), unique_name(_ARCHIVE_LABEL) + ".zip")
    Files(spark).create_bytes(path, buffer.getvalue())
    sc.addPyFile(path)


def map_column(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Sequence],
    result_ddl: str,
    keep: bool = True,
) -> DataFrame:
    """Apply ``func`` to batches of a string or array column and add the columns declared in ``result_ddl``.

    Strings are passed as valid UTF-8, with nulls replaced by empty strings. Each task uses its own copy of
    ``func``. The input column is returned unchanged if ``keep`` is set. Does not shuffle.
    """
    ship_package(df.sparkSession)
    new_fields = StructType.fromDDL(result_ddl)
    arrow_types = [to_arrow_type(field.dataType) for field in new_fields]
    passthrough = exclude_column_names(
        df.columns, new_fields.names if keep else [*new_fields.names, column]
    )
    input_cols = [*passthrough, *exclude_column_names([column], passthrough)]
    col_idx = [name.lower() for name in input_cols].index(column.lower())

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (
                batch[col_idx]
                if pa.types.is_nested(batch[col_idx].type)
                else _to_string_array(batch[col_idx])
            )
            for start, end in portions(_value_lengths(values), MAX_BATCH_SIZE):
                results = [
                    pa.array(data, dtype)
                    for data, dtype in zip(
                        func(values[start:end]), arrow_types, strict=True
                    )
                ]
                yield pa.record_batch(
                    batch[start:end].columns[: len(passthrough)] + results,
                    passthrough + new_fields.names,
                )

    # Alias columns by position, because ``mapInArrow`` treats a dot in a name as struct field access.
    aliased_df = df.select(
        *(
            named(name).alias(f"column_{number}")
            for number, name in enumerate(input_cols)
        )
    )
    return aliased_df.mapInArrow(
        map_batches,
        StructType([*(df.schema[name] for name in passthrough), *new_fields]),
    )


def portions(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into contiguous ranges, each totalling at most ``limit`` plus the size of its last item."""
    starts = np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1))
    return pairwise([*starts.tolist(), len(sizes)])


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def indices_within_segments(sizes: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment, given consecutive segment sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def _value_lengths(values: pa.Array) -> np.ndarray:
    length_func = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy()


def _to_string_array(values: pa.Array) -> pa.StringArray:
    texts = values.cast(pa.string()).fill_null("")
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in texts.cast(pa.binary()).to_pylist()
            ]
        )
    return texts
