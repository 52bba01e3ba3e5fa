"""Distributed tall-and-skinny matrices with one row per word. Only results up to width x width are collected."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr


def vector_sum(df: DataFrame, keys: list[str], width: int) -> DataFrame:
    """Sum ``vector`` times ``weight`` per group, returning zeros for groups whose vectors are all null."""
    sum_exprs = ", ".join(
        f"zeroifnull(sum(weight * vector[{column}]))" for column in range(width)
    )
    return df.groupBy(*keys).agg(expr(f"array({sum_exprs})").alias("vector"))


def multiply_by_matrix(df: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Multiply each ``vector`` by a small local matrix."""

    @arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        result = (
            vectors.flatten().to_numpy().reshape(len(vectors), len(matrix)) @ matrix
        )
        return pa.FixedSizeListArray.from_arrays(result.ravel(), matrix.shape[1]).cast(
            pa.list_(pa.float64())
        )

    return df.withColumn("vector", multiply("vector"))


def sum_over_blocks(
    df: DataFrame, block_fn: Callable[[np.ndarray], np.ndarray], width: int
) -> np.ndarray:
    """Apply ``block_fn`` to each block of vectors and sum the resulting small matrices."""

    def compute_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = block_fn(
                batch["vector"].flatten().to_numpy().reshape(len(batch), width)
            ).ravel()
            yield pa.record_batch({"cell": np.arange(len(values)), "value": values})

    total = block_fn(np.zeros((0, width)))
    cell_sums = (
        df.select("vector")
        .mapInArrow(compute_partials, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    total.flat[cell_sums[0].to_numpy()] = cell_sums[1].to_numpy()
    return total
