"""Exact top-k search by integer inner product.

Rows are randomly partitioned into bounded shards, so duplicate vectors cannot cause skew. Each task
searches one shard's ball tree for one bounded block of queries. Each query probes the shards in rounds of
increasing size, carrying its kth best score into the next round as a threshold that prunes from the root.
Neither queries nor rows are collected or broadcast.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from scholarspark.llm.ball_tree import HIGHEST, LOWEST, ShardSearch
from scholarspark.llm.tasks import ship_package
from scholarspark.operators.frames import union_by_name
from scholarspark.runtime.scratch import ScratchSpace, materialize

SHARD_ROWS = 65_536
BLOCK_QUERIES = 8_192

_WAVE_GROWTH = 16
_HITS_SCHEMA = "query long, query_id long, vec_id long, score long"


def quantize_vector(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component to floor(scale * x), clamped to 64 bits. Return null if any is null or non-finite."""
    all_finite = forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    scaled = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(all_finite, scaled)


def top_k_neighbours(
    df: DataFrame,
    vector: Column,
    is_query: Column,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return each query's top ``k`` other rows as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``vector`` is an integer array. Ties are broken by ascending ``vec_id``. Rows with a null id, vector or
    component are excluded. Shorter vectors are zero-padded, and scores are clamped to the 64-bit range.
    Duplicate rows are treated as separate queries and candidates. Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = df.sparkSession
    ship_package(spark)
    candidates = df.select(
        col("vec_id").cast("long"),
        vector.cast("array<long>").alias("vector"),
        is_query.alias("is_query"),
    )
    candidates = candidates.withColumn("row", monotonically_increasing_id())
    with ScratchSpace(spark, "top-k") as scratch:
        candidates = scratch.store(
            candidates.filter(col("vec_id").isNotNull() & forall("vector", isnotnull))
        )
        row_count, query_count = candidates.agg(
            count("*"), count_if("is_query")
        ).first()
        num_shards = max(
            math.ceil(row_count / shard_rows), spark.sparkContext.defaultParallelism
        )
        candidates = candidates.withColumn(
            "shard", pmod(xxhash64("row"), lit(num_shards))
        )
        queries = candidates.filter("is_query").select(
            col("row").alias("query"),
            col("vec_id").alias("query_id"),
            col("vector").alias("query_vector"),
            col("shard").alias("home"),
        )

        top_k, num_probed = None, 0
        while num_probed < num_shards:
            offsets = range(
                num_probed, min(max(1, num_probed * _WAVE_GROWTH), num_shards)
            )
            num_blocks = max(
                1, math.ceil(query_count * len(offsets) / num_shards / block_queries)
            )
            hits = _search_wave(
                candidates,
                _with_top_k_threshold(queries, top_k, k),
                offsets,
                num_shards,
                num_blocks,
                k,
            )
            ranked = _keep_top_k(
                hits if top_k is None else union_by_name(top_k.drop("rank"), hits), k
            )
            num_probed = offsets.stop
            top_k = (
                scratch.store(ranked)
                if num_probed < num_shards
                else materialize(ranked, "top-k")
            )
    return top_k.select("query_id", "rank", "vec_id", "score")


def _with_top_k_threshold(
    queries: DataFrame, top_k: DataFrame | None, k: int
) -> DataFrame:
    """Add each query's current kth hit as ``bar_score`` and ``bar_id``, or nulls if it has fewer than k hits."""
    if top_k is None:
        return queries.withColumns(
            dict.fromkeys(["bar_score", "bar_id"], lit(None).cast("long"))
        )
    kth_hits = top_k.filter(col("rank") == k).select("query", "score", "vec_id")
    return queries.join(kth_hits.toDF("query", "bar_score", "bar_id"), "query", "left")


def _search_wave(
    candidates: DataFrame,
    queries: DataFrame,
    offsets: range,
    num_shards: int,
    num_blocks: int,
    k: int,
) -> DataFrame:
    """Run one search round, probing the shards at ``offsets`` from each query's own shard."""
    probes = queries.withColumn(
        "step", explode(sequence(lit(offsets.start), lit(offsets.stop - 1)))
    )
    probes = probes.withColumns(
        {
            "visited_shard": (col("home") + col("step")) % num_shards,
            "query_block": pmod(xxhash64("query", "home"), lit(num_blocks)).cast("int"),
        }
    )
    replicated = candidates.select("row", "vec_id", "vector", "shard")
    replicated = replicated.withColumn(
        "block", explode(sequence(lit(0), lit(num_blocks - 1)))
    )
    tiles = replicated.groupBy("shard", "block").cogroup(
        probes.groupBy("visited_shard", "query_block")
    )
    return tiles.applyInArrow(
        lambda shard, block: _search_tile(shard, block, k), _HITS_SCHEMA
    )


def _keep_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return hits.withColumn("rank", rank).filter(col("rank") <= k)


def _search_tile(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    query_idx = row_idx = scores = np.zeros(0, np.int64)
    shard = shard.sort_by("vec_id")
    if len(shard) and len(block):
        vectors, queries = _to_padded_matrices(shard["vector"], block["query_vector"])
        self_idx = pc.index_in(block["query"], shard["row"]).fill_null(-1).to_numpy()
        thresholds = (
            block["bar_score"].fill_null(LOWEST).to_numpy(),
            block["bar_id"].fill_null(HIGHEST).to_numpy(),
        )
        query_idx, row_idx, scores = ShardSearch(
            shard["vec_id"].to_numpy(), vectors, queries, self_idx, thresholds, k
        ).run()
    query_cols = {name: block[name].take(query_idx) for name in ("query", "query_id")}
    return pa.table(
        {**query_cols, "vec_id": shard["vec_id"].take(row_idx), "score": scores}
    )


def _to_padded_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert integer list columns to zero-padded matrices of equal width."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(row_lengths.max() for row_lengths in lengths))
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, row_lengths in zip(matrices, columns, lengths, strict=True):
        matrix[np.arange(width) < row_lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
    return matrices
