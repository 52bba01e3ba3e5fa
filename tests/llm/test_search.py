"""Test the ball-tree search against brute-force pairwise scoring."""

import math
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from scholarspark.llm import queries, search
from scholarspark.llm.ball_tree import HIGHEST, LOWEST, ShardSearch
from scholarspark.sources.tables import table_path
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_values


def reference_neighbours(rows: list[tuple], k: int = 5) -> list[tuple]:
    def clamp_to_int64(value: int) -> int:
        return min(max(value, LOWEST), HIGHEST)

    valid_rows = [
        (vec_id, [clamp_to_int64(math.floor(256 * x)) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    neighbours = []
    for index, (query_id, query) in enumerate(valid_rows):
        if query_id % 50 == 0:
            candidates = valid_rows[:index] + valid_rows[index + 1 :]
            scored = [
                (-clamp_to_int64(sum(map(int.__mul__, query, vector))), vec_id)
                for vec_id, vector in candidates
            ]
            neighbours += [
                (query_id, rank, vec_id, -neg_score)
                for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
            ]
    return sorted(neighbours)


def run_neighbour_search(spark, rows: list[tuple], **size_options) -> list[tuple]:
    records = [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows]
    embeddings_df = with_conflicting_columns(
        table(spark, records, "vec_id long, embedding array<double>"),
        "vector",
        "score",
        "shard",
    )
    neighbours_df = search.top_k_neighbours(
        embeddings_df,
        search.quantize_vector("embedding"),
        col("vec_id") % 50 == 0,
        5,
        **size_options,
    )
    return collect_sorted_values(neighbours_df, "query_id", "rank", "vec_id", "score")


def test_nearest_embeddings_match_duckdb(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    with duckdb.connect() as conn:
        conn.read_parquet(table_path(sf_dir, "embeddings")).create_view("embeddings")
        expected = conn.sql(queries.NEAREST_EMBEDDINGS_SQL).to_arrow_table()
    actual = queries.nearest_embeddings(spark, sf_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 200, "block_queries": 20}])
def test_handles_ties_duplicates_and_edge_case_vectors(spark, sizes):
    rng = random.Random(5)
    rows = [
        (
            n,
            (
                [1.0, 1.0, 1.0]
                if n % 3 == 0
                else [rng.randint(-4, 4) / 4 for _ in range(3)]
            ),
        )
        for n in range(4000)
    ]
    edge_cases = [
        None,
        [],
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [0.0] * 3,
        [-0.001],
        [0.1] * 5,
        [0, 0, 0, 0, 0, 1e30],
    ]
    rows += [(-50 * n, vector) for n, vector in enumerate(edge_cases, 1)] + [
        (None, [9.0]),
        rows[100],
        (-1, edge_cases[-1]),
    ]
    rows += [
        (-1000, [0, 0, 0, 0, 0, 0, 2.0**20 + 1 / 256]),
        (-2, [0, 0, 0, 0, 0, -1e30, 2.0**20 + 1 / 256]),
    ]
    assert run_neighbour_search(spark, rows, **sizes) == reference_neighbours(rows)


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])], [(0, [1.0]), (1, [-1.0]), (2, [])]],
)
def test_handles_fewer_than_k_rows(spark, rows):
    assert run_neighbour_search(spark, rows) == reference_neighbours(rows)


def count_dot_products(
    vectors: np.ndarray, query_vectors: np.ndarray, bar_score: int = LOWEST
) -> int:
    thresholds = np.full(len(query_vectors), bar_score), np.full(
        len(query_vectors), HIGHEST
    )
    shard_search = ShardSearch(
        np.arange(len(vectors)),
        vectors,
        query_vectors,
        np.full(len(query_vectors), -1),
        thresholds,
        5,
    )
    shard_search.run()
    return shard_search.products


def test_bounds_prune_clusters_and_duplicates_and_shared_threshold_prunes_more():
    rng = np.random.default_rng(0)
    clustered = rng.integers(-200, 200, (20, 16)).repeat(1000, axis=0) + rng.integers(
        -3, 3, (20_000, 16)
    )
    query_vectors = clustered[::500]
    assert count_dot_products(clustered, query_vectors) < 0.25 * len(clustered) * len(
        query_vectors
    )
    assert count_dot_products(
        np.ones((20_000, 16), np.int64), query_vectors
    ) < 0.02 * len(clustered) * len(query_vectors)
    assert count_dot_products(clustered, query_vectors, bar_score=10**7) == 0
