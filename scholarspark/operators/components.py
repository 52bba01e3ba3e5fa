"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the lowest-hashed node it is known to be connected to, then
rewrites the edges between the remaining nodes. A constant fraction of nodes is expected to be eliminated
per iteration, so even long paths converge quickly. Each task speeds this up by finding the components of
its own edges locally. No step collects a node's full adjacency list or an entire component.
"""

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from scholarspark.runtime.scratch import ScratchSpace, materialize

# Number of Arrow batches (10,000 edges each by default) that a task holds in memory at a time.
BATCHES_PER_CHUNK = 100


def connected_components(
    edges: DataFrame, batches_per_chunk: int = BATCHES_PER_CHUNK
) -> DataFrame:
    """Map each ``node`` in a ``source``/``target`` edge list to the ``leader`` of its connected component.

    Node IDs are strings. The leader is one of the component's nodes. Use a self-loop to include an isolated node.
    """
    with ScratchSpace(edges.sparkSession, "components") as scratch:
        # Leader candidates depend on how edges are partitioned; materialize them to keep retries deterministic.
        edges = scratch.store(edges.select("source", "target"))
        leader_mappings = []
        while not leader_mappings or not edges.isEmpty():
            assignments = scratch.store(
                _choose_leaders(edges, len(leader_mappings), batches_per_chunk)
            )
            leader_mappings.append(assignments.select("node", "leader"))
            edges = scratch.store(_contract_graph(assignments))

        components = leader_mappings.pop()
        for mapping in reversed(leader_mappings):
            resolved = mapping.join(
                components.toDF("leader", "final"), "leader", "left"
            )
            components = resolved.select(
                "node", coalesce("final", "leader").alias("leader")
            )
        return materialize(components, "components")


def _choose_leaders(edges: DataFrame, seed: int, batches_per_chunk: int) -> DataFrame:
    """Return each node's candidates (``proposed``, one per edge chunk) and the lowest-hashed one as ``leader``."""
    hashes = (
        xxhash64(lit(seed), endpoint).alias(f"{endpoint}_hash")
        for endpoint in ("source", "target")
    )
    candidates = edges.select("source", "target", *hashes).mapInArrow(
        _make_local_leader_finder(batches_per_chunk),
        "node string, leader string, hash long",
    )
    sorted_candidates = sort_array(collect_list(struct("hash", "leader")))["leader"]
    return (
        candidates.groupBy("node")
        .agg(sorted_candidates.alias("proposed"))
        .withColumn("leader", col("proposed")[0])
    )


def _contract_graph(assignments: DataFrame) -> DataFrame:
    """Build the edges between leaders from the candidates, which preserve connectivity with fewer edges."""
    candidate_edges = assignments.select(
        col("leader").alias("one"), explode("proposed").alias("node")
    ).distinct()
    leader_edges = candidate_edges.join(
        assignments.select("node", col("leader").alias("other")), "node"
    ).filter("one != other")
    return leader_edges.select(
        least("one", "other").alias("source"), greatest("one", "other").alias("target")
    ).distinct()


def _make_local_leader_finder(
    batches_per_chunk: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build the ``mapInArrow`` function. It is nested so that executors do not need to import this package."""

    def find_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        root = np.arange(num_nodes)
        while len(left):
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(compressed := root[root], root):
                root = compressed
            roots_differ = root[left] != root[right]
            left = root[left[roots_differ]]
            right = root[right[roots_differ]]
        return root

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            endpoints = pa.concat_arrays(
                [batch[column] for column in ("source", "target") for batch in chunk]
            ).dictionary_encode()
            codes = endpoints.indices.to_numpy()
            hashes = np.empty(len(endpoints.dictionary), np.int64)
            hashes[codes] = np.concatenate(
                [
                    batch[column]
                    for column in ("source_hash", "target_hash")
                    for batch in chunk
                ]
            )
            hash_order = np.argsort(hashes, kind="stable")
            leaders = hash_order[
                find_roots(len(hashes), *np.split(np.argsort(hash_order)[codes], 2))
            ]
            node_ids = endpoints.dictionary
            yield pa.record_batch(
                {
                    "node": node_ids.take(hash_order),
                    "leader": node_ids.take(leaders),
                    "hash": hashes[leaders],
                }
            )

    return find_local_leaders
