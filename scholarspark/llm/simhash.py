"""SimHash near-duplicate detection using an exact self-join of binary tries.

Pairs of trie nodes are traversed together from the root, and a pair is pruned as soon as its Hamming distance
exceeds the error budget. Allowing the full budget from the start would prune almost nothing near the root,
so the 64 bits are treated as a ring of ``max_distance + 1`` blocks. Two matching fingerprints differ in
fewer bits than there are blocks, so by the cycle lemma there is a rotation whose first j blocks always
contain fewer than j differences (Qin and Xiao, "Pigeonring", VLDB 2018). Using one trie per starting block,
with a budget that grows by one bit per block, therefore misses no matches.

Spark expands the top trie levels until every node pair fits in a task, however skewed the prefixes are.
Tasks traverse the rest and emit spanning edges rather than all pairs. Fingerprints are deduplicated before the join.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    explode,
    inline,
    isnull,
    least,
    lit,
    lower,
    lpad,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from scholarspark.llm.columns import pack_columns, unpack_columns
from scholarspark.llm.tasks import map_column, ship_package
from scholarspark.llm.trie import BITS, TrieForest
from scholarspark.operators.components import connected_components
from scholarspark.operators.frames import join_summary, union_by_name
from scholarspark.runtime.scratch import ScratchSpace, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
# Node pairs with more fingerprints than this are split further before being assigned to a task.
MAX_PAIR_KEYS = 500_000

_BITS_PER_STEP = 4
_SHINGLES_PER_BATCH = (1 << 16) - 1
_NODE_PAIR_COLUMNS = ["rotation", "depth", "node", "flips"]


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Replace ``text`` with its 64-bit SimHash ``fingerprint``.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` space-joined words is hashed with XXH64.
    A shorter text forms a single shingle. A bit is set if it is set in more than half of the hashes. Null texts
    and texts with no words get fingerprint 0.
    """

    def fingerprint_batch(texts: pa.StringArray) -> list:
        buffer = b"".join(
            [
                _compute_fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        )
        return [np.frombuffer(buffer, np.int64)]

    return map_column(docs, "text", fingerprint_batch, "fingerprint bigint", keep=False)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's ``doc_id``, hex ``fingerprint`` and near-duplicate group (``component_id``).

    Texts with no words share fingerprint 0 and are matched like any others. See ``group_fingerprints``.
    """
    fingerprints = materialize(
        with_fingerprints(docs.select("doc_id", "text"), shingle_words), "fingerprints"
    )
    groups = group_fingerprints(fingerprints, max_distance)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one unchanged row per near-duplicate group: the one with the smallest ``doc_id``, nulls last.

    Ties on id are broken by text hash, and exact duplicates are reduced to a single row.
    """
    dedup_key = struct(
        isnull("doc_id").alias("anonymous"), "doc_id", xxhash64("text").alias("content")
    )
    groups = near_duplicate_groups(
        docs.select(dedup_key.alias("doc_id"), "text"), shingle_words, max_distance
    )
    # Cast both join keys to string so their types match and the deduplication and join share one document shuffle.
    canonical = groups.filter(col("doc_id") == col("component_id")).select(
        col("doc_id").cast("string").alias("key")
    )
    return unpack_columns(
        pack_columns(docs, key=dedup_key.cast("string"))
        .dropDuplicates(["key"])
        .join(canonical, "key", "semi")
    )


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, max_pair_keys: int = MAX_PAIR_KEYS
) -> DataFrame:
    """Assign a ``component_id`` to each ``doc_id`` and ``fingerprint`` in a materialized DataFrame.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest id
    in the connected component, including the row's own. It is null only if every id in the component is null.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must lie between 0 and {BITS - 1} bits")
    spark = df.sparkSession
    ship_package(spark)
    distinct = materialize(
        df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints"
    )
    with ScratchSpace(spark, "trie-join") as scratch:
        members = _build_node_pairs(distinct, max_distance, max_pair_keys, scratch)
        sorted_df = members.repartition(*_NODE_PAIR_COLUMNS).sortWithinPartitions(
            *_NODE_PAIR_COLUMNS, "key"
        )
        edges = sorted_df.mapInArrow(
            partial(_find_spanning_edges, max_distance=max_distance),
            "source long, target long",
        )
        labels = connected_components(
            edges.select(*(col(name).cast("string") for name in edges.columns))
        )

    matched = labels.select(
        col("node").cast("long").alias("fingerprint"), "leader"
    ).join(distinct, "fingerprint")
    min_ids = matched.groupBy("leader").agg(F.min("first_id").alias("first_id"))
    propagated = join_summary(matched.drop("first_id"), min_ids, ["leader"]).drop(
        "leader"
    )
    components = (
        union_by_name(distinct, propagated)
        .groupBy("fingerprint")
        .agg(F.min("first_id").alias("component_id"))
    )
    return join_summary(df.select("doc_id", "fingerprint"), components, ["fingerprint"])


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(width)), strict=False),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _block_ends(max_distance: int) -> list[int]:
    """Return each block's end offset. Any j consecutive blocks of the ring are at least as long as the first j."""
    return [BITS * block // (max_distance + 1) for block in range(1, max_distance + 2)]


def _distance_limits_by_depth(max_distance: int) -> np.ndarray:
    """Return the maximum Hamming distance allowed for a node pair at each depth."""
    return np.searchsorted(_block_ends(max_distance), np.arange(BITS + 1))


def _build_node_pairs(
    distinct: DataFrame, max_distance: int, max_pair_keys: int, scratch: ScratchSpace
) -> DataFrame:
    """Build the node pairs for tasks to traverse, with one row per member ``key`` (a rotated fingerprint).

    A pair at ``depth`` consists of the prefixes ``node`` and ``node`` XOR ``flips``.
    """
    depth, *_ = block_ends = _block_ends(max_distance)
    rotations = [
        struct(lit(shift).alias("rotation"), _rotate_fingerprint(shift).alias("key"))
        for shift in [0, *block_ends[:-1]]
    ]
    members = distinct.select(
        inline(array(*rotations)), lit(0).cast("long").alias("flips")
    )
    completed = []
    while True:
        prefix = shiftleft(shiftright("key", BITS - depth), BITS - depth)
        node = least(prefix, prefix.bitwiseXOR(col("flips")))
        members = members.select(
            "rotation", lit(depth).alias("depth"), node.alias("node"), "flips", "key"
        )
        has_both_nodes = (col("flips") == 0) | (F.min(prefix) != F.max(prefix))
        sizes = members.groupBy(_NODE_PAIR_COLUMNS).agg(
            count("*").alias("keys"), has_both_nodes.alias("two_sided")
        )
        oversized = sizes.filter(col("keys") > max_pair_keys)
        if depth == BITS or oversized.isEmpty():
            return union_by_name(*completed, members)

        oversized = scratch.store(oversized)
        completed.append(members.join(oversized, _NODE_PAIR_COLUMNS, "anti"))
        step = min(_BITS_PER_STEP, BITS - depth)
        depth += step
        flip_masks = array(
            *(
                shiftleft(lit(bits).cast("long"), BITS - depth)
                for bits in range(1 << step)
            )
        )
        members = scratch.store(
            members.join(oversized.filter("two_sided"), _NODE_PAIR_COLUMNS, "semi")
            .withColumn("further", explode(flip_masks))
            .select(
                "rotation", "key", col("flips").bitwiseOR(col("further")).alias("flips")
            )
            .filter(
                bit_count("flips")
                <= int(_distance_limits_by_depth(max_distance)[depth])
            )
        )


def _rotate_fingerprint(shift: int) -> Column:
    return shiftleft("fingerprint", shift).bitwiseOR(
        shiftrightunsigned("fingerprint", -shift % BITS)
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for rotation, depth, node, flips, key in _rebatch_by_node_pair(batches):
        is_pair_start = _mark_run_starts(np.stack([rotation, depth, node, flips]))
        run_starts = np.flatnonzero(
            is_pair_start | _mark_run_starts(np.stack([key >> (BITS - depth)]))
        )
        forest = TrieForest(key, run_starts)
        second_nodes = np.flatnonzero(~is_pair_start[run_starts])
        pairs = np.hstack(
            [
                forest.sibling_pairs(flips[run_starts] == 0),
                [second_nodes - 1, second_nodes],
            ]
        )
        roots = forest.connect(pairs, _distance_limits_by_depth(max_distance))
        fingerprint = (key >> rotation | key << (-rotation % BITS)).view(np.int64)
        non_root_mask = roots != np.arange(len(roots))
        yield pa.record_batch(
            {
                "source": fingerprint[non_root_mask],
                "target": fingerprint[roots[non_root_mask]],
            }
        )


def _rebatch_by_node_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch sorted input into column arrays so that no node pair is split across batches."""
    pending = []
    for batch in filter(len, batches):
        columns = np.array(
            [batch[name].to_numpy() for name in [*_NODE_PAIR_COLUMNS, "key"]], np.int64
        ).view(np.uint64)
        last_pair_start = np.flatnonzero(_mark_run_starts(columns[:-1]))[-1]
        if last_pair_start or (
            pending and (pending[0][:-1, 0] != columns[:-1, 0]).any()
        ):
            yield np.hstack([*pending, columns[:, :last_pair_start]])
            pending = []
        pending.append(columns[:, last_pair_start:])
    if pending:
        yield np.hstack(pending)


def _mark_run_starts(columns: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first row and every row that differs from the previous one."""
    return np.append(True, (columns[:, 1:] != columns[:, :-1]).any(axis=0))
