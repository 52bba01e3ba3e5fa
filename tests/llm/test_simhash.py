"""Test SimHash fingerprints against a reference implementation, and groups against an all-pairs comparison."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from scholarspark.llm import queries, simhash
from tests.llm.support import (
    SMALL_BATCH_SETTINGS,
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    input_rows,
    session_settings,
    collect_sorted_values,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(
    ids: list[int | None], fingerprints: list[int], max_distance: int = 4
) -> list[int | None]:
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    min_ids = np.array([np.inf if doc_id is None else doc_id for doc_id in ids])
    while not np.array_equal(
        next_min_ids := np.where(adjacency, min_ids, np.inf).min(axis=1), min_ids
    ):
        min_ids = next_min_ids
    return [None if np.isinf(doc_id) else int(doc_id) for doc_id in min_ids]


def reference_groups(rows: list[dict]) -> list[dict]:
    ids = [row["doc_id"] for row in rows]
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    return [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprint:016x}",
            "component_id": component,
        }
        for doc_id, fingerprint, component in zip(
            ids, fingerprints, reference_components(ids, fingerprints), strict=True
        )
    ]


def test_simhash_groups_match_reference(spark, typical_dir):
    assert_same_rows(
        reference_groups(input_rows(typical_dir, "documents")),
        queries.simhash_groups(spark, typical_dir),
    )


def test_edge_case_groups_match_reference(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_documents()), "fingerprint", "component_id"
    )
    assert_same_rows(
        reference_groups(make_edge_case_documents()),
        simhash.near_duplicate_groups(docs),
    )


@pytest.mark.parametrize(
    ("max_distance", "max_pair_keys"), [(4, 10_000), (4, 150), (0, 1), (7, 10_000)]
)
def test_finds_all_matches_at_max_distance_in_chains_and_with_skewed_prefixes(
    spark, max_distance, max_pair_keys
):
    rng = random.Random(max_distance)

    def flip_random_bits(value: int, num_bits: int, positions=range(64)) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))

    fingerprints = [0, 1, 2**64 - 1, 2**63, 2**63 - 1]
    for _ in range(400):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(3):
            fingerprints.append(
                flip_random_bits(fingerprints[-1], max_distance + rng.randint(0, 1))
            )
    centre = rng.getrandbits(64)
    fingerprints += [
        flip_random_bits(centre, rng.randint(0, 7), range(0, 64, 3)) for _ in range(500)
    ]
    fingerprints += [centre >> 44 << 44 | rng.getrandbits(44) for _ in range(300)]
    ids = rng.sample(range(len(fingerprints)), len(fingerprints))

    signed_values = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    rows = [
        {"doc_id": doc_id, "fingerprint": value}
        for doc_id, value in zip(ids, signed_values, strict=True)
    ]
    fingerprints_df = table(spark, rows, "doc_id long, fingerprint long")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        groups_df = simhash.group_fingerprints(
            fingerprints_df, max_distance, max_pair_keys
        )
    expected = zip(
        ids, reference_components(ids, fingerprints, max_distance), strict=True
    )
    assert collect_sorted_values(groups_df, "doc_id", "component_id") == sorted(
        expected
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    long_text = generate_text(1, 3000)
    text_a = generate_text(2, 100)
    text_b = generate_text(3, 100)
    rows = [
        (5, long_text + " more"),
        (6, long_text),
        (None, long_text),
        (7, text_a),
        (7, text_a),
        (7, text_b),
        (9, None),
        (8, ""),
    ]
    rows += [(None, "anonymous")] * 2
    docs = with_conflicting_columns(
        documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]),
        "identity",
    )
    with session_settings(spark, SMALL_BATCH_SETTINGS):
        deduped_df = simhash.drop_near_duplicates(docs)
        assert deduped_df.columns == docs.columns
        assert set(collect_sorted_values(deduped_df, "doc_id", "text")) == {
            rows[0],
            rows[3],
            rows[5],
            rows[7],
            rows[8],
        }
        assert deduped_df.count() == 5


def test_accepts_empty_input_and_rejects_invalid_distance(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="distance"):
        simhash.near_duplicate_groups(documents(spark, []), max_distance=64)
