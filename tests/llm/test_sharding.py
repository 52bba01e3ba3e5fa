"""Test shard balance, contiguous positions, and minimal data movement between slot map versions."""

import zlib
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from scholarspark.llm import queries
from scholarspark.llm.sharding import SlotMap, assign_shards, write_shards
from tests.brute_force import group_by_key
from tests.llm.support import (
    documents,
    has_native_plan,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    input_rows,
    collect_rows,
    collect_sorted_values,
)


def sum_sizes_by(rows: list[dict], key: str = "shard") -> list[int]:
    return [
        sum(sizes)
        for sizes in group_by_key((row[key], row["size"]) for row in rows).values()
    ]


def assert_contiguous_positions(rows: list[dict], position_col: str) -> None:
    for positions in group_by_key(
        (row["shard"], row[position_col]) for row in rows
    ).values():
        assert sorted(positions) == list(range(len(positions)))


def make_duplicate_documents(spark, count: int):
    return spark.range(count).select(
        col("id").alias("doc_id"), lit("the same text").alias("text")
    )


def test_documents_are_balanced_across_forty_shards(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    result_df = queries.balanced_shards(spark, sf_dir)
    rows = collect_rows(result_df)
    text_bytes_by_id = {
        row["doc_id"]: row["text"].encode() for row in input_rows(sf_dir, "documents")
    }
    assert has_native_plan(result_df)
    assert sorted(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in rows
    ) == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text))
        for doc_id, text in text_bytes_by_id.items()
    )
    assert {row["shard"] for row in rows} == set(range(40))
    assert max(sum_sizes_by(rows)) <= 1.001 * min(sum_sizes_by(rows))
    assert_contiguous_positions(rows, "slot")


def test_edge_case_sharding_preserves_columns_and_is_deterministic(spark, tmp_path):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_documents()), "Shard", "size"
    )
    rows = collect_rows(assign_shards(docs, 3, str(tmp_path)))
    assert Counter(row["size"] for row in rows) == Counter(
        len((row["text"] or "").encode()) + 16 for row in make_edge_case_documents()
    )
    assert {(row["row"], row["a.b"]) for row in rows} == {("mine", "mine")}
    assert max(sum_sizes_by(rows)) - min(sum_sizes_by(rows)) <= max(
        sum_sizes_by(rows, "virtual_slot")
    )
    assert_contiguous_positions(rows, "position")
    assert_same_rows(assign_shards(docs.repartition(5), 3, str(tmp_path)), rows)


def test_adding_shard_moves_proportional_share_and_retains_previous_map(
    spark, tmp_path
):
    docs = make_duplicate_documents(spark, 20_000)
    before = dict(
        collect_sorted_values(assign_shards(docs, 9, str(tmp_path)), "doc_id", "shard")
    )
    after = collect_rows(assign_shards(docs, 10, str(tmp_path)))
    assert sum(row["shard"] != before[row["doc_id"]] for row in after) <= 0.11 * len(
        after
    )
    assert max(sum_sizes_by(after)) <= 1.01 * min(sum_sizes_by(after))
    assert sorted(path.name for path in tmp_path.glob("0*.json")) == [
        "00000001.json",
        "00000002.json",
    ]
    with pytest.raises(FileExistsError):
        SlotMap.latest(spark, str(tmp_path)).save(spark, str(tmp_path))


def test_heavily_duplicated_row_is_distributed_evenly_and_deterministically(
    spark, tmp_path
):
    docs = make_duplicate_documents(spark, 6000).withColumn(
        "doc_id", when(col("doc_id") % 3 > 0, col("doc_id"))
    )
    rows = collect_rows(assign_shards(docs, 40, str(tmp_path)))
    assert max(sum_sizes_by(rows)) <= 1.02 * min(sum_sizes_by(rows))
    assert_contiguous_positions(rows, "position")
    assert_same_rows(assign_shards(docs.repartition(5), 40, str(tmp_path)), rows)


@given(
    st.lists(
        st.tuples(st.integers(0, 1000), st.integers(-1, 7)), min_size=1, max_size=60
    ),
    st.integers(1, 8),
)
def test_any_map_rebalances_to_within_one_slot(slots, num_shards):
    sizes, owners = map(list, zip(*slots, strict=True))
    new_map = SlotMap(1, 8, owners).rebalanced(sizes, num_shards)
    loads = [
        sum(
            size
            for size, owner in zip(sizes, new_map.owners, strict=True)
            if owner == n
        )
        for n in range(num_shards)
    ]
    assert set(new_map.owners) <= set(range(num_shards))
    assert max(loads) - min(loads) <= max(sizes)
    assert new_map.rebalanced(sizes, num_shards) is new_map


def test_output_is_partitioned_by_shard(spark, tmp_path):
    sharded_df = assign_shards(
        make_duplicate_documents(spark, 100), 4, str(tmp_path / "maps")
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*"))) == 4
    assert_same_rows(spark.read.parquet(str(tmp_path / "shards")), sharded_df)


def test_accepts_empty_input_and_rejects_zero_shards(spark, tmp_path):
    assert assign_shards(documents(spark, []), 3, str(tmp_path)).isEmpty()
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(documents(spark, []), 0, str(tmp_path))
