"""Test source targets against a reference water-filling algorithm, and training positions against their schedules."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, get, lit

from scholarspark.llm import mixing, queries
from tests.llm.support import (
    SMALL_BATCH_SETTINGS,
    documents,
    has_native_plan,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    input_rows,
    collect_rows,
    session_settings,
    collect_sorted_values,
)


def reference_targets(rows: list[dict]) -> dict:
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets, budget = (
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sources)},
        {},
        sizes.total(),
    )
    while over_cap := [
        name
        for name in weights
        if budget * weights[name] / sum(weights.values()) > 3 * sizes[name]
    ]:
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            budget -= targets[source]
            del weights[source]
    return targets | {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_near_targets(mix_rows: list[dict], doc_rows: list[dict]) -> None:
    assert Counter((row["doc_id"], row["size"]) for row in mix_rows) == Counter(
        (row["doc_id"], len(split_words(row["text"]))) for row in doc_rows
    )
    for source, target in reference_targets(doc_rows).items():
        source_rows = [row for row in mix_rows if row["source"] == source]
        assert [row["target"] for row in source_rows] == pytest.approx(
            [target] * len(source_rows)
        )
        assert {row["source_size"] for row in source_rows} == {
            sum(row["size"] for row in source_rows)
        }
        assert (
            abs(sum(row["taken"] for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )
        assert all(row["taken"] <= 3 * row["size"] for row in source_rows)


def make_schedules_df(spark, **weights):
    rows = [
        {"source": source, "weights": schedule} for source, schedule in weights.items()
    ]
    return table(spark, rows, "source string, weights array<double>")


def test_source_mix_meets_targets_and_is_deterministic(spark, typical_dir):
    mix_df = queries.source_mix(spark, typical_dir)
    assert has_native_plan(mix_df)
    assert_near_targets(collect_rows(mix_df), input_rows(typical_dir, "documents"))
    with session_settings(spark, SMALL_BATCH_SETTINGS):
        assert_same_rows(queries.source_mix(spark, typical_dir), mix_df, ordered=True)


def test_edge_case_positions_are_independent_of_partitioning(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_documents()),
        "SIZE",
        "slice",
        "draw",
        "weights",
        "positions",
    )
    schedules_df = mixing.assign_schedules_round_robin(docs, queries.CURRICULUM)
    rows = collect_rows(mixing.assign_training_positions(docs, schedules_df))
    assert_near_targets(
        [row | {"taken": row["size"] * len(row["positions"])} for row in rows],
        make_edge_case_documents(),
    )
    assert {(row["slice"], row["weights"], row["a.b"], row["row"]) for row in rows} == {
        ("mine",) * 4
    }
    assert not any(row["positions"] for row in rows if row["size"] == 0)
    assert_same_rows(
        mixing.assign_training_positions(
            docs.repartition(5), schedules_df, slice_bits=1
        ),
        rows,
    )


def test_cumulative_source_counts_follow_schedules(spark):
    weights = {"early": [4.0, 0.0, 0.0], "late": [0.0, 0.0, 4.0], "even": [1.0]}
    source = get(lit(list(weights)), (col("id") % 3).cast("int"))
    docs = spark.range(3000).select(
        col("id").alias("doc_id"), source.alias("source"), lit("a b").alias("text")
    )
    ordered_rows = collect_rows(
        mixing.expand_in_training_order(
            mixing.assign_training_positions(docs, make_schedules_df(spark, **weights))
        )
    )
    assert [row["position"] for row in ordered_rows] == sorted(
        row["position"] for row in ordered_rows
    )
    for progress in (0.1, 0.3, 0.5, 0.8, 1.0):
        cumulative_counts = Counter(
            row["source"] for row in ordered_rows if row["position"] <= progress
        )
        for name, schedule in weights.items():
            weight_curve = np.interp(
                np.linspace(0, progress, 100_001),
                np.linspace(0, 1, len(schedule)),
                schedule,
            )
            assert cumulative_counts[name] == pytest.approx(
                1000 * weight_curve.mean() * progress, abs=0.6
            )


def test_excludes_unweighted_sources_even_if_budget_is_unmet(spark):
    rows = [
        {"doc_id": n, "text": "a b", "source": name}
        for n, name in enumerate(["on", "off", "odd", "unlisted"])
    ]
    schedules_df = make_schedules_df(spark, on=[1.0], off=[], odd=[None, -2.0])
    ordered_df = mixing.expand_in_training_order(
        mixing.assign_training_positions(documents(spark, rows), schedules_df)
    )
    assert collect_sorted_values(ordered_df, "source", "epoch", "target") == [
        ("on", epoch, 6.0) for epoch in range(3)
    ]


def test_heavily_duplicated_row_is_spread_across_training_order(spark):
    docs = spark.range(3000).selectExpr(
        "if(id % 3 = 0, -1, id) AS doc_id", "'only' AS source", "'a b' AS text"
    )
    ordered_rows = collect_rows(
        mixing.expand_in_training_order(
            mixing.assign_training_positions(docs, make_schedules_df(spark, only=[1.0]))
        )
    )
    assert [row["position"] for row in ordered_rows] == pytest.approx(
        (np.arange(3000) + 0.5) / 3000
    )
    decile_counts = Counter(
        int(10 * row["position"]) for row in ordered_rows if row["doc_id"] == -1
    )
    assert all(60 <= decile_counts[decile] <= 140 for decile in range(10))


def test_row_numbers_follow_stored_order(spark, tmp_path):
    with session_settings(spark, SMALL_BATCH_SETTINGS):
        spark.range(500).repartition(3).orderBy("id").write.parquet(
            str(tmp_path / "sorted")
        )
    numbered_df = mixing.add_stored_row_numbers(
        spark.read.parquet(str(tmp_path / "sorted"))
    )
    assert collect_sorted_values(numbered_df, "id", "sequence") == [
        (n, n) for n in range(500)
    ]
    assert collect_sorted_values(
        mixing.add_stored_row_numbers(spark.range(1)), "sequence"
    ) == [None]


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [])
    assert mixing.mix_documents(
        docs, mixing.assign_schedules_round_robin(docs, queries.CURRICULUM)
    ).isEmpty()


def test_many_sources_with_shared_prefix_get_weights_in_code_point_order(spark):
    names = [f"https://example.org/{n}" for n in range(3000)] + [
        "\uffff",
        "\U0001f600",
        "",
        None,
    ]
    docs = documents(spark, [{"source": name} for name in names])
    weights_by_source = dict(
        collect_sorted_values(
            mixing.assign_schedules_round_robin(docs, [[5], [2], [1]]),
            "source",
            "weights",
        )
    )
    assert weights_by_source == {
        name: [(5, 2, 1)[n % 3]] for n, name in enumerate([*sorted(names[:-1]), None])
    }
