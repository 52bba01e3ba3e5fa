"""Boundary tests for exact threshold values, which randomly generated data rarely covers."""

from datetime import date, timedelta

import pytest

from scholarspark.operators import audits, authors, citations, ledger, topics
from scholarspark.operators.tagging import Tagger
from scholarspark.schemas import KEY
from scholarspark.sources.dictionary import create_default_dictionary
from tests.support import (
    at,
    author,
    make_input_df,
    make_silver_works,
    collect_sorted_values,
    work,
)


def cited(spark, citation_counts, **overrides):
    return make_silver_works(
        spark,
        [
            work(str(n), citation_count=count, **overrides)
            for n, count in enumerate(citation_counts)
        ],
    )


@pytest.mark.parametrize(
    ("counts", "top"), [(range(10), ["9"]), (range(9), []), ([*range(8), 8, 8], [])]
)
def test_top_decile_contains_at_most_ten_percent_of_works(spark, counts, top):
    assert (
        collect_sorted_values(
            citations.citation_percentiles(cited(spark, counts)).filter("is_top_tenth"),
            KEY,
        )
        == top
    )


def test_citation_quantiles_use_nearest_rank(spark):
    quantiles_df = citations.citation_quantiles(cited(spark, range(1, 101)))
    assert collect_sorted_values(quantiles_df, "publisher", "p50", "p90", "p99") == [
        (None, 50, 90, 99),
        ("Harbour Press", 50, 90, 99),
    ]


@pytest.mark.parametrize(
    ("counts", "h_index"), [([0, 0], 0), ([900], 1), ([3, 3, 2], 2), ([3, 3, 3, 3], 3)]
)
def test_h_index(spark, counts, h_index):
    assert collect_sorted_values(
        authors.author_impact(cited(spark, counts, authors=[author("Oke")])), "h_index"
    ) == [h_index]


def test_run_is_flagged_slow_only_when_duration_exceeds_one_hour(spark):
    start = at("2026-07-01")
    events = [
        {
            "run_event_id": 2 * extra_micros + event_index,
            "batch_id": str(extra_micros),
            "status": status,
            "event_at": event_at,
        }
        for extra_micros in (0, 1)
        for event_index, status, event_at in (
            (0, "running", start),
            (1, "success", start + timedelta(hours=1, microseconds=extra_micros)),
        )
    ]
    states_df = ledger.run_states(make_input_df(spark, "run_events", events))
    assert collect_sorted_values(states_df, "batch_id", "alert") == [
        ("0", "none"),
        ("1", "slow"),
    ]


def test_timestamp_ties_flag_stall_at_row_limit(spark):
    days = ["2026-01-01", *["2026-01-02"] * 99, *["2026-01-03"] * 100]
    bronze_df = make_input_df(
        spark,
        "raw_works",
        [work(str(n), indexed_at=at(day)) for n, day in enumerate(days)],
    )
    ties_df = audits.find_timestamp_ties(bronze_df)
    assert collect_sorted_values(ties_df, "work_count", "works_before", "stalls") == [
        (99, 1, False),
        (100, 100, True),
    ]


def test_declining_forecast_is_clamped_at_zero(spark):
    months = [
        date(2024 + x // 12, x % 12 + 1, 1) for x in range(24) for _ in range(26 - x)
    ]
    works_df = make_silver_works(
        spark,
        [
            work(str(n), title="Robotics", published_date=month)
            for n, month in enumerate(months)
        ],
    )
    forecast_df = topics.publication_forecast(
        Tagger(create_default_dictionary(spark)).tag(works_df), 2026
    )
    forecast_counts = [
        papers
        for _, papers in collect_sorted_values(
            forecast_df, "forecast_month", "forecast_papers"
        )
    ]
    assert forecast_counts == pytest.approx([2, 1] + [0] * 10)
