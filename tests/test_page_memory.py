"""Test that a Python worker keeps only a few saved pages in memory. All responses, valid or malformed, are synthetic."""

import sys

import pyarrow as pa
import pytest
from pyspark import AccumulatorParam

from scholarspark.functions import json_source
from scholarspark.operators import pages
from scholarspark.plans.bulk_load import load_complete_fetches
from scholarspark.sources.catalog import BRONZE, LEDGER
from tests.support import make_input_df, make_response, collect_sorted_values

PAGES, ITEMS_PER_PAGE = 160, 100
TOTAL_ITEMS = PAGES * ITEMS_PER_PAGE


class MaxAccumulatorParam(AccumulatorParam):
    def zero(self, value: int) -> int:
        return 0

    def addInPlace(self, value1: int, value2: int) -> int:
        return max(value1, value2)


@pytest.fixture
def held_objects(spark, monkeypatch):
    """Return an accumulator of the peak growth in allocated Python objects in any task since it read its first item."""
    peak_growth = spark.sparkContext.accumulator(0, MaxAccumulatorParam())
    baseline = []
    original_text_or_none = json_source._text_or_none

    def text_or_none_spy(value):
        if not baseline:
            # PyArrow imports pandas on a process's first array. Trigger that now so it isn't counted as data.
            pa.array([])
            baseline.append(sys.getallocatedblocks())
        peak_growth.add(sys.getallocatedblocks() - baseline[0])
        return original_text_or_none(value)

    monkeypatch.setattr(json_source, "_text_or_none", text_or_none_spy)
    return peak_growth


def item_json(number: int) -> str:
    return f'{{"DOI": "10.7/{number}", "abstract": "{"tide " * 200}"}}'


@pytest.fixture(scope="module")
def long_fetch(spark):
    """Build a 16 MB fetch that a single task receives as one Arrow batch."""

    def make_page(number: int) -> dict:
        items = ",".join(
            item_json(number * ITEMS_PER_PAGE + offset)
            for offset in range(ITEMS_PER_PAGE)
        )
        next_cursor = f"c{number + 1}" if number + 1 < PAGES else ""
        body = f'{{"message": {{"next-cursor": "{next_cursor}", "items": [{items}]}}}}'
        return make_response(number, "b", f"c{number}" if number else "*", None) | {
            "response_body": body
        }

    return make_input_df(
        spark, "response_pages", [make_page(number) for number in range(PAGES)]
    ).repartition(1)


def test_audit_pagination_uses_bounded_memory(long_fetch, held_objects):
    audit_rows = collect_sorted_values(
        pages.audit_pagination(long_fetch), "pages_read", "item_count", "stop_reason"
    )
    assert audit_rows == [(PAGES, TOTAL_ITEMS, "no_cursor")]
    assert 0 < held_objects.value < TOTAL_ITEMS


def test_extract_page_items_uses_bounded_memory(long_fetch, held_objects):
    items = (
        pages.extract_page_items(long_fetch)
        .select("response_id", "item_position", "item_json")
        .collect()
    )
    assert sorted(items) == [
        (n // ITEMS_PER_PAGE, n % ITEMS_PER_PAGE + 1, item_json(n))
        for n in range(TOTAL_ITEMS)
    ]
    assert 0 < held_objects.value < TOTAL_ITEMS


def test_load_complete_fetches_uses_bounded_memory(warehouse, long_fetch, held_objects):
    load_complete_fetches(warehouse, long_fetch)
    assert collect_sorted_values(
        warehouse.read(LEDGER), "status", "fetched_count", "inserted_count"
    ) == [("success", TOTAL_ITEMS, TOTAL_ITEMS)]
    assert sorted(
        collect_sorted_values(warehouse.read(BRONZE), "raw_payload")
    ) == sorted(map(item_json, range(TOTAL_ITEMS)))
    assert 0 < held_objects.value < TOTAL_ITEMS


def test_pages_of_any_size_stay_intact_and_aligned_with_input_rows(spark):
    def make_body(count: int) -> str:
        return f'{{"message": {{"items": [{",".join(map(item_json, range(count)))}]}}}}'

    bodies = [
        None,
        make_body(3000),
        "",
        make_body(1),
        make_body(700),
        make_body(700),
        make_body(2000)[:-1],
        make_body(0),
        make_body(1500),
        None,
    ]
    rows = [
        make_response(number, "b", "*", None) | {"response_body": body}
        for number, body in enumerate(bodies)
    ]
    parsed = pages.parse_responses(
        make_input_df(spark, "response_pages", rows).coalesce(1)
    )
    expected_counts = [None, 3000, None, 1, 700, 700, None, 0, 1500, None]
    assert collect_sorted_values(parsed, "response_id", "item_count") == list(
        enumerate(expected_counts)
    )
