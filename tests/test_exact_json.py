"""Test that JSON edge cases parse identically across session configs. All records, even malformed ones, are synthetic."""

import json
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from scholarspark.operators import pages
from scholarspark.operators.flatten import flatten_lines
from scholarspark.operators.payloads import project_json_fields, profile_json_fields
from scholarspark.runtime.session import ALLOW_DUPLICATE_KEYS, clone_session
from tests import brute_force as bf
from tests.support import (
    assert_same_rows,
    make_input_df,
    input_rows,
    line,
    make_response,
    collect_sorted_values,
)

DUPLICATE_KEYS_PAYLOAD = '{"DOI": "10.7/a", "title": ["Tides"], "author": [{"family": "First", "family": "Last"}], "x": 1, "x": []}'
LONG_NUMBERS_PAYLOAD = f'{{"DOI": "10.7/b", "references-count": {"12345" * 9}, "subject": [1e400, 0.{"3" * 60}]}}'


@pytest.fixture(scope="module", params=["true", "false"])
def session(spark, request):
    return clone_session(spark, {ALLOW_DUPLICATE_KEYS: request.param})


def make_work_lines(spark, *payloads: str):
    return make_input_df(
        spark, "work_lines", [line(n, payload) for n, payload in enumerate(payloads)]
    )


def test_duplicate_json_keys_use_last_value(session):
    lines_df = make_work_lines(session, DUPLICATE_KEYS_PAYLOAD)
    [work] = flatten_lines(lines_df).collect()
    assert (work.source_record_key, work.title, work.authors[0].family) == (
        "10.7/a",
        "Tides",
        "Last",
    )
    assert collect_sorted_values(
        project_json_fields(lines_df), "kept_fields", "dropped_count"
    ) == [("DOI,title,author", 1)]
    assert ("x", "array") in collect_sorted_values(
        profile_json_fields(lines_df), "field_name", "json_type"
    )


def test_items_preserve_raw_json(session):
    body = f'{{"message": 1, "message": {{"items": [{DUPLICATE_KEYS_PAYLOAD}, 7,\n{LONG_NUMBERS_PAYLOAD}, {{\r\n"DOI": "\\ud800"}}]}}}}'
    responses_df = make_input_df(
        session,
        "response_pages",
        [make_response(1, "b", "*", None) | {"response_body": body}],
    )
    assert collect_sorted_values(
        pages.extract_page_items(responses_df), "item_position", "raw_doi", "item_json"
    ) == [
        (1, "10.7/a", DUPLICATE_KEYS_PAYLOAD),
        (3, "10.7/b", LONG_NUMBERS_PAYLOAD),
        (4, "?", '{  "DOI": "\\ud800"}'),
    ]
    assert collect_sorted_values(
        pages.audit_pagination(responses_df), "item_count", "stop_reason"
    ) == [(4, "no_cursor")]
    [projected_json] = collect_sorted_values(
        project_json_fields(make_work_lines(session, LONG_NUMBERS_PAYLOAD)), "item_json"
    )
    assert json.loads(projected_json, parse_float=Decimal) == json.loads(
        LONG_NUMBERS_PAYLOAD, parse_float=Decimal
    )


def test_flatten_matches_python_reference_on_edge_case_and_injection_payloads(
    session, odd_dir
):
    injection_payloads = [
        '{"DOI":"a"}],"closed":true}',
        '{"DOI":"a"}}}',
        '{"DOI":"a"},"b":null}}',
        '{},"value":{"DOI":"a"}',
    ]
    large_count_payloads = [
        f'{{"references-count": {count}}}'
        for count in ("9.223372036854775808e18", 2**63 - 1, 2**63, "1e18")
    ]
    payloads = [
        *injection_payloads,
        *large_count_payloads,
        *(row["payload"] for row in input_rows(odd_dir, "work_lines")),
    ]
    works_df = flatten_lines(make_work_lines(session, *payloads).select("payload"))
    assert_same_rows(works_df, list(map(bf.flat, payloads)))


@settings(max_examples=5, deadline=None, database=None)
@given(st.randoms(use_true_random=True))
def test_projection_keeps_exactly_the_valid_json_objects(spark, rng):
    valid_tokens = '{ "DOI" : "a" , "title" : [ 1 , { } ] , "x" : null }'.split()
    payloads = [
        " ".join(
            rng.choice(["", *valid_tokens]) if rng.random() < 0.08 else token
            for token in valid_tokens
        )
        for _ in range(500)
    ]
    expected = [
        n
        for n, payload in enumerate(payloads)
        if bf.parse_json_object(payload) is not None
    ]
    assert (
        collect_sorted_values(
            project_json_fields(make_work_lines(spark, *payloads)), "line_id"
        )
        == expected
    )
