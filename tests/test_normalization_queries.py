"""Test the queries over raw JSON lines against a row-by-row reference implementation."""

import json

import pytest

from scholarspark.operators.flatten import REQUESTED_FIELDS
from scholarspark.queries import extraction, normalization
from tests import brute_force as bf
from tests.support import (
    assert_same_rows,
    run_with_schema_check,
    input_rows,
    on_every_input,
    collect_rows,
    run_sql_as_rows,
)


@pytest.mark.parametrize(
    "name", ["clean_text", "resolve_dates", "record_keys", "typed_fields"]
)
@on_every_input
def test_one_row_per_line(spark, sf_dir, name):
    assert_same_rows(
        run_with_schema_check(getattr(normalization, name), spark, sf_dir),
        bf.flat_lines(sf_dir),
    )


@pytest.mark.parametrize("name", ["normalize_works", "json_columns"])
@on_every_input
def test_flattened_works_serialize_arrays_as_json(spark, sf_dir, name):
    actual = collect_rows(
        run_with_schema_check(getattr(normalization, name), spark, sf_dir)
    )
    assert not any(
        "\\u00e9" in row["subjects_json"] + row["authors_json"] for row in actual
    )
    parsed = [
        row
        | {
            column: json.loads(row[column])
            for column in ("subjects_json", "authors_json")
        }
        for row in actual
    ]
    expected = [
        row | {"subjects_json": row["subjects"], "authors_json": row["authors"]}
        for row in bf.flat_lines(sf_dir)
    ]
    assert_same_rows(parsed, expected)


@on_every_input
def test_first_values(spark, sf_dir):
    def get_first_value(row, field):
        text = bf.scalar_text(
            bf.get_nested(bf.parse_json_object(row["payload"]), field, 0)
        )
        return text and bf.strip_whitespace(text)

    expected = [
        row
        | {
            "first_title": get_first_value(row, "title"),
            "first_venue": get_first_value(row, "container-title"),
        }
        for row in bf.flat_lines(sf_dir)
    ]
    assert_same_rows(
        run_with_schema_check(normalization.first_values, spark, sf_dir), expected
    )


@on_every_input
def test_normalize_authors(spark, sf_dir):
    expected = [
        row
        | author
        | {
            "author_position": position,
            "given_name": author["given"],
            "family_name": author["family"],
        }
        for row in bf.flat_lines(sf_dir)
        for position, author in enumerate(row["authors"], start=1)
    ]
    assert_same_rows(
        run_with_schema_check(normalization.normalize_authors, spark, sf_dir), expected
    )


@on_every_input
def test_payload_backfill(spark, sf_dir):
    def backfill_row(row):
        item = bf.parse_json_object(row["raw_payload"])
        date_parts = [
            bf.get_date_parts(item, field)
            for field in ("published-online", "published-print")
        ]
        online_date, print_date = map(bf.day_of, date_parts)
        affiliation_names = {
            bf.plain(bf.value_if_type(bf.get_nested(affiliation, "name"), str))
            for author in bf.value_if_type(bf.get_nested(item, "author"), list) or []
            for affiliation in bf.value_if_type(
                bf.get_nested(author, "affiliation"), list
            )
            or []
        }
        lag_days = (
            (print_date - online_date).days
            if online_date and print_date and min(map(len, date_parts)) >= 3
            else None
        )
        return row | {
            "online_date": online_date,
            "print_date": print_date,
            "print_lag_days": lag_days,
            "affiliations": sorted(affiliation_names - {None}),
        }

    expected = [backfill_row(row) for row in input_rows(sf_dir, "raw_works")]
    assert_same_rows(
        run_with_schema_check(normalization.payload_backfill, spark, sf_dir), expected
    )


@on_every_input
def test_extract_fields(spark, sf_dir):
    expected = []
    for row in bf.flat_lines(sf_dir):
        if (item := bf.parse_json_object(row["payload"])) is not None:
            projected = {name: item[name] for name in REQUESTED_FIELDS if name in item}
            expected.append(
                row
                | {
                    "kept_fields": ",".join(projected),
                    "dropped_count": len(item) - len(projected),
                    "item_json": projected,
                }
            )
    actual = [
        row | {"item_json": json.loads(row["item_json"])}
        for row in collect_rows(
            run_with_schema_check(extraction.extract_fields, spark, sf_dir)
        )
    ]
    assert_same_rows(actual, expected)


@on_every_input
def test_extract_type_window(spark, sf_dir):
    expected = list(filter(bf.in_window, bf.flat_lines(sf_dir)))
    assert_same_rows(
        run_with_schema_check(extraction.extract_type_window, spark, sf_dir), expected
    )


@on_every_input
def test_extract_title_search(spark, sf_dir):
    search_text = "artificial intelligence"
    expected = [
        row
        | {
            "matched_words": len(matched_words),
            "has_phrase": search_text in row["title"].lower(),
        }
        for row in bf.flat_lines(sf_dir)
        if (matched_words := bf.words(search_text) & bf.words(row["title"]))
    ]
    assert_same_rows(
        run_with_schema_check(extraction.extract_title_search, spark, sf_dir), expected
    )


@on_every_input
def test_extract_since_watermark(spark, sf_dir):
    watermark = bf.read_default_watermark(sf_dir)
    expected = [
        row
        for row in bf.flat_lines(sf_dir)
        if bf.is_at_or_after_watermark(row, watermark)
    ]
    assert_same_rows(
        run_with_schema_check(extraction.extract_since_mark, spark, sf_dir), expected
    )


@on_every_input
def test_extract_oldest_n(spark, sf_dir):
    expected = sorted(bf.flat_lines(sf_dir), key=bf.backlog_place)[:100]
    assert_same_rows(
        run_with_schema_check(extraction.extract_oldest_n, spark, sf_dir),
        expected,
        ordered=True,
    )


@on_every_input
def test_extract_all_scopes(spark, sf_dir):
    watermarks = {
        row["scope_id"]: row["mark_used"]
        for row in run_sql_as_rows("scoped_mark_lookup", sf_dir)
    }
    expected = [
        row
        | scope
        | {
            "at_boundary": row["indexed_at"] is not None
            and row["indexed_at"] == watermarks[scope["scope_id"]]
        }
        for scope in input_rows(sf_dir, "extract_scopes")
        for row in bf.flat_lines(sf_dir)
        if bf.in_window(row, scope["from_pub_date"], scope["until_pub_date"])
        and bf.is_at_or_after_watermark(row, watermarks[scope["scope_id"]])
        and bf.words(scope["search_text"]) & bf.words(row["title"])
    ]
    assert_same_rows(
        run_with_schema_check(extraction.extract_all_scopes, spark, sf_dir), expected
    )
