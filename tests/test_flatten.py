"""Test flattening on hand-picked records. All records, including the malformed ones, are synthetic."""

from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from scholarspark.functions import text, times
from scholarspark.functions.numbers import floor_divide
from scholarspark.operators import extract
from scholarspark.operators.flatten import flatten_lines
from scholarspark.runtime.records import from_records
from scholarspark.schemas import TIMESTAMP, LONG, TEXT, struct
from tests import brute_force as bf
from tests.support import (
    at,
    make_input_df,
    item,
    line,
    collect_rows,
    collect_sorted_values,
)


def flatten_payloads(spark, *payloads) -> list[dict]:
    lines_df = make_input_df(
        spark, "work_lines", [line(n, payload) for n, payload in enumerate(payloads)]
    )
    return sorted(collect_rows(flatten_lines(lines_df)), key=lambda row: row["line_id"])


def evaluate_expression(spark, expression, values, data_type=TEXT) -> list:
    df = from_records(
        spark, [{"value": value} for value in values], struct(value=data_type)
    )
    return [
        row["result"]
        for row in collect_rows(df.select(expression(col("value")).alias("result")))
    ]


def test_flattens_complete_record(spark):
    fields = {
        "title": ["<i>Tidal</i>   forecasts", "ignored"],
        "container-title": ["Tide &amp; Time"],
        "publisher": "Harbour\u00a0Press",
        "published-online": {"date-parts": [[2024, 11]]},
        "is-referenced-by-count": "12",
        "references-count": 30.9,
        "subject": ["Tides", None],
        "author": [
            {"given": "Ida", "family": "M&uuml;ller", "ORCID": " id-1"},
            {"name": "A Consortium"},
        ],
        "URL": "https://link.example/1",
    }
    [row] = flatten_payloads(
        spark, item(" 10.7/TIDE\n", "2026-07-01T05:30:00+05:30", **fields)
    )
    expected = {
        "source_record_key": "10.7/tide",
        "doi": "10.7/tide",
        "title": "Tidal forecasts",
        "publisher": "Harbour Press",
        "venue": "Tide & Time",
        "work_type": "journal-article",
        "published_date": date(2024, 11, 1),
        "citation_count": 12,
        "reference_count": 30,
        "subjects": ["Tides", None],
        "authors": [
            {"given": "Ida", "family": "Müller", "orcid": " id-1"},
            dict.fromkeys(["given", "family", "orcid"]),
        ],
        "indexed_at": at("2026-07-01"),
        "source_url": "https://link.example/1",
    }
    assert {name: row[name] for name in expected} == expected


def test_records_without_doi_share_key_only_if_metadata_matches(spark):
    metadata = {
        "title": ["Tides"],
        "publisher": "Harbour Press",
        "published": {"date-parts": [[2024]]},
    }
    rows = flatten_payloads(
        spark,
        metadata,
        metadata | {"DOI": None, "title": ["TIDES"]},
        metadata | {"DOI": None, "title": []},
    )
    keys = [row["source_record_key"] for row in rows]
    assert keys[0] == keys[1] != keys[2]
    assert all(key.startswith("missing-doi-") and len(key) == 36 for key in keys)
    assert [row["doi"] for row in rows] == [None] * 3


def test_malformed_lines_are_retained_with_distinct_keys(spark):
    payloads = [
        "",
        "busy",
        '{"DOI": "10.7/a"',
        '{"DOI": "10.7/a"}{"DOI": "10.7/b"}',
        '[{"DOI": "10.7/a"}]',
        '{"DOI": NaN}',
    ]
    rows = flatten_payloads(spark, *payloads)
    assert [row["raw_payload"] for row in rows] == payloads
    assert len({row["source_record_key"] for row in rows}) == len(payloads)
    assert all(
        row["doi"] is None and row["authors"] == [] and row["citation_count"] == 0
        for row in rows
    )


def test_date_fallback_applies_to_empty_but_not_invalid_print_dates(spark):
    print_date_parts = [[[2025, 2, 30]], [[None]], [[2025, 13, 40]], [[]], []]
    rows = flatten_payloads(
        spark,
        *(
            item("10.7/a", **{"published-print": {"date-parts": parts}})
            for parts in print_date_parts
        ),
    )
    assert [row["published_date"] for row in rows] == [
        None,
        None,
        None,
        date(2025, 3, 4),
        date(2025, 3, 4),
    ]


def test_long_strings_and_arrays_are_not_truncated(spark):
    title = "tide &amp; " * 20_000 + "end"
    [row] = flatten_payloads(
        spark,
        item(
            "10.7/a",
            title=[title],
            author=[{"family": f"Oke{n}"} for n in range(3_000)],
        ),
    )
    assert row["title"] == title.replace("&amp;", "&")
    assert [entry["family"] for entry in row["authors"]] == [
        f"Oke{n}" for n in range(3_000)
    ]


def test_plain_text_examples(spark):
    examples = {
        "H<sub>2</sub>O": "H 2 O",
        "a &lt; b &gt; c": "a c",
        "&amp;lt;": "&lt;",
        "caf&eacute;&nbsp;x": "café x",
        "&copy 1 &#150; &unlisted;": "© 1 – &unlisted;",
        "k < 5": "k < 5",
        "a <> b <i>c</i> < d": "a <> b c < d",
        "a&#11;b&#x1c;c&#1;d&#127;e&#xfffe;f": "abcdef",
        "a&#9;b&#12;c&#13;d\x1ce": "a b c d e",
        "<p>" + "a < " * 250_000: ("a < " * 250_000).strip(),
        "<br/>": None,
        "a" + " <b>\t" * 50_000 + "b": "a b",
        f"&#{'9' * 5_000};&#{'0' * 5_000}65;": "\ufffdA",
    }
    assert evaluate_expression(spark, text.plain_text, examples) == list(
        examples.values()
    )


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from([*"<>&;# \t\x1c\x85\u2028\u200baé1", "amp", "lt", "&#x"])
        ).map("".join),
        min_size=100,
    )
)
def test_plain_text_on_arbitrary_markup(spark, texts):
    assert evaluate_expression(spark, text.plain_text, texts) == [
        bf.plain(value) for value in texts
    ]


def test_timestamps_round_trip_regardless_of_session_time_zone(spark):
    # The second and third values have the same local time in the session time zone, where DST ends between them.
    iso_strings = [
        "1969-12-31T23:59:59.5Z",
        "2026-04-04T13:30:00Z",
        "2026-04-04T14:30:00Z",
        "2026-07-01T00:00:00.000001Z",
    ]
    timestamps = evaluate_expression(spark, times.parse_instant, iso_strings)
    assert timestamps == [at(iso_string) for iso_string in iso_strings]
    assert (
        evaluate_expression(spark, times.iso_text, timestamps, TIMESTAMP) == iso_strings
    )
    assert evaluate_expression(spark, times.utc_date, timestamps, TIMESTAMP) == [
        timestamp.date() for timestamp in timestamps
    ]


def test_floor_divide_is_exact_and_rounds_down(spark):
    values = [-11, -10, -1, 0, 19, 2**62 + 19]
    assert evaluate_expression(
        spark, lambda value: floor_divide(value, 10), values, LONG
    ) == [value // 10 for value in values]


@pytest.mark.parametrize(("whole_phrase", "found"), [(False, [0, 1, 2]), (True, [0])])
def test_title_search_by_word_or_phrase(spark, whole_phrase, found):
    titles = [
        "On ARTIFICIAL Intelligence",
        "Artificial-intelligence tools",
        "Swarm intelligence",
        "Counterintelligence",
        None,
    ]
    works_df = from_records(
        spark,
        [{"n": n, "title": title} for n, title in enumerate(titles)],
        struct(n=LONG, title=TEXT),
    )
    assert (
        collect_sorted_values(
            extract.search_titles(
                works_df, "artificial intelligence", whole_phrase=whole_phrase
            ),
            "n",
        )
        == found
    )
