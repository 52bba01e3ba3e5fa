"""Test Silver, quarantine, Gold and the data quality checks against hand-computed results."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from scholarspark.operators import gold, metrics, silver, topics
from scholarspark.operators.profile import PROFILE_METRICS, profile_columns
from scholarspark.operators.quality import get_failures_from_profile
from scholarspark.operators.tagging import Tagger
from scholarspark.operators.validation import quarantine_works
from scholarspark.plans.build import quality_gate
from scholarspark.runtime.records import from_records
from scholarspark.schemas import KEY
from scholarspark.sources import catalog
from scholarspark.sources.dictionary import create_default_dictionary
from scholarspark.sources.tables import read_table
from tests.support import (
    TODAY,
    assert_same_rows,
    author,
    make_input_df,
    on_every_input,
    collect_rows,
    run_sql_as_rows,
    make_silver_works,
    collect_sorted_values,
    work,
)


def test_valid_year_range_depends_on_current_date(spark):
    dates = [date(1899, 12, 31), date(1900, 1, 1), date(2026, 12, 31), date(2027, 1, 1)]
    bronze = make_input_df(
        spark, "raw_works", [work(str(day), published_date=day) for day in dates]
    )
    assert (
        collect_sorted_values(silver.silver_works(bronze, TODAY), "published_date")
        == dates[1:3]
    )
    assert collect_sorted_values(quarantine_works(bronze, TODAY), "published_date") == [
        dates[0],
        dates[3],
    ]
    assert (
        collect_sorted_values(
            silver.silver_works(bronze, date(2027, 1, 1)), "published_date"
        )
        == dates[1:]
    )


def test_quarantine_reason_lists_all_failed_rules_in_order(spark):
    rows = [
        work(
            "a",
            doi=None,
            title="  ",
            published_date=None,
            citation_count=-1,
            reference_count=-1,
        ),
        work("b", published_date=date(1753, 1, 1)),
        work("c", doi="", title="\t", citation_count=None, reference_count=None),
    ]
    assert collect_sorted_values(
        quarantine_works(make_input_df(spark, "raw_works", rows), TODAY),
        KEY,
        "quarantine_reason",
    ) == [
        (
            "a",
            "missing_doi;missing_title;missing_or_invalid_date;negative_citation_count;negative_reference_count",
        ),
        ("b", "date_out_of_range"),
    ]
    assert collect_sorted_values(
        make_silver_works(spark, rows), KEY, "citation_count", "reference_count"
    ) == [("c", 0, 0)]


def test_unnamed_authors_are_dropped_without_renumbering_positions(spark):
    works = make_silver_works(
        spark,
        [
            work(
                "a",
                authors=[author("Ida Oke"), {"orcid": "id-1"}, None, author("Solo")],
            )
        ],
    )
    assert collect_sorted_values(
        silver.silver_authors(works), "author_position", "full_name"
    ) == [(1, "Ida Oke"), (4, "Solo")]


def test_venue_spellings_share_an_id_until_merged(spark):
    spellings = ["Tide Letters", "Tide Letters", "TIDE LETTERS"]
    venues = silver.silver_venues(
        make_silver_works(
            spark, [work(str(n), venue=name) for n, name in enumerate(spellings)]
        )
    )
    first_id, second_id = collect_sorted_values(venues, "venue_id")
    assert first_id == second_id
    assert collect_sorted_values(
        silver.merge_venue_spellings(venues), "venue", "spelling_count", "paper_count"
    ) == [("Tide Letters", 2, 3)]


def test_averages_use_double_arithmetic(spark):
    works = make_silver_works(
        spark, [work(str(n), citation_count=2 if n == 0 else 1) for n in range(200)]
    )
    assert collect_sorted_values(
        gold.papers_by_month(works), "total_citations", "average_citations"
    ) == [(201, 1.0)]


def test_median_is_exact(spark):
    works = make_silver_works(
        spark,
        [
            work(str(n), citation_count=count)
            for n, count in enumerate([0, 0, 2, 5, 9, 9])
        ],
    )
    [row] = collect_rows(gold.citation_metrics(works))
    assert list(row.values()) == [6, 25, 4.17, 3.5, 9, 66.67]


def test_keywords_match_substrings(spark):
    tagged = Tagger(create_default_dictionary(spark)).tag(
        make_silver_works(spark, [work("a", title="Regenerative aid")])
    )
    assert collect_sorted_values(tagged, "topics") == [["Generative AI"]]


def test_two_keyword_matches_in_one_topic_count_paper_once_and_citations_twice(spark):
    dictionary = make_input_df(
        spark,
        "topic_keywords",
        [{"topic": "Sea", "keyword": word} for word in ("tide", "wave")],
    )
    tagged = Tagger(dictionary).tag(
        make_silver_works(spark, [work("a", title="Tides and waves", citation_count=5)])
    )
    assert collect_sorted_values(
        topics.topic_trends(tagged), "paper_count", "total_citations"
    ) == [(1, 10)]


def test_many_wildcards_on_long_title_avoid_catastrophic_backtracking(spark):
    dictionary = make_input_df(
        spark, "topic_keywords", [{"topic": "Slow", "keyword": "aa%" * 12 + "b"}]
    )
    tagged = Tagger(dictionary).tag(
        make_silver_works(
            spark, [work("no", title="a" * 5_000), work("yes", title="a" * 5_000 + "b")]
        )
    )
    assert collect_sorted_values(topics.topic_matches(tagged), KEY) == ["yes"]


@on_every_input
def test_dictionary_above_inline_limit_gives_same_matches(spark, sf_dir):
    tagger = Tagger(read_table(spark, sf_dir, "draft_keywords"), max_inline_keywords=3)
    tagged = tagger.tag(
        silver.silver_works(read_table(spark, sf_dir, "raw_works"), TODAY)
    )
    expected = run_sql_as_rows(
        "topic_matches", sf_dir, topic_keywords=collect_rows(tagger.dictionary)
    )
    assert_same_rows(topics.topic_matches(tagged), expected)


@pytest.fixture(scope="module")
def broken_tables(spark):
    """Build each table with an all-null row and two identical rows of negatives, future dates and orphan keys."""
    invalid_values = {"date": date(2026, 12, 1), "bigint": -1}
    tables = {}
    for table in (catalog.BRONZE, *catalog.BUILT_TABLES):
        row = {
            field.name: (invalid_values | {"string": table.name}).get(
                field.dataType.simpleString()
            )
            for field in table.schema
        }
        tables[table.name] = from_records(spark, [{}, row, row], table.schema)
    return tables


def test_all_29_quality_checks_can_fail(broken_tables):
    result = quality_gate(broken_tables, TODAY)
    assert not result.passed
    assert len(result.failed_checks) == len(result.checks) == 29
    failures_by_type = {
        (check.check_name.split(":")[0], check.failures) for check in result.checks
    }
    assert failures_by_type == {
        ("not_null", 1),
        ("unique", 1),
        ("relationships", 2),
        ("nonnegative", 2),
        ("not_future", 2),
    }


def test_empty_tables_pass_quality_gate(broken_tables):
    assert quality_gate(
        {name: table.filter(lit(False)) for name, table in broken_tables.items()}, TODAY
    ).passed


def test_row_counts_include_nulls_and_duplicates_and_are_zero_for_empty_table(
    broken_tables,
):
    tables = broken_tables | {
        "silver_authors": broken_tables["silver_authors"].limit(0)
    }
    row_counts = quality_gate(tables, TODAY).row_counts
    expected = dict.fromkeys(metrics.LAYER_COUNTS, 3) | {"silver_authors": 0}
    for precomputed_counts in (
        row_counts,
        {"raw_works": row_counts["raw_works"]},
        None,
    ):
        assert collect_rows(metrics.layer_counts(tables, precomputed_counts)) == [
            expected
        ]


def test_quality_gate_from_column_profile_matches_full_scan(spark, broken_tables):
    keys = [None, None, "", "", "a", "A", "a ", "k" * 80, "k" * 80, "k" * 80, "k" * 81]
    tables = broken_tables | {
        "raw_works": make_input_df(spark, "raw_works", [work(key) for key in keys]),
        "silver_venues": broken_tables["silver_venues"].limit(0),
    }
    scan_result = quality_gate(tables, TODAY)
    profile_result = quality_gate(
        tables, TODAY, get_failures_from_profile(profile_columns(tables).collect())
    )
    assert (profile_result.checks, profile_result.row_counts) == (
        scan_result.checks,
        scan_result.row_counts,
    )


def test_column_profile_distinguishes_edge_case_and_long_values(spark):
    titles = [
        None,
        None,
        "",
        "",
        " ",
        "\u00e9",
        "e\u0301",
        *("t" * n for n in (31, 32, 32, 33, 64, 500, 500)),
    ]
    subjects = [
        None,
        [],
        [],
        [None],
        [""],
        ["null"],
        ["a", "b"],
        ["b", "a"],
        ["a,b"],
        *[["s" * 40]] * 5,
    ]
    rows = [
        work("a", title=title, subjects=subject_list)
        for title, subject_list in zip(titles, subjects, strict=True)
    ]
    works = make_input_df(spark, "raw_works", rows).select("title", "subjects")
    profile = profile_columns(
        {
            "all": works,
            "none": works.limit(0),
            "untitled": works.filter("title IS NULL"),
        }
    )
    assert collect_sorted_values(
        profile, "table_name", "column_name", *PROFILE_METRICS
    ) == [
        ("all", "subjects", 14, 1, 2, 8),
        ("all", "title", 14, 2, 2, 9),
        ("untitled", "subjects", 2, 1, 1, 1),
        ("untitled", "title", 2, 2, 0, 0),
    ]
