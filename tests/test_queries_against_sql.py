"""Test that every query with a reference SQL statement returns the same columns, types and rows as that statement."""

import importlib
from pathlib import Path

import pytest

from scholarspark import queries
from tests.support import assert_same_rows, on_every_input, run_sql_as_table

ORDERED_QUERIES = {
    "papers_by_month",
    "topic_trends",
    "publisher_stats",
    "top_publishers",
    "topic_totals",
}


def _find_queries_with_sql():
    for path in sorted(Path(queries.__file__).parent.glob("*/*.sql")):
        package = importlib.import_module(f"{queries.__name__}.{path.parent.name}")
        if hasattr(package, path.stem):
            yield pytest.param(getattr(package, path.stem), id=path.stem)


def _get_normalized_schema(table) -> list[tuple[str, str]]:
    """Return column names and base types, ignoring type parameters such as time zones and nested fields."""
    return [
        (field.name, str(field.type).split("<")[0].split("[")[0])
        for field in table.schema
    ]


@pytest.mark.parametrize("query", list(_find_queries_with_sql()))
@on_every_input
def test_query_matches_reference_sql(spark, sf_dir, query):
    actual = query(spark, sf_dir).toArrow()
    expected = run_sql_as_table(query.__name__, sf_dir)
    assert _get_normalized_schema(actual) == _get_normalized_schema(expected)
    assert_same_rows(
        actual.to_pylist(),
        expected.to_pylist(),
        ordered=query.__name__ in ORDERED_QUERIES,
    )
