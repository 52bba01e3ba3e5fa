"""Test row builders and result comparison helpers. All example records are synthetic."""

import inspect
import json
import math
from collections.abc import Callable
from contextlib import contextmanager
from datetime import UTC, date, datetime
from functools import cache, partial, wraps
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from scholarspark.operators.silver import silver_works
from scholarspark.queries.statements import render_statement
from scholarspark.runtime.records import from_records
from scholarspark.runtime.session import run_concurrently
from scholarspark.sources.catalog import Table
from scholarspark.sources.tables import INPUT_SCHEMAS, table_path
from scholarspark.sources.warehouse import Warehouse
from tests.result_schemas import RESULT_SCHEMAS

TODAY = date(2026, 9, 12)


def on_every_input(test: Callable) -> Callable:
    """Run a test with each directory in ``input_dirs`` as its ``sf_dir``, concurrently to save time."""

    @wraps(test)
    def run_all(spark, input_dirs, **kwargs):
        def run_one(sf_dir):
            try:
                test(spark, sf_dir, **kwargs)
            except Exception as error:
                error.add_note(f"input tables: {sf_dir}")
                raise

        run_concurrently(spark, *(partial(run_one, sf_dir) for sf_dir in input_dirs))

    spark_param, sf_dir_param, *other_params = inspect.signature(
        test
    ).parameters.values()
    run_all.__signature__ = inspect.Signature(
        [spark_param, sf_dir_param.replace(name="input_dirs"), *other_params]
    )
    return run_all


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    previous = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous.items():
            spark.conf.set(name, value)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def author(name: str, orcid: str | None = None) -> dict:
    given, _, family = name.rpartition(" ")
    return {"given": given or None, "family": family, "orcid": orcid}


def work(key: str, **overrides) -> dict:
    """Build a valid Bronze row."""
    return {
        "source_record_key": key,
        "doi": key,
        "title": f"Notes on {key}",
        "publisher": "Harbour Press",
        "venue": "Tide Letters",
        "work_type": "journal-article",
        "published_date": date(2025, 3, 4),
        "citation_count": 0,
        "reference_count": 0,
        "subjects": [],
        "authors": [],
        "indexed_at": at("2026-01-01T00:00:00"),
        "source_url": None,
        "raw_payload": "{}",
        "ingested_at": at("2026-02-01T00:00:00"),
        "batch_id": "stored",
    } | overrides


def delivery(arrival_id: int, key: str, **overrides) -> dict:
    """Build a valid staged row."""
    metadata = {
        "arrival_id": arrival_id,
        "batch_id": "b1",
        "scope_id": 1,
        "received_at": at("2026-07-15T00:00:00"),
    }
    return work(key) | metadata | overrides


def item(doi: str, indexed: str | None = "2026-07-01T00:00:00Z", **overrides) -> dict:
    """Build a source record that matches the default extraction scope."""
    return {
        "DOI": doi,
        "title": ["Artificial intelligence at sea"],
        "type": "journal-article",
        "published": {"date-parts": [[2025, 3, 4]]},
        "indexed": {"date-time": indexed},
    } | overrides


def line(line_id: int, payload: dict | str, batch_id: str = "b1") -> dict:
    text = (
        payload if isinstance(payload, str) else json.dumps(payload, ensure_ascii=False)
    )
    return {
        "line_id": line_id,
        "batch_id": batch_id,
        "received_at": at("2026-07-15T00:00:00"),
        "payload": text,
    }


def make_response(
    response_id: int, batch_id: str, cursor: str, next_cursor: str | None
) -> dict:
    """Build a valid response page containing one item."""
    body = json.dumps(
        {
            "message": {
                "items": [item(f"10.7/{response_id}")],
                "next-cursor": next_cursor,
            }
        }
    )
    request = {
        "response_id": response_id,
        "batch_id": batch_id,
        "request_cursor": cursor,
    }
    return request | {
        "http_status": 200,
        "fetched_at": at("2026-07-15T00:00:00"),
        "response_body": body,
    }


def make_input_df(spark, table: str, rows: list[dict]) -> DataFrame:
    return from_records(spark, rows, INPUT_SCHEMAS[table])


def make_silver_works(spark, rows: list[dict]) -> DataFrame:
    return silver_works(make_input_df(spark, "raw_works", rows), TODAY)


def store(warehouse: Warehouse, table: Table, rows: list[dict]) -> None:
    with warehouse.transaction() as transaction:
        transaction.replace(table, from_records(warehouse.spark, rows, table.schema))


def read_part_files(directory: str) -> dict[Path, bytes]:
    return {path: path.read_bytes() for path in Path(directory).rglob("part-*")}


def write_table(
    output_dir: Path, table: str, rows: list[dict], name: str | None = None
) -> None:
    output_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table]))
    pq.write_table(arrow_table, table_path(str(output_dir), name or table))


@cache
def input_rows(sf_dir: str, table: str) -> list[dict]:
    return pq.read_table(table_path(sf_dir, table)).to_pylist()


def run_sql_as_table(name: str, sf_dir: str, **table_overrides: list[dict]) -> pa.Table:
    """Run a named SQL statement in DuckDB on the tables in ``sf_dir``, using override rows where given."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table, schema in INPUT_SCHEMAS.items():
            if table in table_overrides:
                connection.register(
                    table,
                    pa.Table.from_pylist(
                        table_overrides[table], to_arrow_schema(schema)
                    ),
                )
            else:
                connection.read_parquet(table_path(sf_dir, table)).create_view(table)
        return connection.sql(render_statement(name)).to_arrow_table()


def run_sql_as_rows(
    name: str, sf_dir: str, **table_overrides: list[dict]
) -> list[dict]:
    return run_sql_as_table(name, sf_dir, **table_overrides).to_pylist()


def run_with_schema_check(query: Callable, spark, sf_dir: str) -> DataFrame:
    """Run a query and return its result, asserting that it has exactly the expected columns and types."""
    result_df = query(spark, sf_dir)
    assert ", ".join(map(" ".join, result_df.dtypes)) == RESULT_SCHEMAS[query.__name__]
    return result_df


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_values(df: DataFrame, *columns: str) -> list:
    """Return sorted values for a single column, or sorted tuples for multiple columns."""
    rows = sorted(collect_rows(df.select(*columns)), key=_sort_key)
    return [
        tuple(row.values()) if len(columns) > 1 else row[columns[0]] for row in rows
    ]


def _sort_key(row: dict) -> list:
    def to_comparable(value):
        return repr(value) if isinstance(value, list | dict) else value

    values_floats_last = sorted(
        row.values(), key=lambda value: isinstance(value, float)
    )
    return [
        (type(value).__name__, to_comparable(value)) for value in values_floats_last
    ]


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    *,
    ordered: bool = False,
) -> None:
    """Assert that the rows match on the columns of ``actual``, comparing doubles with a small tolerance."""
    actual, expected = (
        collect_rows(data) if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert len(actual) == len(expected)
    expected = [{name: row[name] for name in actual[0]} for row in expected]
    if not ordered:
        actual, expected = sorted(actual, key=_sort_key), sorted(
            expected, key=_sort_key
        )
    for actual_row, expected_row in zip(actual, expected, strict=True):
        for name, value in actual_row.items():
            both_doubles = isinstance(value, float) and isinstance(
                expected_row[name], float
            )
            values_match = (
                math.isclose(value, expected_row[name], rel_tol=1e-9, abs_tol=1e-12)
                if both_doubles
                else value == expected_row[name]
            )
            assert (
                values_match
            ), f"{name}: {value!r} != {expected_row[name]!r} in {actual_row}"


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
