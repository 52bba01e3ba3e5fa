"""Test the ingestion and reporting jobs against a row-by-row reference implementation."""

import json
import re
from pathlib import Path

from scholarspark.queries import ingestion, reporting, streams
from tests import brute_force as bf
from tests.support import (
    assert_same_rows,
    run_with_schema_check,
    input_rows,
    on_every_input,
    collect_rows,
    run_sql_as_rows,
)


@on_every_input
def test_ingest_incremental(spark, sf_dir):
    [row] = collect_rows(
        run_with_schema_check(ingestion.ingest_incremental, spark, sf_dir)
    )
    assert re.fullmatch(r"\d{8}T\d{6}Z_[0-9a-f]{8}", row.pop("batch_id"))
    files = list(Path(row.pop("raw_file")).glob("part-*"))
    assert files
    assert sum(path.read_bytes().count(b"\n") for path in files) == row["fetched"]
    assert_same_rows(
        [row],
        [
            bf.run_ingest(
                bf.read_stored_bronze(sf_dir),
                bf.flat_lines(sf_dir),
                bf.read_default_watermark(sf_dir),
            )
        ],
    )


@on_every_input
def test_ingest_full_refresh(spark, sf_dir):
    bronze = bf.read_stored_bronze(sf_dir)
    bf.run_ingest(bronze, bf.flat_lines(sf_dir), mark=None)
    assert_same_rows(
        run_with_schema_check(ingestion.ingest_full_refresh, spark, sf_dir),
        list(bronze.values()),
    )


@on_every_input
def test_ingest_capped_runs(spark, sf_dir):
    bronze, watermark, expected = {}, None, []
    for run_no in (1, 2, 3):
        expected.append(
            bf.run_ingest(bronze, bf.flat_lines(sf_dir), watermark, cap=100)
            | {"run_no": run_no}
        )
        watermark = expected[-1]["new_mark"]
    assert_same_rows(
        run_with_schema_check(ingestion.ingest_capped_runs, spark, sf_dir), expected
    )


@on_every_input
def test_ingest_resume_after_failure(spark, sf_dir):
    bronze = bf.read_stored_bronze(sf_dir)
    watermark = bf.read_default_watermark(sf_dir)
    expected = []
    for attempt, lines in enumerate(
        [[], bf.flat_lines(sf_dir), bf.flat_lines(sf_dir)], start=1
    ):
        run = bf.run_ingest(bronze, lines, watermark)
        watermark, failed = run["new_mark"], attempt == 1
        outcome = {
            "status": "failed" if failed else "success",
            "error_message": failed or None,
        }
        expected.append(run | outcome | {"attempt": attempt, "saved_mark": watermark})
    actual = collect_rows(
        run_with_schema_check(ingestion.ingest_resume_after_failure, spark, sf_dir)
    )
    assert_same_rows(
        [row | {"error_message": row["error_message"] and True} for row in actual],
        expected,
    )


@on_every_input
def test_page_scan(spark, sf_dir):
    actual = collect_rows(run_with_schema_check(ingestion.page_scan, spark, sf_dir))
    for row in actual:
        row["item"] = json.loads(row.pop("item_json"))
    assert_same_rows(
        actual, bf.extract_page_items(input_rows(sf_dir, "response_pages"))
    )


@on_every_input
def test_page_cursor_walk(spark, sf_dir):
    expected = bf.audit_pagination(input_rows(sf_dir, "response_pages"))
    assert_same_rows(
        run_with_schema_check(ingestion.page_cursor_walk, spark, sf_dir), expected
    )


@on_every_input
def test_ingest_response_pages(spark, sf_dir):
    assert_same_rows(
        run_with_schema_check(ingestion.ingest_response_pages, spark, sf_dir),
        bf.bronze_from_pages(sf_dir),
    )


@on_every_input
def test_raw_archive(spark, sf_dir):
    batches = bf.group_by_key(
        (row["batch_id"], bf.to_archive_line(row["payload"]))
        for row in bf.flat_lines(sf_dir)
    )
    expected = [
        {
            "batch_id": batch_id,
            "line_count": len(lines),
            "distinct_lines": len(set(lines)),
            "byte_count": len("".join(lines).encode()),
            "first_line_md5": bf.md5(lines[0]),
            "last_line_md5": bf.md5(lines[-1]),
        }
        for batch_id, lines in batches.items()
    ]
    assert_same_rows(
        run_with_schema_check(ingestion.raw_archive, spark, sf_dir), expected
    )


@on_every_input
def test_archive_replay(spark, sf_dir):
    sorted_rows = sorted(bf.flat_lines(sf_dir), key=lambda row: row["batch_id"])
    expected = bf.replay_deliveries(
        (row["batch_id"], bf.to_archive_line(row["payload"])) for row in sorted_rows
    )
    assert_same_rows(
        run_with_schema_check(ingestion.archive_replay, spark, sf_dir), expected
    )


@on_every_input
def test_streaming_ingest(spark, sf_dir):
    bronze = bf.read_stored_bronze(sf_dir) | {
        row[bf.KEY]: row for row in bf.flat_lines(sf_dir)
    }
    expected = [row | {"last_line_id": row.get("line_id")} for row in bronze.values()]
    assert_same_rows(
        run_with_schema_check(streams.streaming_ingest, spark, sf_dir), expected
    )


def _get_failed_checks(sf_dir, bronze):
    results = run_sql_as_rows("quality_gate", sf_dir, raw_works=bronze)
    return sorted(
        f"{row['table_name']}.{row['check_name']}"
        for row in results
        if not row["passed"]
    )


@on_every_input
def test_refresh_and_report(spark, sf_dir):
    bronze_by_key = bf.read_stored_bronze(sf_dir)
    run = bf.run_ingest(
        bronze_by_key, bf.flat_lines(sf_dir), bf.read_default_watermark(sf_dir)
    )
    bronze = list(bronze_by_key.values())
    [counts] = run_sql_as_rows("layer_counts", sf_dir, raw_works=bronze)
    failed_checks = _get_failed_checks(sf_dir, bronze)
    expected = (
        run
        | counts
        | {
            "failed_checks": ";".join(failed_checks),
            "report_written": not failed_checks,
        }
    )
    assert_same_rows(
        run_with_schema_check(reporting.refresh_and_report, spark, sf_dir), [expected]
    )


@on_every_input
def test_bootstrap_and_report(spark, sf_dir):
    bronze = bf.bronze_from_pages(sf_dir)
    failed_checks = _get_failed_checks(sf_dir, bronze)
    top_publishers = run_sql_as_rows("top_publishers", sf_dir, raw_works=bronze)
    expected = {
        "fetched": sum(row["deliveries"] for row in bronze),
        "leading_publisher": top_publishers[0]["publisher"] if top_publishers else None,
        "failed_checks": len(failed_checks),
        "report_written": not failed_checks,
    }
    for name in ("layer_counts", "publication_window", "citation_metrics"):
        expected |= run_sql_as_rows(name, sf_dir, raw_works=bronze)[0]
    assert_same_rows(
        run_with_schema_check(reporting.bootstrap_and_report, spark, sf_dir), [expected]
    )


@on_every_input
def test_metrics_report(spark, sf_dir):
    [row] = collect_rows(run_with_schema_check(reporting.metrics_report, spark, sf_dir))
    assert row.pop("generated_at") is not None
    expected = {name: None for name in row if name.startswith("latest_")}
    for name in ("layer_counts", "publication_window", "citation_metrics"):
        expected |= run_sql_as_rows(name, sf_dir)[0]
    for name in ("top_publishers", "topic_totals"):
        expected[name] = run_sql_as_rows(name, sf_dir)
    for run in run_sql_as_rows("latest_ingestion", sf_dir):
        expected |= {f"latest_{name}": value for name, value in run.items()}
    assert_same_rows([row], [expected])
