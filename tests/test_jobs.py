"""Test the warehouse state after batch jobs, including failures and reruns."""

import json
import re
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, isnotnull, raise_error

from scholarspark.operators.extract import Scope
from scholarspark.plans import bulk_load, maintenance
from scholarspark.plans.build import build
from scholarspark.plans.ingest import ingest
from scholarspark.plans.refresh import refresh
from scholarspark.plans.report import publish_report
from scholarspark.queries.common import create_warehouse
from scholarspark.schemas import KEY
from scholarspark.sources import catalog
from scholarspark.sources.catalog import BRONZE, LEDGER, WATERMARKS
from scholarspark.sources.tables import read_table
from scholarspark.sources.warehouse import Transaction
from tests import brute_force as bf
from tests.support import (
    TODAY,
    assert_same_rows,
    at,
    delivery,
    make_input_df,
    input_rows,
    item,
    line,
    collect_rows,
    session_settings,
    run_sql_as_rows,
    store,
    collect_sorted_values,
    work,
)


def source(spark, *items):
    return make_input_df(
        spark, "work_lines", [line(n, record) for n, record in enumerate(items)]
    )


def counts(result) -> tuple[int, int, int]:
    return result.fetched, result.inserted, result.updated


def test_ingest_sets_audit_columns_saves_watermark_and_logs_run(spark, warehouse):
    store(warehouse, BRONZE, [work("a"), work("kept")])
    store(warehouse, WATERMARKS, [{"state_key": "other", "state_value": "pending"}])
    older_sparse_item = item("A", "2025-01-01T00:00:00Z")
    result = ingest(
        warehouse, source(spark, item("a"), older_sparse_item, item("b"), item("b"))
    )

    assert counts(result) == (4, 2, 2)
    [run] = collect_rows(warehouse.read(LEDGER))
    assert (
        run["batch_id"],
        run["status"],
        run["incremental_from"],
        run["fetched_count"],
    ) == (
        result.batch_id,
        "success",
        None,
        4,
    )
    assert collect_sorted_values(
        warehouse.read(BRONZE), KEY, "venue", "indexed_at", "batch_id", "ingested_at"
    ) == [
        ("a", None, at("2025-01-01"), result.batch_id, run["started_at"]),
        ("b", None, at("2026-07-01"), result.batch_id, run["started_at"]),
        ("kept", "Tide Letters", at("2026-01-01"), "stored", at("2026-02-01")),
    ]
    assert collect_sorted_values(warehouse.read(WATERMARKS), "state_value") == [
        "2026-07-01T00:00:00Z",
        "pending",
    ]


def test_capped_runs_reread_boundary_and_capped_backfill_rewinds_watermark(
    spark, warehouse
):
    timestamps = [at("2026-07-01") + timedelta(seconds=n) for n in range(199)]
    backlog = source(
        spark,
        *(
            item(f"10.7/{n}", timestamp.isoformat())
            for n, timestamp in reversed(list(enumerate(timestamps)))
        ),
    )
    assert counts(ingest(warehouse, backlog, max_records=100)) == (100, 100, 0)
    assert counts(ingest(warehouse, backlog, max_records=100)) == (100, 99, 1)
    backfill = ingest(warehouse, backlog, max_records=2, full_refresh=True)
    assert (backfill.mode, backfill.mark_used, backfill.new_mark) == (
        "full",
        None,
        timestamps[1],
    )
    assert collect_sorted_values(warehouse.read(WATERMARKS), "state_value") == [
        "2026-07-01T00:00:01Z"
    ]
    assert warehouse.read(BRONZE).count() == 199


def test_max_records_below_one_fetches_nothing_but_archives_and_logs_run(
    spark, warehouse
):
    result = ingest(warehouse, source(spark, item("a")), max_records=-1)
    assert (counts(result), result.new_mark) == ((0, 0, 0), None)
    assert (
        warehouse.archive.batch_ids()
        == collect_sorted_values(warehouse.read(LEDGER), "batch_id")
        == [result.batch_id]
    )
    assert warehouse.read(WATERMARKS).isEmpty()


def test_watermark_is_not_shared_between_scopes(spark, warehouse):
    lines = source(
        spark, item("a"), item("b", "2020-01-01T00:00:00Z", title=["Ferries"])
    )
    ingest(warehouse, lines)
    result = ingest(warehouse, lines, Scope("ferries", until_pub_date=date(2025, 3, 4)))
    assert (result.mode, counts(result)) == ("full", (1, 1, 0))


def test_audit_failure_is_logged_and_rolls_back_table_writes(spark, warehouse):
    def failing_audit(pending):
        assert collect_sorted_values(pending.read(BRONZE), KEY) == ["a"]
        assert collect_sorted_values(warehouse.read(LEDGER), "status") == ["running"]
        raise RuntimeError("too few works")

    with pytest.raises(RuntimeError, match="too few works"):
        ingest(warehouse, source(spark, item("a")), audit=failing_audit)
    assert warehouse.read(BRONZE).isEmpty()
    assert warehouse.read(WATERMARKS).isEmpty()
    assert collect_sorted_values(
        warehouse.read(LEDGER), "status", "fetched_count", "error_message"
    ) == [("failed", 0, "too few works")]
    assert warehouse.archive.read().count() == 1


def test_source_failure_is_logged(spark, warehouse):
    failing_source = spark.range(1).select(
        col("id").alias("line_id"),
        raise_error("source is down").cast("string").alias("payload"),
    )
    with pytest.raises(PySparkException, match="source is down"):
        ingest(warehouse, failing_source)
    [(status, message)] = collect_sorted_values(
        warehouse.read(LEDGER), "status", "error_message"
    )
    assert status == "failed"
    assert "source is down" in message


def test_load_responses_is_idempotent_and_archive_replay_rebuilds_bronze(
    spark, warehouse, odd_dir
):
    responses = read_table(spark, odd_dir, "response_pages")
    bulk_load.load_responses(warehouse, responses)
    assert bulk_load.load_responses(warehouse, responses).isEmpty()

    pages = input_rows(odd_dir, "response_pages")
    keys_by_batch = bf.group_by_key(
        (row["batch_id"], bf.flat(json.dumps(row["item"]))[KEY])
        for row in bf.extract_page_items(pages)
    )
    expected, existing_keys = [], set()
    for batch_id in sorted({page["batch_id"] for page in pages}):
        keys = keys_by_batch[batch_id]
        updated_count = sum(key in existing_keys for key in keys)
        expected.append((batch_id, len(keys), len(keys) - updated_count, updated_count))
        existing_keys.update(keys)
    assert (
        collect_sorted_values(
            warehouse.read(LEDGER),
            "batch_id",
            "fetched_count",
            "inserted_count",
            "updated_count",
        )
        == expected
    )

    original_bronze = warehouse.read(BRONZE)
    store(warehouse, BRONZE, [])
    bulk_load.replay_archive(warehouse)
    assert_same_rows(warehouse.read(BRONZE).drop("ingested_at"), original_bronze)


def test_refresh_overwrites_report_only_when_quality_checks_pass(spark, warehouse):
    valid_item = item(
        "a",
        publisher="Éditions",
        **{"is-referenced-by-count": 3},
        author=[{"family": "Oke"}],
    )
    first_run = refresh(warehouse, source(spark, valid_item, item("")), TODAY)
    assert first_run.verdict.passed
    report_text = Path(warehouse.report_path).read_text(encoding="utf-8")
    report = json.loads(report_text)
    assert "Éditions" in report_text
    assert at(report["latest_ingestion"].pop("completed_at")) <= at(
        report.pop("generated_at")
    )
    assert report == {
        "bronze_records": 2,
        "silver_valid_works": 1,
        "quarantined_records": 1,
        "silver_authors": 1,
        "gold_month_rows": 1,
        "gold_topic_month_rows": 1,
        "publication_window": {"from": "2025-03-04", "to": "2025-03-04"},
        "citation_metrics": dict(
            zip(
                catalog.CITATION_METRICS.schema.names,
                [1, 3, 3.0, 3.0, 3, 100.0],
                strict=True,
            )
        ),
        "top_publishers": [
            {"publisher": "Éditions", "paper_count": 1, "total_citations": 3}
        ],
        "topic_totals": [{"topic": "Artificial Intelligence", "paper_count": 1}],
        "latest_ingestion": {
            "batch_id": first_run.load.batch_id,
            "status": "success",
            "fetched_count": 2,
            "inserted_count": 2,
            "updated_count": 0,
        },
    }

    future_dated_source = source(
        spark,
        item("b", "2026-08-01T00:00:00Z", published={"date-parts": [[2026, 12, 1]]}),
    )
    second_run = refresh(warehouse, future_dated_source, TODAY)
    assert second_run.verdict.failed_checks == [
        "silver_works.not_future:published_date"
    ]
    assert json.loads(Path(warehouse.verdict_path).read_bytes())["status"] == "failed"
    assert Path(warehouse.report_path).read_text(encoding="utf-8") == report_text
    assert collect_sorted_values(warehouse.read(catalog.SILVER_WORKS), KEY) == [
        "a",
        "b",
    ]
    assert collect_sorted_values(warehouse.read(WATERMARKS), "state_value") == [
        "2026-08-01T00:00:00Z"
    ]

    version = warehouse.snapshot().version
    publish_report(warehouse)
    assert json.loads(Path(warehouse.report_path).read_bytes())["bronze_records"] == 3
    assert warehouse.snapshot().version == version


def test_empty_warehouse_reports_nulls_after_build(warehouse):
    with pytest.raises(ValueError, match="not been built"):
        publish_report(warehouse)
    assert build(warehouse, TODAY).passed
    publish_report(warehouse)
    report = json.loads(Path(warehouse.report_path).read_bytes())
    assert report["publication_window"] == {"from": None, "to": None}
    assert list(report["citation_metrics"].values()) == [
        0,
        None,
        None,
        None,
        None,
        None,
    ]
    assert list(report["latest_ingestion"].values()) == [None] * 6
    assert report["top_publishers"] == report["topic_totals"] == []


def test_advance_watermarks_leaves_other_keys_unchanged(spark, odd_dir):
    warehouse = create_warehouse(spark, odd_dir, WATERMARKS)
    rows = [
        delivery(1, "a", batch_id="b1", indexed_at=at("2026-08-01")),
        delivery(2, "a", batch_id="b2", indexed_at=at("2020-01-01T00:00:00.25")),
        delivery(3, "a", batch_id="b3", indexed_at=None),
    ]
    maintenance.advance_watermarks(
        warehouse,
        make_input_df(spark, "staged_works", rows),
        read_table(spark, odd_dir, "extract_scopes"),
    )
    watermarks = warehouse.read(WATERMARKS).withColumn(
        "stamped", isnotnull("updated_at")
    )
    assert collect_sorted_values(watermarks, "state_key", "state_value", "stamped") == [
        ("indexed_at:84b93c9d3b02c32a", "2020-01-01T00:00:00.25Z", True),
        ("junk", "pending", False),
        ("unset", None, False),
    ]


def test_record_run_events_and_upsert_deliveries_are_idempotent(spark, odd_dir):
    warehouse = create_warehouse(spark, odd_dir, BRONZE, LEDGER)
    for _ in range(2):
        maintenance.record_run_events(
            warehouse, read_table(spark, odd_dir, "run_events")
        )
        maintenance.upsert_deliveries(
            warehouse, read_table(spark, odd_dir, "staged_works")
        )
    maintenance.upsert_deliveries(warehouse, make_input_df(spark, "staged_works", []))
    assert_same_rows(warehouse.read(LEDGER), run_sql_as_rows("run_ledger", odd_dir))
    assert_same_rows(warehouse.read(BRONZE), run_sql_as_rows("upsert_works", odd_dir))


def test_restate_months_matches_full_rebuild_and_is_idempotent(spark, odd_dir):
    warehouse = create_warehouse(spark, odd_dir, BRONZE)
    deliveries = read_table(spark, odd_dir, "staged_works")
    restated = maintenance.restate_months(warehouse, deliveries, TODAY)
    assert "restated" in collect_sorted_values(restated, "change_type")
    assert maintenance.restate_months(warehouse, deliveries, TODAY).isEmpty()
    rebuilt = run_sql_as_rows(
        "papers_by_month", odd_dir, raw_works=run_sql_as_rows("upsert_works", odd_dir)
    )
    assert_same_rows(warehouse.read(catalog.PAPERS_BY_MONTH), rebuilt)


def test_restate_months_removes_empty_month(spark, warehouse):
    store(warehouse, BRONZE, [work("a")])
    updates = make_input_df(
        spark, "staged_works", [delivery(1, "a", published_date=date(2025, 4, 9))]
    )
    restated = maintenance.restate_months(warehouse, updates, TODAY)
    assert collect_sorted_values(restated, "publication_month", "change_type") == [
        (date(2025, 3, 1), "removed"),
        (date(2025, 4, 1), "added"),
    ]
    assert collect_sorted_values(
        warehouse.read(catalog.PAPERS_BY_MONTH), "publication_month"
    ) == [date(2025, 4, 1)]


def test_incremental_citation_history_matches_full_rebuild(spark, odd_dir):
    warehouse = create_warehouse(spark, odd_dir, BRONZE)
    deliveries = read_table(spark, odd_dir, "staged_works")
    for batch in (deliveries.filter("arrival_id < 400"), deliveries, deliveries):
        maintenance.extend_citation_history(warehouse, batch)
    assert_same_rows(
        warehouse.read(catalog.CITATION_HISTORY),
        run_sql_as_rows("citation_history", odd_dir),
    )


def test_late_delivery_is_applied_or_rejected_but_never_skipped(spark, warehouse):
    def extend_history(*deliveries):
        maintenance.extend_citation_history(
            warehouse, make_input_df(spark, "staged_works", list(deliveries))
        )

    extend_history(delivery(10, "a", citation_count=1))
    extend_history(delivery(5, "b", citation_count=2))
    with pytest.raises(maintenance.LateDeliveryError, match="delivery 7 of 'a'"):
        extend_history(delivery(7, "a", citation_count=3), delivery(11, "c"))
    assert collect_sorted_values(
        warehouse.read(catalog.CITATION_HISTORY), KEY, "citation_count"
    ) == [("a", 1), ("b", 2)]


def test_single_row_upsert_writes_fully_merged_table(spark, typical_dir):
    warehouse = create_warehouse(spark, typical_dir, BRONZE)
    maintenance.upsert_deliveries(
        warehouse, make_input_df(spark, "staged_works", [delivery(1, "a")])
    )
    [folder] = warehouse.snapshot().folders[BRONZE.name]
    assert (
        spark.read.parquet(folder).count()
        == len(input_rows(typical_dir, "raw_works")) + 1
    )


def test_ingest_can_trim_records_to_requested_fields(spark, warehouse):
    ingest(
        warehouse,
        source(spark, item("a", abstract="Long and unwanted")),
        trim_members=True,
    )
    payloads = collect_sorted_values(
        warehouse.read(BRONZE), "raw_payload"
    ) + collect_sorted_values(warehouse.archive.read(), "payload")
    assert list(map(json.loads, payloads)) == [item("a")] * 2


def test_build_after_ingest_reads_bronze_without_join_or_shuffle(
    spark, warehouse, monkeypatch
):
    plans, original_replace = {}, Transaction.replace

    def replace_spy(transaction, table, df, *buckets):
        plans[table] = df._jdf.queryExecution().executedPlan().toString()
        original_replace(transaction, table, df, *buckets)

    store(warehouse, BRONZE, [work("a"), work("b")])
    monkeypatch.setattr(Transaction, "replace", replace_spy)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        refresh(warehouse, source(spark, item("a")), TODAY)
    assert not re.search(
        "Join|Exchange", plans[catalog.SILVER_WORKS] + plans[catalog.QUARANTINE]
    )
