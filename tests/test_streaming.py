"""Tests for restarts, replayed micro-batches and out-of-order data in the streaming jobs."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from scholarspark import schemas
from scholarspark.operators.tagging import Tagger
from scholarspark.plans.bulk_load import replay_archive
from scholarspark.plans.runs import Run
from scholarspark.queries import streams
from scholarspark.queries.common import create_warehouse
from scholarspark.schemas import KEY
from scholarspark.sources.catalog import BRONZE, INDEX_ACTIVITY, LEDGER, TOPIC_TRENDS
from scholarspark.sources.dictionary import create_default_dictionary
from scholarspark.streaming import bronze, filters, monitors
from scholarspark.streaming.landing import read_landing, replay, start
from tests import brute_force as bf
from tests.support import (
    TODAY,
    assert_same_rows,
    delivery,
    make_input_df,
    item,
    line,
    run_sql_as_rows,
    collect_sorted_values,
    write_table,
)


class StreamingJobHarness:
    """Run a streaming job repeatedly against the same landing directory and checkpoint."""

    def __init__(self, spark, folder: Path, table: str, schema):
        self.folder = folder
        self.table = table
        self.portions = 0
        (folder / "landing").mkdir(parents=True)
        self.stream = read_landing(spark, str(folder / "landing"), schema)

    def land(self, rows):
        write_table(
            self.folder / "landing", self.table, rows, name=f"portion{self.portions}"
        )
        self.portions += 1

    def drain(self, job):
        start(job, str(self.folder / "checkpoint")).awaitTermination()

    def forget_last_commit(self):
        """Delete the last checkpoint commit to simulate a crash between the sink write and Spark's commit."""
        for path in (self.folder / "checkpoint" / "commits").glob(
            f"*{self.portions - 1}*"
        ):
            path.unlink()


@pytest.fixture
def lines(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path, "work_lines", schemas.WORK_LINES)


@pytest.fixture
def deliveries(spark, tmp_path):
    return StreamingJobHarness(spark, tmp_path, "staged_works", schemas.STAGED_WORKS)


def test_late_or_replayed_micro_batch_preserves_newer_rows_and_is_logged_once(
    warehouse, lines
):
    job = bronze.ingest_stream(lines.stream, warehouse)
    lines.land([line(9, item("a", title=["Newer"]))])
    lines.drain(job)
    lines.land(
        [line(1, item("a", title=["Older"])), line(2, item("b", title=["Late"]))]
    )
    lines.drain(job)
    lines.forget_last_commit()
    lines.drain(job)

    assert collect_sorted_values(warehouse.read(BRONZE), KEY, "title") == [
        ("a", "Newer"),
        ("b", "Late"),
    ]
    ledger_entries = collect_sorted_values(
        warehouse.read(LEDGER),
        "status",
        "fetched_count",
        "inserted_count",
        "updated_count",
    )
    assert ledger_entries == [("success", 1, 1, 0), ("success", 2, 1, 1)]
    assert warehouse.archive.read().count() == 3


def test_archive_replay_restores_out_of_order_stream(spark, warehouse):
    newer = line(10, item("a", title=["Newer"]))
    older = line(5, item("a", title=["Older"]))
    for name, rows in (("first", [newer]), ("second", [older, line(6, "cut\noff")])):
        bronze.load_micro_batch(
            warehouse, make_input_df(spark, "work_lines", rows), name
        )
    streamed_df = warehouse.snapshot().read(BRONZE, with_bookkeeping=True)
    warehouse.archive.add_batch(
        "1999", make_input_df(spark, "work_lines", [line(99, item("a"))]), ["line_id"]
    )
    replay_archive(warehouse)
    assert_same_rows(
        warehouse.snapshot().read(BRONZE, with_bookkeeping=True).drop("ingested_at"),
        streamed_df,
    )

    warehouse.archive.add_batch(
        "2999",
        make_input_df(spark, "work_lines", [line(1, item("a", title=["Last"]))]),
        ["line_id"],
    )
    replay_archive(warehouse)
    assert collect_sorted_values(
        warehouse.read(BRONZE).filter("doi = 'a'"), "title"
    ) == ["Last"]


def test_micro_batch_scans_bronze_once(spark, typical_dir, monkeypatch):
    scans, write_parquet = [], DataFrameWriter.parquet

    def spy_write_parquet(writer, path):
        scans.extend(
            name
            for name in writer._df.inputFiles()
            if name.endswith("raw_works.parquet")
        )
        write_parquet(writer, path)

    warehouse = create_warehouse(spark, typical_dir, BRONZE)
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write_parquet)
    bronze.load_micro_batch(
        warehouse, make_input_df(spark, "work_lines", [line(1, item("a"))]), "only"
    )
    assert len(scans) == 1
    tagger = Tagger(create_default_dictionary(spark))
    bronze.restate_topic_trends(
        warehouse,
        make_input_df(spark, "staged_works", [delivery(2, "a")]),
        tagger,
        TODAY,
    )
    assert len(scans) == 2


def test_ingests_file_with_old_modification_time(warehouse, lines):
    job = bronze.ingest_stream(lines.stream, warehouse)
    lines.land([line(2, item("a"))])
    lines.drain(job)
    lines.land([line(1, item("b"))])
    os.utime(lines.folder / "landing" / "portion1.parquet", (1e9, 1e9))
    lines.drain(job)
    assert collect_sorted_values(warehouse.read(BRONZE), KEY) == ["a", "b"]


def test_new_stream_is_not_treated_as_replay(spark, warehouse, tmp_path):
    for line_id, name in enumerate("ab"):
        harness = StreamingJobHarness(
            spark, tmp_path / name, "work_lines", schemas.WORK_LINES
        )
        harness.land([line(line_id, item(name))])
        harness.drain(bronze.ingest_stream(harness.stream, warehouse))
    assert collect_sorted_values(warehouse.read(BRONZE), KEY) == ["a", "b"]


def test_failed_micro_batch_is_retried_with_same_batch_id(
    warehouse, lines, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage is away")

    job = bronze.ingest_stream(lines.stream, warehouse)
    lines.land([line(1, item("a"))])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="storage is away"
    ):
        patch.setattr(Run, "log_success", raise_storage_error)
        lines.drain(job)
    [(batch_id, status)] = collect_sorted_values(
        warehouse.read(LEDGER), "batch_id", "status"
    )
    assert status == "failed"
    assert warehouse.read(BRONZE).isEmpty()

    lines.drain(job)
    assert collect_sorted_values(warehouse.read(LEDGER), "batch_id", "status") == [
        (batch_id, "success")
    ]
    assert collect_sorted_values(warehouse.read(BRONZE), KEY, "batch_id") == [
        ("a", batch_id)
    ]
    assert warehouse.archive.read().count() == 1


def test_topic_trends_retract_superseded_versions_once(spark, warehouse):
    tagger = Tagger(create_default_dictionary(spark))
    older_df = make_input_df(
        spark, "staged_works", [delivery(1, "a", title="Robotics", citation_count=2)]
    )
    newer_df = make_input_df(
        spark,
        "staged_works",
        [delivery(2, "a", title="Deep learning", citation_count=7)],
    )
    for batch_df in (older_df, newer_df, newer_df, older_df):
        bronze.restate_topic_trends(warehouse, batch_df, tagger, TODAY)
    assert collect_sorted_values(
        warehouse.read(TOPIC_TRENDS), "topic", "paper_count", "total_citations"
    ) == [("Deep Learning", 1, 7)]


def _run_with_duplicate(harness: StreamingJobHarness, job):
    harness.land([delivery(1, "a"), delivery(2, "b", doi=None)])
    harness.drain(job)
    harness.land([delivery(3, "a"), delivery(4, "a", raw_payload="[]")])
    harness.drain(job)
    harness.forget_last_commit()
    harness.drain(job)


def test_routing_appends_each_delivery_once(spark, deliveries, tmp_path):
    output_dir = tmp_path / "routed"
    _run_with_duplicate(
        deliveries, filters.routing_stream(deliveries.stream, str(output_dir), TODAY)
    )
    routed_rows = collect_sorted_values(
        filters.read_routed(spark, str(output_dir)), "arrival_id", "route"
    )
    assert routed_rows == [
        (1, "accepted"),
        (2, "quarantine"),
        (3, "accepted"),
        (4, "accepted"),
    ]
    assert sorted(path.name for path in output_dir.glob("route=*")) == [
        "route=accepted",
        "route=quarantine",
    ]


def test_deduplicates_versions_across_restarts(spark, deliveries, tmp_path):
    output_dir = str(tmp_path / "versions")
    _run_with_duplicate(
        deliveries, filters.deduplication_stream(deliveries.stream, output_dir)
    )
    assert collect_sorted_values(
        filters.read_deduplicated(spark, output_dir), "arrival_id"
    ) == [1, 2, 4]


def test_daily_metrics_count_replayed_micro_batch_once(warehouse, deliveries):
    _run_with_duplicate(
        deliveries, monitors.index_activity_stream(deliveries.stream, warehouse)
    )
    assert collect_sorted_values(
        warehouse.read(INDEX_ACTIVITY), "deliveries", "missing_doi_rows"
    ) == [(4, 1)]


@pytest.mark.parametrize("rewrite_share", [0, 1_000], ids=["rewritten", "folded"])
def test_upsert_compaction_preserves_streaming_results(
    spark, odd_dir, monkeypatch, rewrite_share
):
    monkeypatch.setattr("scholarspark.sources.warehouse.MAX_UPSERT_FOLDERS", 0)
    monkeypatch.setattr("scholarspark.sources.warehouse.REWRITE_SHARE", rewrite_share)
    assert_same_rows(
        streams.streaming_topic_trends(spark, odd_dir),
        run_sql_as_rows("streaming_topic_trends", odd_dir),
    )
    last_line_id_by_key = {row[KEY]: row["line_id"] for row in bf.flat_lines(odd_dir)}
    ingested_df = streams.streaming_ingest(spark, odd_dir).dropna(
        subset=["last_line_id"]
    )
    assert collect_sorted_values(ingested_df, KEY, "last_line_id") == sorted(
        last_line_id_by_key.items()
    )


def test_replay_delivers_rows_once_across_micro_batches_and_preserves_session_config(
    spark,
):
    batches, original_conf = [], spark.conf.getAll
    replay(
        spark.range(90),
        lambda stream_df: stream_df.writeStream.foreachBatch(
            lambda batch_df, _: batches.append(collect_sorted_values(batch_df, "id"))
        ),
    )
    assert len(batches) == 3
    assert sorted(value for batch in batches for value in batch) == list(range(90))
    assert spark.conf.getAll == original_conf
