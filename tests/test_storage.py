"""Tests for the warehouse, archive, dictionary file, yearly export and scratch directories."""

import json
import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, concat, lit, lpad

from scholarspark.operators.upsert import get_matching_bronze_rows
from scholarspark.plans.ingest import ingest
from scholarspark.plans.maintenance import refresh_export
from scholarspark.runtime import scratch
from scholarspark.runtime.files import Files
from scholarspark.schemas import KEY
from scholarspark.sources import warehouse as warehouse_module
from scholarspark.sources.buckets import get_bucket_count
from scholarspark.sources.catalog import BRONZE, DICTIONARY, LEDGER, WATERMARKS
from scholarspark.sources.dictionary import load_dictionary, save_dictionary
from scholarspark.sources.export import YearlyExport
from scholarspark.sources.tables import table_path
from scholarspark.sources.warehouse import ConcurrentWriteError
from scholarspark.streaming.bronze import ingest_stream
from scholarspark.streaming.landing import replay
from tests.support import (
    TODAY,
    assert_same_rows,
    delivery,
    get_executed_plan,
    read_part_files,
    make_input_df,
    item,
    line,
    session_settings,
    store,
    make_silver_works,
    collect_sorted_values,
    work,
)


def test_transaction_publishes_tables_atomically_on_commit(spark, warehouse):
    store(warehouse, BRONZE, [work("a", title="old")])
    pre_commit_df = warehouse.read(BRONZE)
    with warehouse.transaction() as transaction:
        transaction.upsert(
            BRONZE,
            make_input_df(
                spark, "raw_works", [work("a", title="new"), work("b", title="added")]
            ),
        )
        transaction.upsert(
            WATERMARKS, make_input_df(spark, "extract_state", [{"state_key": "k"}])
        )
        assert collect_sorted_values(transaction.read(BRONZE), "title") == [
            "added",
            "new",
        ]
        assert collect_sorted_values(warehouse.read(BRONZE), "title") == ["old"]
        assert warehouse.read(WATERMARKS).isEmpty()
    assert collect_sorted_values(warehouse.read(BRONZE), "title") == ["added", "new"]
    assert collect_sorted_values(warehouse.read(WATERMARKS), "state_key") == ["k"]
    assert collect_sorted_values(pre_commit_df, "title") == ["old"]


def test_failed_transaction_is_not_committed(spark, warehouse):
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as transaction:
        transaction.replace(BRONZE, make_input_df(spark, "raw_works", [work("a")]))
        raise ZeroDivisionError
    assert warehouse.snapshot().version == 0


def test_conflicting_commit_raises_concurrent_write_error(spark, warehouse):
    with pytest.raises(
        ConcurrentWriteError
    ), warehouse.transaction() as stale_transaction:
        stale_transaction.replace(
            BRONZE, make_input_df(spark, "raw_works", [work("slow")])
        )
        store(warehouse, BRONZE, [work("quick")])
    assert collect_sorted_values(warehouse.read(BRONZE), KEY) == ["quick"]


def test_snapshot_returns_latest_version(warehouse):
    for version in range(1, 12):
        with warehouse.transaction():
            pass
        assert warehouse.snapshot().version == version


def test_upsert_rejects_table_without_key(spark, warehouse):
    with pytest.raises(
        ValueError, match="no key"
    ), warehouse.transaction() as transaction:
        transaction.upsert(DICTIONARY, make_input_df(spark, "topic_keywords", []))


@pytest.mark.parametrize(("scale", "folders_left"), [("sf0.1", 2), (None, 1)])
def test_upsert_compaction_rewrites_only_small_tables(
    spark, warehouse, data_root, monkeypatch, scale, folders_left
):
    monkeypatch.setattr(warehouse_module, "MAX_UPSERT_FOLDERS", 2)
    store(warehouse, BRONZE, [work("first")])
    with warehouse.transaction() as transaction:
        if scale:
            transaction.attach(BRONZE, table_path(str(data_root / scale), "raw_works"))
        initial_count = transaction.read(BRONZE).count()
        for n in range(3):
            updates_df = make_input_df(
                spark, "raw_works", [work("same", citation_count=n), work(f"new{n}")]
            )
            transaction.upsert(BRONZE, updates_df.withColumn("delivery_id", lit(n)))
    snapshot = warehouse.snapshot()
    assert len(snapshot.folders[BRONZE.name]) == folders_left
    assert snapshot.read(BRONZE).count() == initial_count + 4
    updated_df = snapshot.read(BRONZE, with_bookkeeping=True).filter(col(KEY) == "same")
    assert collect_sorted_values(updated_df, "citation_count", "delivery_id") == [
        (2, 2)
    ]


def test_bucketed_bronze_is_not_shuffled_and_stays_bucketed(spark, warehouse):
    store(warehouse, BRONZE, [work(str(n)) for n in range(20)])
    with warehouse.transaction() as transaction:
        transaction.compact(BRONZE, buckets=8)
        transaction.upsert(
            BRONZE,
            make_input_df(
                spark, "raw_works", [work("3", citation_count=5), work("new")]
            ),
        )
    # Simulate another application, which sees the data directory but has no catalog entry.
    for table in spark.catalog.listTables(pattern="scholarspark_*"):
        spark.sql(f"DROP TABLE {table.name}")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        read_plan = get_executed_plan(warehouse.read(BRONZE))
        rewrite_plan = get_executed_plan(warehouse.read(BRONZE).repartition(8, KEY))
    for plan in (read_plan, rewrite_plan):
        assert "Bucketed: true" in plan
        # Only the bucketed scan has a table name in the plan.
        shuffled_scans = re.findall(r"(?s)Exchange.*?FileScan parquet (\w*)", plan)
        assert set(shuffled_scans) == {""}
    assert (
        warehouse.read(BRONZE)
        .join(warehouse.read(BRONZE).groupBy(KEY).count().hint("merge"), KEY)
        .count()
        == 21
    )

    with warehouse.transaction() as transaction:
        transaction.compact(BRONZE)
    assert [
        get_bucket_count(folder) for folder in warehouse.snapshot().folders[BRONZE.name]
    ] == [8]
    assert collect_sorted_values(warehouse.read(BRONZE), "citation_count") == [
        0
    ] * 20 + [5]


@pytest.mark.parametrize(
    "loads", [[["b", "new", None]], [["b", "new"], ["new", "c"]], [[]]]
)
def test_attached_bronze_keeps_irregular_keys_and_single_load_shuffles_once(
    spark, warehouse, tmp_path, monkeypatch, loads
):
    plans = []
    write_bucketed = warehouse_module.write_bucketed

    def spy_write_bucketed(df, folder, key, buckets):
        plans.append(get_executed_plan(df.repartition(buckets, *key)))
        return write_bucketed(df, folder, key, buckets)

    monkeypatch.setattr(warehouse_module, "write_bucketed", spy_write_bucketed)
    external_path = str(tmp_path / "adopted")
    stored_keys = ["a", "a", "b", "b", "c", "", None, None, *map(str, range(100))]
    make_input_df(spark, "raw_works", [work(key) for key in stored_keys]).write.parquet(
        external_path
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), warehouse.transaction() as transaction:
        transaction.attach(BRONZE, external_path)
        for n, keys in enumerate(loads, start=1):
            transaction.upsert(
                BRONZE,
                make_input_df(
                    spark, "raw_works", [work(key, citation_count=n) for key in keys]
                ),
            )
        unmerged_df = transaction.read(BRONZE)
        transaction.merge_upserts(BRONZE)
    [plan] = plans
    if len(loads) == 1 and loads[0]:
        assert "Exchange" not in plan.partition("Union")[0]
        assert "SortMergeJoin" not in plan
    assert_same_rows(warehouse.read(BRONZE), unmerged_df)
    [folder] = warehouse.snapshot().folders[BRONZE.name]
    assert len(read_part_files(folder)) == get_bucket_count(folder) == 8


def test_second_load_does_not_shuffle_existing_bronze(spark, warehouse):
    ingest(warehouse, make_input_df(spark, "work_lines", [line(1, item("a"))]))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            get_matching_bronze_rows(
                warehouse.read(BRONZE), make_input_df(spark, "raw_works", [work("a")])
            )
        )
    assert "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_streaming_ingest_upserts_into_bucketed_bronze(spark, warehouse):
    store(warehouse, BRONZE, [work("a"), work("b")])
    with warehouse.transaction() as transaction:
        transaction.compact(BRONZE, buckets=4)
    lines_df = make_input_df(
        spark, "work_lines", [line(1, item("a")), line(2, item("c"))]
    )
    replay(lines_df, lambda stream_df: ingest_stream(stream_df, warehouse), portions=1)
    assert collect_sorted_values(
        warehouse.read(LEDGER), "inserted_count", "updated_count"
    ) == [(1, 1)]
    assert collect_sorted_values(warehouse.read(BRONZE), KEY, "venue") == [
        ("a", None),
        ("b", "Tide Letters"),
        ("c", None),
    ]


def test_stored_tables_can_be_queried_in_sql(spark, warehouse):
    store(warehouse, BRONZE, [work("a"), work("b")])
    warehouse.snapshot().create_views()
    assert collect_sorted_values(
        spark.sql("SELECT doi FROM raw_works WHERE doi > 'a'"), "doi"
    ) == ["b"]


def _read_archived_payloads(warehouse) -> list[str]:
    return [
        row.payload
        for row in warehouse.archive.read().orderBy("batch_id", "line_order").collect()
    ]


def test_archive_splits_large_batch_and_preserves_order(spark, warehouse):
    lines_df = spark.range(20_000).select(
        lit("big").alias("batch_id"), "id", col("id").cast("string").alias("payload")
    )
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.files.maxPartitionBytes": "4096",
    }
    with session_settings(spark, small_partition_conf):
        warehouse.archive.add_batches(lines_df.repartition(5, "payload"), ["id"])
        assert _read_archived_payloads(warehouse) == [str(n) for n in range(20_000)]
    assert len(list(Path(warehouse.archive.batch_path("big")).glob("part-*"))) > 1


def test_archived_batches_are_immutable(spark, warehouse):
    archive = warehouse.archive
    archive.add_batches(
        make_input_df(
            spark, "work_lines", [line(1, "one\r\ntwo"), line(2, ""), line(3, "")]
        ),
        ["line_id"],
    )
    original_files = read_part_files(archive.batch_path("b1"))
    new_lines_df = make_input_df(
        spark, "work_lines", [line(4, "other"), line(5, "new", batch_id="b2")]
    )
    archive.add_batches(new_lines_df, ["line_id"])
    archive.add_batch("b1", new_lines_df, ["line_id"])
    assert read_part_files(archive.batch_path("b1")) == original_files
    assert _read_archived_payloads(warehouse) == ["one  two", "", "", "new"]
    assert sorted(path.name for path in Path(archive.root).rglob("batch_id=*")) == [
        "batch_id=b1",
        "batch_id=b2",
    ]
    assert not list(Path(archive.root).rglob("_draft*"))

    archive.add_batch("b3", new_lines_df, ["line_id"])
    archive.add_batches(
        make_input_df(spark, "work_lines", [line(6, "again", batch_id="b3")]),
        ["line_id"],
    )
    assert _read_archived_payloads(warehouse) == [
        "one  two",
        "",
        "",
        "new",
        "other",
        "new",
    ]


def test_archive_publishes_multiple_batches_in_single_move(
    spark, warehouse, monkeypatch
):
    moves, original_move = [], Files.move
    monkeypatch.setattr(
        Files, "move", lambda fs, *paths: moves.append(original_move(fs, *paths))
    )
    warehouse.archive.add_batches(
        make_input_df(spark, "work_lines", [line(n, "x", f"b{n}") for n in range(20)]),
        ["line_id"],
    )
    assert len(moves) == 1
    assert warehouse.archive.read().count() == 20


def test_archive_preserves_byte_order_marks_on_any_line(spark, warehouse):
    payloads = [
        "\ufeff" * (n % 4) + ("" if n % 5 == 0 else str(n)) for n in range(1, 91)
    ]
    lines_df = make_input_df(
        spark,
        "work_lines",
        [line(n, text, f"a{n // 7:02}") for n, text in enumerate(payloads)],
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        warehouse.archive.add_batches(lines_df, ["line_id"])
        warehouse.archive.add_batch("b", lines_df, ["line_id"])
    assert _read_archived_payloads(warehouse) == payloads + payloads
    warehouse.archive.add_portion("c", lines_df)
    assert collect_sorted_values(
        warehouse.archive.read().filter("batch_id = 'c'"), "delivery_id", "payload"
    ) == [*enumerate(payloads)]


def test_archive_bundles_small_batches_with_lineage(spark, warehouse):
    payload = '{"a":"\U0001f600","item":{"b":{}}}'
    batch_id = concat(lit('},"item":'), lpad(col("id").cast("string"), 3, "0"))
    lineage_columns = {
        "batch_id": batch_id,
        "response_id": -col("id"),
        "item_position": lit(1),
    }
    items_df = (
        spark.range(0, 500, 1, 2)
        .withColumns(lineage_columns)
        .withColumn("item_json", lit(payload))
    )
    warehouse.archive.add_bundle(items_df)

    assert collect_sorted_values(
        warehouse.archive.read(), "batch_id", "payload"
    ) == collect_sorted_values(items_df, "batch_id", "item_json")
    files = read_part_files(warehouse.archive.root)
    assert len(files) == 2
    first_line = json.loads(files[min(files)].splitlines()[0])
    assert first_line == {
        "batch_id": '},"item":000',
        "response_id": 0,
        "item_position": 1,
        "item": json.loads(payload),
    }


def test_batch_path_rejects_path_traversal(warehouse):
    with pytest.raises(ValueError, match="batch id"):
        warehouse.archive.batch_path("x/../../elsewhere")


def test_dictionary_round_trip_preserves_values(spark, tmp_path):
    values = [
        " a ",
        "a,b",
        '"',
        '""',
        '"a" b',
        "a\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "a\r",
        "#a",
        "%_",
        "é\U0001f600",
        "topic",
        " ",
        None,
    ]
    rows = [
        {"topic": topic, "keyword": keyword}
        for topic in values
        for keyword in [*values, "keyword"]
    ]
    save_dictionary(
        make_input_df(spark, "topic_keywords", rows), str(tmp_path / "dictionary")
    )
    assert_same_rows(load_dictionary(spark, str(tmp_path / "dictionary")), rows)


def test_load_dictionary_reads_spreadsheet_csv(spark, tmp_path):
    path = tmp_path / "topics.csv"
    path.write_bytes(
        '\ufefftopic,keyword\r\n"Tides, waves",marée\r\nEmpty,\r\n'.encode()
    )
    assert collect_sorted_values(
        load_dictionary(spark, str(path)), "topic", "keyword"
    ) == [
        ("Empty", None),
        ("Tides, waves", "marée"),
    ]


def test_refresh_export_overwrites_only_affected_year_partitions(spark, tmp_path):
    rows = [
        work(str(year), published_date=date(year, 1, 1)) for year in (2020, 2021, 2022)
    ]
    changes = [
        delivery(1, "2021", published_date=date(2024, 1, 1)),
        delivery(2, "2022", title=None),
    ]
    export = YearlyExport(spark, str(tmp_path / "export"))
    export.create(make_silver_works(spark, rows))
    unaffected_files = read_part_files(f"{export.root}/publication_year=2020")
    for _ in range(2):
        years = refresh_export(
            export,
            make_input_df(spark, "raw_works", rows),
            make_input_df(spark, "staged_works", changes),
            TODAY,
        )
        assert years == [2021, 2022, 2024]
        assert collect_sorted_values(export.read(), KEY, "publication_year") == [
            ("2020", 2020),
            ("2021", 2024),
        ]
    assert read_part_files(f"{export.root}/publication_year=2020") == unaffected_files


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    with scratch.ScratchSpace(spark, "probe") as scratch_space:
        file_path = Path(
            scratch_space.store(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert file_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert file_path.exists()
    assert not file_path.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_folder(cluster_session, "probe")
