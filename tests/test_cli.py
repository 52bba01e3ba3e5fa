"""Test the CLI commands using the shared test Spark session."""

import gzip
import json
from datetime import date

import pytest

from scholarspark.cli import main
from scholarspark.sources.catalog import BRONZE
from tests.support import (
    item,
    line,
    make_response,
    collect_sorted_values,
    work,
    write_table,
)


@pytest.fixture
def command(spark, warehouse, capsys):
    def run(name: str, *options) -> tuple[int, dict]:
        exit_code = main([name, "--warehouse", warehouse.root, *map(str, options)])
        return exit_code, json.loads(capsys.readouterr().out)

    return run


def test_adopt_run_and_report(command, tmp_path):
    write_table(tmp_path, "raw_works", [work("stored")])
    write_table(
        tmp_path,
        "work_lines",
        [line(1, item("a", title=["Ferries"])), line(2, item("b"))],
    )
    dictionary_path = tmp_path / "topics.csv"
    dictionary_path.write_text("topic,keyword\nBoats,ferr\n")

    assert command("adopt", "--tables", tmp_path) == (0, {"adopted": ["raw_works"]})
    with pytest.raises(ValueError, match="already has tables"):
        command("adopt", "--tables", tmp_path)
    source_path = tmp_path / "work_lines.parquet"
    exit_code, output = command(
        "run",
        "--source",
        source_path,
        "--search",
        "ferries",
        "--dictionary",
        dictionary_path,
        "--today",
        "2026-09-12",
    )
    assert (exit_code, output["fetched"], output["failed_checks"]) == (0, 1, [])
    assert command("metrics")[1]["topic_totals"] == [
        {"topic": "Boats", "paper_count": 1}
    ]
    assert command("build", "--today", "2025-01-01") == (
        1,
        {"checks": 29, "failed_checks": ["silver_works.not_future:published_date"]},
    )


def test_bootstrap_ingest_and_stream_write_to_same_archive(command, tmp_path):
    write_table(tmp_path, "response_pages", [make_response(1, "fetch", "*", None)])
    write_table(tmp_path, "work_lines", [line(1, item("fetched"))])
    write_table(tmp_path / "landing", "work_lines", [line(2, item("streamed"))])

    assert (
        command(
            "bootstrap",
            "--responses",
            tmp_path / "response_pages.parquet",
            "--today",
            "2026-09-12",
        )[0]
        == 0
    )
    assert (
        command(
            "ingest",
            "--source",
            tmp_path / "work_lines.parquet",
            "--max-records",
            5,
            "--full-refresh",
        )[1]["inserted"]
        == 1
    )
    assert command(
        "stream",
        "--landing",
        tmp_path / "landing",
        "--checkpoint",
        tmp_path / "progress",
    )[1] == {"bronze_records": 3}
    assert "bronze/raw_works" in command("compact")[1]["folder"]
    assert command("replay")[1] == {"bronze_records": 3}


def test_bulk_loads_repair_and_catalog(command, tmp_path):
    scope = {
        "scope_id": 1,
        "search_text": "sea",
        "from_pub_date": date(2024, 1, 1),
        "full_refresh": False,
    }
    write_table(tmp_path, "extract_scopes", [scope])
    write_table(tmp_path, "work_lines", [line(1, item("a"))])
    write_table(
        tmp_path,
        "response_pages",
        [make_response(1, "whole", "*", None), make_response(2, "broken", "*", "lost")],
    )

    source_path = tmp_path / "work_lines.parquet"
    scopes_path = tmp_path / "extract_scopes.parquet"
    assert (
        command("ingest-all", "--source", source_path, "--scopes", scopes_path)[1][
            "runs"
        ][0]["inserted"]
        == 1
    )
    load_result = command(
        "load-fetches", "--responses", tmp_path / "response_pages.parquet"
    )
    assert load_result == (0, {"tried_fetches": 2, "failed_fetches": 1})
    assert command("repair") == (0, {"unchanged": 2})
    command("build")
    assert command("catalog")[1]["columns"] == 82


def test_jsonl_files_load_in_filename_order(command, warehouse, tmp_path):
    def make_jsonl_versions(*reference_counts: int) -> bytes:
        return "".join(
            json.dumps(item("a", **{"references-count": n})) + "\n"
            for n in reference_counts
        ).encode()

    source_dir = tmp_path / "saved 100% lines"
    source_dir.mkdir()
    (source_dir / "1.jsonl").write_bytes(make_jsonl_versions(*range(50)))
    (source_dir / "2.jsonl.gz").write_bytes(gzip.compress(make_jsonl_versions(8, 7)))
    assert (
        command("ingest", "--source", source_dir, "--source-format", "jsonl")[1][
            "fetched"
        ]
        == 52
    )
    assert collect_sorted_values(warehouse.read(BRONZE), "reference_count") == [7]
