"""Command-line interface for ``python -m scholarspark`` or spark-submit. Job results are printed as JSON."""

import argparse
from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from scholarspark import schemas
from scholarspark.operators.extract import Scope
from scholarspark.plans.build import Verdict, build
from scholarspark.plans.bulk_load import load_complete_fetches, replay_archive
from scholarspark.plans.documentation import publish_catalog
from scholarspark.plans.ingest import ingest
from scholarspark.plans.ingest_all import ingest_all
from scholarspark.plans.maintenance import repair_bronze
from scholarspark.plans.refresh import bootstrap, refresh
from scholarspark.plans.report import publish_report
from scholarspark.runtime.files import Files
from scholarspark.runtime.records import to_json_document, collect_single_record
from scholarspark.runtime.session import create_session
from scholarspark.sources.catalog import BRONZE, LEDGER, WATERMARKS
from scholarspark.sources.json_lines import read_json_lines
from scholarspark.sources.tables import repartition_for_parsing, table_path
from scholarspark.sources.warehouse import Warehouse
from scholarspark.streaming.bronze import ingest_stream
from scholarspark.streaming.landing import read_landing, start

CommandResult = dict[str, Any]


def adopt_command(warehouse: Warehouse, options: argparse.Namespace) -> CommandResult:
    """Initialize a warehouse from existing Bronze, watermark and ledger tables without copying them."""
    fs = Files(warehouse.spark)
    paths = {
        table: fs.absolute(table_path(options.tables, table.name))
        for table in (BRONZE, WATERMARKS, LEDGER)
    }
    with warehouse.transaction() as transaction:
        if transaction.folders:
            raise ValueError(f"the warehouse in {warehouse.root} already has tables")
        for table, path in paths.items():
            if fs.exists(path):
                transaction.attach(table, path)
    return {"adopted": sorted(transaction.folders)}


def ingest_command(warehouse: Warehouse, options: argparse.Namespace) -> CommandResult:
    """Load new source records into Bronze."""
    return asdict(
        ingest(
            warehouse, _read_source(warehouse, options), **_extraction_options(options)
        )
    )


def ingest_all_command(
    warehouse: Warehouse, options: argparse.Namespace
) -> CommandResult:
    """Load new source records for every configured extraction scope."""
    scopes = warehouse.spark.read.schema(schemas.EXTRACT_SCOPES).parquet(options.scopes)
    return {
        "runs": ingest_all(warehouse, _read_source(warehouse, options), scopes)
        .toArrow()
        .to_pylist()
    }


def load_fetches_command(
    warehouse: Warehouse, options: argparse.Namespace
) -> CommandResult:
    """Load complete saved fetches and log those with missing pages as failed."""
    fetches = load_complete_fetches(warehouse, _read_responses(warehouse, options))
    return collect_single_record(
        fetches.selectExpr(
            "count(*) AS tried_fetches", "count(missing_cursor) AS failed_fetches"
        )
    )


def repair_command(warehouse: Warehouse, options: argparse.Namespace) -> CommandResult:
    """Recompute Bronze keys and columns from the stored payloads."""
    return dict(sorted(repair_bronze(warehouse).groupBy("action").count().collect()))


def catalog_command(warehouse: Warehouse, options: argparse.Namespace) -> CommandResult:
    """Write the catalog of all stored columns."""
    return {
        "columns": publish_catalog(warehouse, options.today).count(),
        "file": warehouse.catalog_path,
    }


def build_command(warehouse: Warehouse, options: argparse.Namespace) -> CommandResult:
    """Rebuild and validate the derived tables."""
    return _summarize_checks(build(warehouse, options.today, options.dictionary))


def metrics_command(warehouse: Warehouse, options: argparse.Namespace) -> CommandResult:
    """Write the metrics report from the derived tables."""
    return collect_single_record(publish_report(warehouse))


def run_command(warehouse: Warehouse, options: argparse.Namespace) -> CommandResult:
    """Ingest, build and validate, then write the report if all checks pass."""
    source = _read_source(warehouse, options)
    result = refresh(
        warehouse,
        source,
        options.today,
        dictionary_csv=options.dictionary,
        **_extraction_options(options),
    )
    return asdict(result.load) | _summarize_checks(result.verdict)


def bootstrap_command(
    warehouse: Warehouse, options: argparse.Namespace
) -> CommandResult:
    """Load saved API responses, build and validate, then write the report if all checks pass."""
    return _summarize_checks(
        bootstrap(
            warehouse,
            _read_responses(warehouse, options),
            options.today,
            options.dictionary,
        )
    )


def stream_command(warehouse: Warehouse, options: argparse.Namespace) -> CommandResult:
    """Stream source files from the landing directory into Bronze."""
    lines = read_landing(
        warehouse.spark,
        options.landing,
        schemas.WORK_LINES,
        options.max_bytes_per_portion,
    )
    start(
        ingest_stream(lines, warehouse), options.checkpoint, options.every
    ).awaitTermination()
    return _count_bronze_records(warehouse)


def replay_command(warehouse: Warehouse, options: argparse.Namespace) -> CommandResult:
    """Rebuild Bronze using only the archive."""
    replay_archive(warehouse)
    return _count_bronze_records(warehouse)


def compact_command(warehouse: Warehouse, options: argparse.Namespace) -> CommandResult:
    """Compact Bronze into a single Parquet directory."""
    with warehouse.transaction() as transaction:
        transaction.compact(BRONZE, options.buckets)
    return {"folder": transaction.folders[BRONZE.name][0]}


def _read_source(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    if options.source_format == "jsonl":
        return repartition_for_parsing(read_json_lines(warehouse.spark, options.source))
    return repartition_for_parsing(
        warehouse.spark.read.schema(schemas.WORK_LINES).parquet(options.source)
    )


def _read_responses(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    return repartition_for_parsing(
        warehouse.spark.read.schema(schemas.RESPONSE_PAGES).parquet(options.responses)
    )


def _extraction_options(options: argparse.Namespace) -> dict[str, Any]:
    scope = Scope(options.search, options.from_pub_date, options.until_pub_date)
    return {"scope": scope} | {
        name: getattr(options, name)
        for name in ("max_records", "full_refresh", "trim_members")
    }


def _summarize_checks(validation: Verdict) -> CommandResult:
    return {"checks": len(validation.checks), "failed_checks": validation.failed_checks}


def _count_bronze_records(warehouse: Warehouse) -> CommandResult:
    return {"bronze_records": warehouse.read(BRONZE).count()}


def _build_parser() -> argparse.ArgumentParser:
    date_kwargs = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
    response_flags = {
        "--responses": {"required": True, "help": "Parquet table of saved responses"}
    }
    source_flags = {
        "--source": {"required": True, "help": "file or folder of source lines"},
        "--source-format": {"choices": ["parquet", "jsonl"], "default": "parquet"},
    }
    extract_flags = source_flags | {
        "--search": {
            "default": Scope.search_text,
            "help": "words to look for in titles",
        },
        "--from-pub-date": {
            **date_kwargs,
            "default": Scope.from_pub_date,
            "help": "first publication date",
        },
        "--until-pub-date": {**date_kwargs, "help": "last publication date"},
        "--max-records": {
            "type": int,
            "help": "take only so many of the oldest-indexed records",
        },
        "--full-refresh": {"action": "store_true", "help": "ignore the saved mark"},
        "--trim-members": {
            "action": "store_true",
            "help": "store only the 14 requested members of each record",
        },
    }
    today_flags = {
        "--today": {
            **date_kwargs,
            "default": datetime.now(UTC).date(),
            "help": "the day as of which works are validated",
        }
    }
    build_flags = today_flags | {
        "--dictionary": {"help": "CSV file that replaces the stored topic dictionary"}
    }
    stream_flags = {
        "--landing": {
            "required": True,
            "help": "folder in which Parquet files of source lines land",
        },
        "--checkpoint": {"required": True, "help": "folder for the stream's progress"},
        "--every": {
            "help": "keep running at an interval such as '1 minute' instead of stopping when drained"
        },
        "--max-bytes-per-portion": {
            "type": int,
            "help": "load a backlog in portions of about this size",
        },
    }
    commands = {
        adopt_command: {
            "--tables": {
                "required": True,
                "help": "folder with raw_works.parquet and its companions",
            }
        },
        bootstrap_command: response_flags | build_flags,
        ingest_command: extract_flags,
        ingest_all_command: source_flags
        | {"--scopes": {"required": True, "help": "Parquet table of extractions"}},
        load_fetches_command: response_flags,
        repair_command: {},
        catalog_command: today_flags,
        build_command: build_flags,
        metrics_command: {},
        run_command: extract_flags | build_flags,
        stream_command: stream_flags,
        replay_command: {},
        compact_command: {
            "--buckets": {
                "type": int,
                "help": "a new number of buckets for a table that has grown",
            }
        },
    }
    parser = argparse.ArgumentParser(
        prog="scholarspark", description="Run a job on a warehouse of scholarly works."
    )
    subparsers = parser.add_subparsers(required=True)
    for command, flags in commands.items():
        subparser = subparsers.add_parser(
            command.__name__.removesuffix("_command").replace("_", "-"),
            help=command.__doc__,
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--warehouse", required=True, help="root folder of the warehouse"
        )
        for flag, kwargs in flags.items():
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a data quality check failed."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or create_session()
    result = options.command(Warehouse(spark, options.warehouse), options)
    print(to_json_document(result), end="")
    return 1 if result.get("failed_checks") else 0
