"""Queries that load Bronze and maintain its archive, watermarks and run ledger."""

from contextlib import suppress
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    md5,
    size,
    when,
    zeroifnull,
)

from scholarspark.operators import gold, pages, upsert
from scholarspark.operators.extract import DEFAULT_MAX_RECORDS, Scope
from scholarspark.plans import bulk_load, maintenance
from scholarspark.plans.ingest import ingest, get_start_position
from scholarspark.plans.ingest_all import ingest_all
from scholarspark.queries.common import (
    read_bronze_and_deliveries,
    create_warehouse,
    read_saved_responses,
    read_source_lines,
)
from scholarspark.runtime.records import from_records, collect_single_record
from scholarspark.runtime.session import run_concurrently
from scholarspark.schemas import TIMESTAMP, INT, KEY, LONG, TEXT, struct
from scholarspark.sources.archive import summarize_batches
from scholarspark.sources.catalog import BRONZE, LEDGER, WATERMARKS
from scholarspark.sources.tables import read_table
from scholarspark.sources.warehouse import Snapshot, Warehouse

_RUN_METRICS_SCHEMA = struct(
    mark_used=TIMESTAMP, fetched=LONG, inserted=LONG, updated=LONG, bronze_records=LONG
)
_DESCRIPTIVE_COLUMNS = (KEY, "doi", "title", "publisher", "venue")


class InjectedFailure(RuntimeError):
    """Raised to deliberately abort a load after it writes its works but before it commits them."""


def ingest_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run one load from the saved watermark and return its counts, new watermark and resulting Bronze totals."""
    warehouse = create_warehouse(spark, sf_dir, BRONZE, WATERMARKS, LEDGER)
    result = ingest(warehouse, read_source_lines(spark, sf_dir))
    totals = warehouse.read(BRONZE).agg(
        count("*").alias("bronze_records"),
        zeroifnull(F.sum("citation_count")).alias("bronze_citations"),
    )
    schema = struct(
        struct(batch_id=TEXT, mode=TEXT),
        _RUN_METRICS_SCHEMA,
        bronze_citations=LONG,
        new_mark=TIMESTAMP,
        raw_file=TEXT,
    )
    return from_records(spark, [asdict(result) | collect_single_record(totals)], schema)


def ingest_full_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a backfill that ignores the saved watermark and return Bronze with the action applied to each row."""
    warehouse = create_warehouse(spark, sf_dir, BRONZE, WATERMARKS, LEDGER)
    existing_keys = warehouse.read(BRONZE).select(KEY, lit(True).alias("known"))
    result = ingest(warehouse, read_source_lines(spark, sf_dir), full_refresh=True)
    action = (
        when(col("batch_id") != result.batch_id, "kept")
        .when(col("known"), "updated")
        .otherwise("inserted")
    )
    value_columns = (
        "published_date",
        "citation_count",
        "reference_count",
        "indexed_at",
    )
    loaded = warehouse.read(BRONZE).join(existing_keys, KEY, "left")
    return loaded.select(*_DESCRIPTIVE_COLUMNS, *value_columns, action.alias("action"))


def ingest_capped_runs(
    spark: SparkSession,
    sf_dir: str,
    runs: int = 3,
    max_records: int = DEFAULT_MAX_RECORDS,
) -> DataFrame:
    """Run successive capped loads into an empty warehouse, each resuming from the previous run's watermark."""
    warehouse = create_warehouse(spark, sf_dir)
    lines = read_source_lines(spark, sf_dir)
    rows = []
    for run_no in range(1, runs + 1):
        result = ingest(warehouse, lines, max_records=max_records)
        rows.append(
            asdict(result)
            | {"run_no": run_no, "bronze_records": warehouse.read(BRONZE).count()}
        )
    return from_records(
        spark, rows, struct(struct(run_no=INT), _RUN_METRICS_SCHEMA, new_mark=TIMESTAMP)
    )


def ingest_resume_after_failure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test recovery by failing one load before commit and running two more; return the committed state after each."""

    def inject_failure(_: Snapshot) -> None:
        raise InjectedFailure("stopped before publishing to rehearse recovery")

    root = create_warehouse(spark, sf_dir, BRONZE, WATERMARKS, LEDGER).root
    lines = read_source_lines(spark, sf_dir)
    rows, seen_batch_ids = [], set()
    for attempt, audit in enumerate((inject_failure, None, None), start=1):
        warehouse = Warehouse(spark, root)
        with suppress(InjectedFailure):
            ingest(warehouse, lines, audit=audit)
        [batch_id] = set(warehouse.archive.batch_ids()) - seen_batch_ids
        seen_batch_ids.add(batch_id)
        rows.append({"attempt": attempt} | _get_state_after_run(warehouse, batch_id))
    schema = struct(
        struct(attempt=INT, status=TEXT),
        _RUN_METRICS_SCHEMA,
        saved_mark=TIMESTAMP,
        error_message=TEXT,
    )
    return from_records(spark, rows, schema)


def _get_state_after_run(warehouse: Warehouse, batch_id: str) -> dict:
    ledger_entry = (
        warehouse.read(LEDGER)
        .filter(col("batch_id") == batch_id)
        .select(
            "status",
            col("incremental_from").cast("timestamp").alias("mark_used"),
            *(
                col(f"{name}_count").alias(name)
                for name in ("fetched", "inserted", "updated")
            ),
            "error_message",
        )
    )
    run, bronze_count, position = run_concurrently(
        warehouse.spark,
        lambda: collect_single_record(ledger_entry),
        lambda: warehouse.read(BRONZE).count(),
        lambda: get_start_position(warehouse, Scope()),
    )
    return run | {"bronze_records": bronze_count, "saved_mark": position.mark_used}


def ingest_response_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load Bronze from saved API responses and return each work with its delivery count."""
    warehouse = create_warehouse(spark, sf_dir)
    delivery_stats = bulk_load.load_responses(
        warehouse, read_saved_responses(spark, sf_dir)
    )
    value_columns = ("work_type", "published_date", "citation_count", "reference_count")
    author_count = size("authors").alias("author_count")
    loaded = warehouse.read(BRONZE).join(delivery_stats, KEY)
    return loaded.select(
        *_DESCRIPTIVE_COLUMNS,
        *value_columns,
        author_count,
        "indexed_at",
        "batch_id",
        "deliveries",
    )


def ingest_complete_fetches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load each saved fetch in full or not at all; return its ledger row and totals for its works still in Bronze."""
    warehouse = create_warehouse(spark, sf_dir, BRONZE)
    pagination_audit = bulk_load.load_complete_fetches(
        warehouse, read_saved_responses(spark, sf_dir)
    )
    response_works = (
        warehouse.snapshot()
        .read(BRONZE, with_bookkeeping=True)
        .filter(isnotnull("response_id"))
    )
    batch_totals = response_works.groupBy("batch_id").agg(*gold.paper_totals())
    fetches = (
        warehouse.read(LEDGER)
        .join(pagination_audit, "batch_id")
        .join(batch_totals, "batch_id", "left")
    )
    return fetches.select(
        "batch_id",
        "status",
        *(
            col(f"{name}_count").alias(name)
            for name in ("fetched", "inserted", "updated")
        ),
        col("missing_cursor").alias("failed_cursor"),
        "error_message",
        zeroifnull("paper_count").alias("surviving_works"),
        zeroifnull("total_citations").alias("surviving_citations"),
    )


def scheduled_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest every configured scope into one warehouse and report the Bronze state and watermark after each run."""
    warehouse = create_warehouse(spark, sf_dir, BRONZE, WATERMARKS, LEDGER)
    scopes = read_table(spark, sf_dir, "extract_scopes")
    return ingest_all(warehouse, read_source_lines(spark, sf_dir), scopes).drop(
        "batch_id"
    )


def bronze_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair Bronze from its stored payloads and return each row's new key, outcome and changes."""
    return maintenance.repair_bronze(create_warehouse(spark, sf_dir, BRONZE))


def _create_warehouse_with_archive(spark: SparkSession, sf_dir: str) -> Warehouse:
    warehouse = create_warehouse(spark, sf_dir)
    warehouse.archive.add_batches(read_table(spark, sf_dir, "work_lines"), ["line_id"])
    return warehouse


def raw_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive every batch of source lines, then read the files back and summarize each batch."""
    return summarize_batches(
        _create_warehouse_with_archive(spark, sf_dir).archive.read()
    )


def archive_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild Bronze from the archive alone and return each work with its first batch and delivery count."""
    warehouse = _create_warehouse_with_archive(spark, sf_dir)
    delivery_stats = bulk_load.replay_archive(warehouse)
    value_columns = (
        "published_date",
        "citation_count",
        "indexed_at",
        md5("raw_payload").alias("payload_md5"),
    )
    rebuilt = warehouse.read(BRONZE).join(delivery_stats, KEY)
    return rebuilt.select(
        *_DESCRIPTIVE_COLUMNS,
        *value_columns,
        "batch_id",
        "first_batch_id",
        "deliveries",
    )


def page_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract work items from saved responses, skipping failed requests and duplicate pages."""
    return pages.extract_page_items(read_saved_responses(spark, sf_dir))


def page_cursor_walk(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit each fetch's cursor pagination, reporting its progress, stop reason and unreached saved pages."""
    return pages.audit_pagination(read_saved_responses(spark, sf_dir))


def upsert_works(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the staged deliveries into Bronze by key and return the stored table."""
    warehouse = create_warehouse(spark, sf_dir, BRONZE)
    maintenance.upsert_deliveries(warehouse, read_table(spark, sf_dir, "staged_works"))
    return warehouse.read(BRONZE)


def upsert_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return insert, update and Bronze row counts for each staged batch, as if loaded sequentially."""
    return upsert.compute_counts_with_bronze_size(
        *read_bronze_and_deliveries(spark, sf_dir)
    )


def advance_mark(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Advance the stored watermarks from the staged batches and report how each one changed."""
    deliveries = read_table(spark, sf_dir, "staged_works")
    scopes = read_table(spark, sf_dir, "extract_scopes")
    return maintenance.advance_watermarks(
        create_warehouse(spark, sf_dir, WATERMARKS), deliveries, scopes
    )


def run_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the pending start and finish events and return the stored run ledger."""
    warehouse = create_warehouse(spark, sf_dir, LEDGER)
    maintenance.record_run_events(warehouse, read_table(spark, sf_dir, "run_events"))
    return warehouse.read(LEDGER)
