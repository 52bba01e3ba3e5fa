"""Ingest job: fetch, archive, flatten and upsert new records, advance the watermark, and log the run."""

from collections.abc import Callable
from dataclasses import asdict, astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit

from scholarspark import schemas
from scholarspark.functions.times import timestamp_literal
from scholarspark.operators import extract
from scholarspark.operators.extract import Scope
from scholarspark.operators.flatten import flatten_lines
from scholarspark.operators.marks import with_watermarks
from scholarspark.operators.payloads import trim_payloads
from scholarspark.operators.upsert import (
    get_latest_per_key,
    line_count_aggregates,
    get_matching_bronze_rows,
)
from scholarspark.plans.runs import LoadCounts, Run, logged_run
from scholarspark.runtime.records import (
    from_records,
    collect_single_record,
    format_utc_timestamp,
)
from scholarspark.runtime.scratch import ScratchSpace
from scholarspark.runtime.session import run_concurrently
from scholarspark.schemas import KEY
from scholarspark.sources.catalog import BRONZE, WATERMARKS
from scholarspark.sources.warehouse import Snapshot, Transaction, Warehouse


@dataclass(frozen=True)
class IngestResult:
    """Summary of an ingest run. Counts are of lines, including duplicates; ``raw_file`` is its archive directory."""

    batch_id: str
    mode: str
    mark_used: datetime | None
    fetched: int
    inserted: int
    updated: int
    new_mark: datetime | None
    raw_file: str


@dataclass(frozen=True)
class StartPosition:
    """The starting watermark and load mode for a scope's next run."""

    state_key: str
    mark_used: datetime | None
    mode: str


def get_start_position(
    warehouse: Warehouse, scope: Scope, full_refresh: bool = False
) -> StartPosition:
    """Look up a scope's saved watermark. The mode is ``incremental`` if one is used and ``full`` otherwise."""
    scope_df = from_records(
        warehouse.spark,
        [{**asdict(scope), "full_refresh": full_refresh}],
        schemas.EXTRACT_SCOPES,
    )
    scope_with_watermark = with_watermarks(scope_df, warehouse.read(WATERMARKS))
    return StartPosition(
        **collect_single_record(
            scope_with_watermark.select("state_key", "mark_used", "mode")
        )
    )


def ingest(
    warehouse: Warehouse,
    source: DataFrame,
    scope: Scope = Scope(),
    *,
    max_records: int | None = None,
    full_refresh: bool = False,
    trim_members: bool = False,
    audit: Callable[[Snapshot], None] | None = None,
) -> IngestResult:
    """Load the lines of ``source`` (``line_id``, ``payload``) that match the scope into Bronze.

    ``max_records`` limits the run to the earliest-indexed records. The watermark is inclusive, so limited runs
    stop advancing once that many records share a timestamp. ``full_refresh`` ignores the saved watermark
    but truncates nothing. ``trim_members`` prunes records to the requested JSON fields before they are archived
    and stored. ``audit`` receives the warehouse state before the commit and may raise to abort the load.

    The works, watermark and success status are committed atomically. After any error only the failed ledger row
    and the archive remain, and the next run starts from the same watermark.
    """
    spark = warehouse.spark
    position = get_start_position(warehouse, scope, full_refresh)
    with ScratchSpace(spark, "ingest") as scratch, logged_run(
        warehouse, scope.search_text, position.mark_used
    ) as run:
        fetched = extract.fetch(source, scope, position.mark_used, max_records)
        lines = scratch.store(trim_payloads(fetched) if trim_members else fetched)
        archive_dir = warehouse.archive.add_batch(run.batch_id, lines, ["fetch_order"])
        with warehouse.transaction() as transaction:
            run_stats = _compute_run_stats(transaction.read(BRONZE), lines)
            _, (counts, new_watermark) = run_concurrently(
                spark,
                lambda: _upsert_lines(transaction, lines, run),
                lambda: _record_success(transaction, run_stats, run, position),
            )
            if audit:
                audit(transaction)
    return IngestResult(
        run.batch_id,
        position.mode,
        position.mark_used,
        *astuple(counts),
        new_watermark,
        archive_dir,
    )


def _upsert_lines(transaction: Transaction, lines: DataFrame, run: Run) -> None:
    """Upsert the latest line per key. Keys are known from the fetch, so lines are deduplicated before flattening."""
    works = flatten_lines(
        get_latest_per_key(lines, [KEY], ["fetch_order"]).select("payload")
    )
    metadata_columns = {
        "batch_id": lit(run.batch_id),
        "ingested_at": timestamp_literal(run.started_at),
    }
    transaction.upsert(BRONZE, works.withColumns(metadata_columns))


def _compute_run_stats(bronze: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row with the run's line counts and its maximum ``indexed_at`` as ``newest``."""
    existing_keys = get_matching_bronze_rows(bronze, lines).select(
        KEY, lit(True).alias("known")
    )
    return (
        lines.groupBy(KEY)
        .agg(count("*").alias("lines"), F.max("indexed_at").alias("newest"))
        .join(existing_keys, KEY, "left")
        .agg(
            *line_count_aggregates(isnull("known"), "lines"),
            F.max("newest").alias("newest"),
        )
    )


def _record_success(
    transaction: Transaction, run_stats: DataFrame, run: Run, position: StartPosition
) -> tuple[LoadCounts, datetime | None]:
    """Write the run's counts and, if any fetched record has an ``indexed_at``, the new watermark. Return both."""
    stats = collect_single_record(run_stats)
    max_indexed_at = stats.pop("newest")
    counts = LoadCounts(**stats)
    run.log_success(transaction, counts)
    if max_indexed_at is None:
        return counts, position.mark_used
    state_row = {
        "state_key": position.state_key,
        "state_value": format_utc_timestamp(max_indexed_at),
        "updated_at": datetime.now(UTC),
    }
    transaction.upsert(
        WATERMARKS, from_records(transaction.spark, [state_row], WATERMARKS.schema)
    )
    return counts, max_indexed_at
