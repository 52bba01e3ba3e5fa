"""Ingest every configured scope at the cost of one run, with the same result as running them sequentially.

The source is parsed once and Bronze is looked up once, regardless of the number of scopes. The only state passed
from one run to the next is the watermark, which is derived from the latest record that each scope matches.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from scholarspark.functions.times import timestamp_literal
from scholarspark.operators.extract import fetch_for_scopes
from scholarspark.operators.flatten import flatten_lines
from scholarspark.operators.marks import with_watermarks
from scholarspark.operators.payloads import trim_payloads
from scholarspark.operators.upsert import get_latest_per_key, compute_load_metrics
from scholarspark.plans.runs import LoadCounts, Run, log_runs, new_batch_id, running
from scholarspark.runtime.records import from_records, format_utc_timestamp
from scholarspark.runtime.scratch import ScratchSpace
from scholarspark.runtime.session import run_concurrently
from scholarspark.schemas import TIMESTAMP, KEY, LONG, TEXT, struct
from scholarspark.sources.catalog import BRONZE, WATERMARKS
from scholarspark.sources.warehouse import Transaction, Warehouse

_LINE_COUNT_COLUMNS = ("fetched", "inserted", "updated")
_PLANNED_RUN_SCHEMA = struct(scope_id=LONG, batch_id=TEXT, mark_used=TIMESTAMP)
_OUTCOME_SCHEMA = struct(
    scope_id=LONG,
    state_key=TEXT,
    mark_used=TIMESTAMP,
    **dict.fromkeys(
        [*_LINE_COUNT_COLUMNS, "dropped_members", "bronze_records", "bronze_citations"],
        LONG,
    ),
    saved_mark=TIMESTAMP,
    batch_id=TEXT,
)


@dataclass(frozen=True)
class _PlannedRun:
    """A scope's planned run: its starting watermark, maximum fetched ``indexed_at`` and resulting watermark."""

    scope_id: int
    state_key: str
    batch_id: str
    mark_used: datetime | None
    newest: datetime | None
    saved_mark: datetime | None


def ingest_all(warehouse: Warehouse, source: DataFrame, scopes: DataFrame) -> DataFrame:
    """Run each manually configured scope once, in ``scope_id`` order with no record limit, and return the outcomes.

    Records are pruned to the requested JSON fields. Each run has its own batch in the archive and the ledger,
    and its counts reflect Bronze and the watermarks after the preceding runs. All runs are committed atomically:
    on error they are all logged as failed, and Bronze and the watermarks are unchanged.
    """
    spark = warehouse.spark
    started_at = datetime.now(UTC)
    scopes_with_watermarks = with_watermarks(scopes, warehouse.read(WATERMARKS))
    scope_configs = scopes_with_watermarks.toArrow().sort_by("scope_id").to_pylist()
    batch_ids = sorted(new_batch_id(started_at) for _ in scope_configs)
    runs = [
        Run(batch_id, started_at, scope["search_text"])
        for batch_id, scope in zip(batch_ids, scope_configs, strict=True)
    ]

    with ScratchSpace(spark, "ingest-all") as scratch, running(warehouse, runs):
        scopes_without_watermarks = scopes.withColumn(
            "mark_used", lit(None).cast(TIMESTAMP)
        )
        matching_lines = scratch.store(
            fetch_for_scopes(source, scopes_without_watermarks, carried=["payload"])
        )
        planned_runs = _plan_runs(scope_configs, batch_ids, matching_lines)
        fetched = matching_lines.join(
            from_records(spark, list(map(vars, planned_runs)), _PLANNED_RUN_SCHEMA),
            "scope_id",
        )
        fetched = fetched.filter("mark_used IS NULL OR indexed_at >= mark_used").select(
            "batch_id", "line_id", "payload"
        )
        works = scratch.store(flatten_lines(trim_payloads(fetched)))
        with warehouse.transaction() as transaction:
            outcomes = _compute_run_outcomes(
                transaction.read(BRONZE), works, planned_runs
            )
            _archive_batches(
                warehouse, works.withColumnRenamed("raw_payload", "payload"), outcomes
            )
            latest_works = get_latest_per_key(works, [KEY], ["batch_id", "line_id"])
            transaction.upsert(
                BRONZE,
                latest_works.withColumn("ingested_at", timestamp_literal(started_at)),
            )
            _record_successful_runs(transaction, runs, outcomes)
    return from_records(spark, outcomes, _OUTCOME_SCHEMA)


def _plan_runs(
    scope_configs: Sequence[dict], batch_ids: Sequence[str], matching_lines: DataFrame
) -> list[_PlannedRun]:
    max_timestamps = (
        matching_lines.groupBy("scope_id").agg(F.max("indexed_at")).toArrow()
    )
    max_indexed_at_by_scope = dict(
        zip(*max_timestamps.to_pydict().values(), strict=True)
    )
    watermarks = {scope["state_key"]: scope["saved_mark"] for scope in scope_configs}
    planned_runs = []
    for scope, batch_id in zip(scope_configs, batch_ids, strict=True):
        state_key = scope["state_key"]
        max_indexed_at = max_indexed_at_by_scope.get(scope["scope_id"])
        start_watermark = None if scope["full_refresh"] else watermarks[state_key]
        if max_indexed_at and start_watermark and max_indexed_at < start_watermark:
            max_indexed_at = None
        watermarks[state_key] = max_indexed_at or watermarks[state_key]
        planned_runs.append(
            _PlannedRun(
                scope["scope_id"],
                state_key,
                batch_id,
                start_watermark,
                max_indexed_at,
                watermarks[state_key],
            )
        )
    return planned_runs


def _compute_run_outcomes(
    bronze: DataFrame, works: DataFrame, planned_runs: Sequence[_PlannedRun]
) -> list[dict]:
    dropped_counts = works.groupBy("batch_id").agg(
        F.sum("dropped_count").alias("dropped_members")
    )
    load_metrics = compute_load_metrics(bronze, works, "line_id").join(
        dropped_counts, "batch_id"
    )
    totals = bronze.agg(count("*"), zeroifnull(F.sum("citation_count")))
    metric_rows, (record_count, citation_count) = run_concurrently(
        bronze.sparkSession, load_metrics.collect, totals.first
    )
    metrics_by_batch = {row.batch_id: row.asDict() for row in metric_rows}
    outcomes = []
    for run in planned_runs:
        metrics = metrics_by_batch.get(
            run.batch_id, dict.fromkeys(load_metrics.columns, 0)
        )
        record_count = record_count + metrics["new_keys"]
        citation_count = citation_count + metrics["citation_change"]
        outcomes.append(
            metrics
            | vars(run)
            | {"bronze_records": record_count, "bronze_citations": citation_count}
        )
    return outcomes


def _archive_batches(
    warehouse: Warehouse, lines: DataFrame, outcomes: Sequence[dict]
) -> None:
    warehouse.archive.add_batches(lines, ["line_id"])
    for outcome in outcomes:
        if not outcome["fetched"]:
            warehouse.archive.add_batch(
                outcome["batch_id"], lines.limit(0), ["line_id"]
            )


def _record_successful_runs(
    transaction: Transaction, runs: Sequence[Run], outcomes: Sequence[dict]
) -> None:
    """Log every run as successful and save the watermarks of those that fetched a record with an ``indexed_at``."""
    completed_runs, watermarks = [], {}
    for run, outcome in zip(runs, outcomes, strict=True):
        counts = LoadCounts(*(outcome[name] for name in _LINE_COUNT_COLUMNS))
        completed_runs.append(
            replace(
                run, incremental_from=format_utc_timestamp(outcome["mark_used"])
            ).succeeded(counts)
        )
        if outcome["newest"]:
            watermarks[outcome["state_key"]] = format_utc_timestamp(outcome["newest"])
    log_runs(transaction, completed_runs)
    state_rows = [
        {"state_key": key, "state_value": watermark, "updated_at": datetime.now(UTC)}
        for key, watermark in watermarks.items()
    ]
    transaction.upsert(
        WATERMARKS, from_records(transaction.spark, state_rows, WATERMARKS.schema)
    )
