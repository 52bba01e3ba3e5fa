"""Maintenance jobs that update stored tables from flattened deliveries or run events. All are safe to rerun."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarspark.operators import changes, gold, ledger, marks, repair
from scholarspark.operators.frames import union_by_name
from scholarspark.operators.payloads import backfill_from_payloads
from scholarspark.operators.silver import silver_works
from scholarspark.operators.upsert import (
    to_bronze_rows,
    merge_deliveries,
    get_matching_bronze_rows,
)
from scholarspark.runtime.scratch import ScratchSpace, materialize
from scholarspark.runtime.session import run_concurrently
from scholarspark.schemas import KEY
from scholarspark.sources import catalog
from scholarspark.sources.dictionary import load_dictionary
from scholarspark.sources.export import YearlyExport
from scholarspark.sources.tables import repartition_for_parsing
from scholarspark.sources.warehouse import Warehouse


class LateDeliveryError(ValueError):
    """Raised when a delivery precedes one already applied to the same work's citation history."""


def store_dictionary(warehouse: Warehouse, dictionary_csv: str) -> None:
    """Replace the stored topic dictionary with a CSV file's rows."""
    with warehouse.transaction() as transaction:
        transaction.replace(
            catalog.DICTIONARY, load_dictionary(warehouse.spark, dictionary_csv)
        )


def upsert_deliveries(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Upsert flattened deliveries into Bronze and compact it. The latest arrival per key replaces the entire row."""
    with warehouse.transaction() as transaction:
        transaction.upsert(catalog.BRONZE, to_bronze_rows(deliveries))
        transaction.merge_upserts(catalog.BRONZE)


def advance_watermarks(
    warehouse: Warehouse, deliveries: DataFrame, scopes: DataFrame
) -> DataFrame:
    """Update the watermarks from the delivered batches and return each key's old and new watermark."""
    with warehouse.transaction() as transaction:
        watermark_changes = marks.compute_watermark_changes(
            deliveries, scopes, transaction.read(catalog.WATERMARKS)
        )
        transaction.upsert(
            catalog.WATERMARKS, marks.build_state_updates(watermark_changes)
        )
    return watermark_changes


def record_run_events(warehouse: Warehouse, events: DataFrame) -> None:
    """Apply run start and finish events to the stored ledger."""
    with warehouse.transaction() as transaction:
        transaction.replace(
            catalog.LEDGER,
            ledger.apply_events(transaction.read(catalog.LEDGER), events),
        )


def backfill_payload_columns(warehouse: Warehouse) -> None:
    """Write an otherwise unchanged copy of Bronze with columns backfilled from its payloads."""
    with warehouse.transaction() as transaction:
        bronze = repartition_for_parsing(transaction.read(catalog.BRONZE))
        transaction.replace(catalog.BACKFILLED_WORKS, backfill_from_payloads(bronze))


def repair_bronze(warehouse: Warehouse) -> DataFrame:
    """Recompute Bronze's keys and columns from its payloads and return the repair action for each stored row.

    Rows dropped as duplicates of the same work are appended in full to the ``merged_works`` table.
    """
    with warehouse.transaction() as transaction:
        bronze = repartition_for_parsing(
            transaction.read(catalog.BRONZE, with_bookkeeping=True)
        )
        repair_actions = repair.with_repair_actions(
            materialize(repair.reflatten(bronze), "reflattened")
        )
        merged_works = union_by_name(
            transaction.read(catalog.MERGED_WORKS),
            repair.select_merged_rows(repair_actions),
        )
        run_concurrently(
            warehouse.spark,
            lambda: transaction.replace(
                catalog.BRONZE, repair.select_repaired_rows(repair_actions)
            ),
            lambda: transaction.replace(catalog.MERGED_WORKS, merged_works),
        )
    return repair_actions.select(
        f"stored.{KEY}", "new_key", "action", "changed_columns"
    )


def restate_months(
    warehouse: Warehouse, deliveries: DataFrame, today: date
) -> DataFrame:
    """Load deliveries, apply their deltas to the monthly table, and return the restated months.

    The stored monthly table must match Bronze, as it does after a build; if missing, it is built first.
    Both tables are committed atomically, so a rerun finds no deltas and is a no-op.
    """

    def compute_totals(bronze_rows: DataFrame) -> DataFrame:
        return gold.monthly_totals(silver_works(bronze_rows, today))

    with warehouse.transaction() as transaction:
        bronze = transaction.read(catalog.BRONZE)
        incoming = to_bronze_rows(deliveries)
        if not transaction.has(catalog.PAPERS_BY_MONTH):
            transaction.replace(
                catalog.PAPERS_BY_MONTH,
                gold.papers_by_month(silver_works(bronze, today)),
            )
        before = transaction.read(catalog.PAPERS_BY_MONTH)
        replaced = get_matching_bronze_rows(bronze, deliveries)
        after = gold.apply_aggregate_deltas(
            before,
            compute_totals(incoming),
            compute_totals(replaced),
            ["publication_month"],
        )
        run_concurrently(
            warehouse.spark,
            lambda: transaction.replace(
                catalog.PAPERS_BY_MONTH, after.select("*", gold.average_citations())
            ),
            lambda: transaction.upsert(catalog.BRONZE, incoming),
        )
    return gold.find_changed_months(before, transaction.read(catalog.PAPERS_BY_MONTH))


def extend_citation_history(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Close superseded citation history rows and add new ones, initializing the history from Bronze if needed.

    Applied deliveries are committed with the history and skipped on later runs. The history stores only changes,
    so it cannot accept a delivery that precedes one already applied to the same work. Such a delivery
    raises ``LateDeliveryError`` and nothing is changed.
    """
    with ScratchSpace(
        warehouse.spark, "history"
    ) as scratch, warehouse.transaction() as transaction:
        pending = deliveries.select(
            KEY, "arrival_id", "citation_count", "received_at", "batch_id"
        )
        if transaction.has(catalog.CITATION_HISTORY):
            applied = transaction.read(catalog.APPLIED_DELIVERIES)
            pending = scratch.store(pending.join(applied, "arrival_id", "left_anti"))
            _reject_late_deliveries(pending, applied)
        else:
            transaction.replace(
                catalog.CITATION_HISTORY,
                changes.initialize_history(transaction.read(catalog.BRONZE)),
            )
        updates = changes.build_history_updates(
            transaction.read(catalog.CITATION_HISTORY), pending
        )
        run_concurrently(
            warehouse.spark,
            lambda: transaction.upsert(catalog.CITATION_HISTORY, updates),
            lambda: transaction.upsert(catalog.APPLIED_DELIVERIES, pending),
        )


def _reject_late_deliveries(pending: DataFrame, applied: DataFrame) -> None:
    earliest_pending = pending.groupBy(KEY).agg(F.min("arrival_id").alias("earliest"))
    latest_applied = (
        get_matching_bronze_rows(applied, pending)
        .groupBy(KEY)
        .agg(F.max("arrival_id").alias("latest"))
    )
    if (
        late := earliest_pending.join(latest_applied, KEY)
        .filter("earliest < latest")
        .first()
    ):
        raise LateDeliveryError(
            f"delivery {late.earliest} of {late[KEY]!r} precedes the applied {late.latest}"
        )


def refresh_export(
    export: YearlyExport, bronze: DataFrame, deliveries: DataFrame, today: date
) -> list[int]:
    """Apply deliveries to an export of ``bronze`` and return the years that were rewritten.

    A year is rewritten if a delivered key has a valid work in it before or after the load. Affected years are
    derived from Bronze rather than the export, so rerunning an interrupted refresh completes it.
    """
    affected = silver_works(
        union_by_name(
            get_matching_bronze_rows(bronze, deliveries), to_bronze_rows(deliveries)
        ),
        today,
    )
    # Safe to collect: valid years range from 1900 to the current year.
    years = sorted(
        year
        for (year,) in affected.select(gold.publication_year()).distinct().collect()
    )
    export.replace_years(
        silver_works(merge_deliveries(bronze, deliveries), today), years
    )
    return years
