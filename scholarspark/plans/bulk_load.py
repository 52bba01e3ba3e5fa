"""Bulk load jobs: load many batches in one pass from saved API responses or from the archive."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from scholarspark.functions.times import timestamp_literal
from scholarspark.operators import pages
from scholarspark.operators.flatten import flatten_lines
from scholarspark.operators.frames import join_summary, union_by_name
from scholarspark.operators.ledger import FAILED, SUCCESS
from scholarspark.operators.upsert import (
    get_latest_per_key,
    line_count_aggregates,
    get_matching_bronze_rows,
)
from scholarspark.runtime.scratch import ScratchSpace, materialize
from scholarspark.runtime.session import run_concurrently
from scholarspark.schemas import KEY
from scholarspark.sources.catalog import (
    BRONZE,
    DELIVERY_ID,
    INSERTED_BY,
    LEDGER,
    LOADED_PAGES,
)
from scholarspark.sources.warehouse import Transaction, Warehouse

_COUNT_COLUMNS = ("fetched", "inserted", "updated")


def load_responses(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Archive, flatten and upsert the items of every usable saved page, and log one run for each fetch.

    Already loaded pages are skipped, so the job can be rerun incrementally over a growing table of responses
    and produces the same Bronze table as a single load. A fetch is logged as failed until it has a usable page.
    Returns ``count_deliveries_per_key`` for the loaded records.
    """
    with ScratchSpace(
        warehouse.spark, "responses"
    ) as scratch, warehouse.transaction() as transaction:
        pending = responses.join(
            transaction.read(LOADED_PAGES), list(LOADED_PAGES.key), "left_anti"
        )
        new_pages = scratch.store(
            pages.deduplicate_pages(pages.parse_responses(pending))
        )
        successful_batches = new_pages.select("batch_id").distinct()
        known_batches = union_by_name(
            successful_batches, transaction.read(LEDGER).select("batch_id")
        )
        failed_batches = (
            pending.select("batch_id")
            .distinct()
            .join(known_batches, "batch_id", "left_anti")
        )
        outcomes = union_by_name(
            successful_batches,
            failed_batches.withColumn(
                "error_message", lit("no request got a usable page")
            ),
        )
        return _load_pages(warehouse, transaction, scratch, new_pages, outcomes)


def load_complete_fetches(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Load each fetch atomically: every page in its cursor chain, or none if a page is missing.

    Incomplete fetches are logged as failed and retried on the next call; successful ones are skipped from then
    on. Returns each attempted fetch's ``batch_id`` and ``missing_cursor``, which is null on success.
    """
    with ScratchSpace(
        warehouse.spark, "fetches"
    ) as scratch, warehouse.transaction() as transaction:
        successful_runs = transaction.read(LEDGER).filter(col("status") == SUCCESS)
        parsed_pages = scratch.store(
            pages.parse_responses(
                responses.join(successful_runs, "batch_id", "left_anti")
            )
        )
        traced_pages = scratch.store(pages.trace_cursor_chains(parsed_pages))
        chain_summaries = materialize(
            pages.summarize_cursor_chains(traced_pages).select(
                "batch_id", "missing_cursor"
            ),
            "walks",
        )
        complete_chains = traced_pages.filter(isnotnull("step")).join(
            chain_summaries.filter(isnull("missing_cursor")), "batch_id"
        )
        error = concat(
            lit("no usable page was saved for cursor "), "missing_cursor"
        ).alias("error_message")
        new_pages = parsed_pages.join(
            complete_chains.select("page.response_id", "step"), "response_id"
        )
        _load_pages(
            warehouse,
            transaction,
            scratch,
            new_pages,
            chain_summaries.select("batch_id", error),
        )
    return chain_summaries


def replay_archive(warehouse: Warehouse) -> DataFrame:
    """Rebuild Bronze from the archive alone and return the delivery counts per key."""
    with ScratchSpace(
        warehouse.spark, "replay"
    ) as scratch, warehouse.transaction() as transaction:
        works = scratch.store(flatten_lines(warehouse.archive.read()))
        replayed = _replay_deliveries(works, warehouse.archive.has_portions())
        delivery_counts, _ = run_concurrently(
            warehouse.spark,
            lambda: materialize(count_deliveries_per_key(works), "tally"),
            lambda: transaction.replace(
                BRONZE, replayed.withColumn("ingested_at", current_timestamp())
            ),
        )
    return delivery_counts


def count_deliveries_per_key(works: DataFrame) -> DataFrame:
    """Return each key's earliest batch (``first_batch_id``) and delivery count (``deliveries``)."""
    return works.groupBy(KEY).agg(
        F.min("batch_id").alias("first_batch_id"), count("*").alias("deliveries")
    )


def _get_latest_lines(works: DataFrame) -> DataFrame:
    """Return the latest line per key, ordered by ``batch_id`` and then by delivery order within the batch."""
    return get_latest_per_key(works, [KEY], ["batch_id", "line_order"])


def _replay_deliveries(works: DataFrame, has_portions: bool) -> DataFrame:
    """Return each key's latest batch-loaded line or, if lines were streamed after it, the one with the highest ID."""
    batch_loaded = _get_latest_lines(works.filter(isnull(DELIVERY_ID)))
    streamed = works.filter(isnotnull(DELIVERY_ID))
    if not has_portions or streamed.isEmpty():
        return batch_loaded
    streamed = join_summary(
        streamed,
        batch_loaded.select(KEY, col("batch_id").alias("last_load")),
        [KEY],
        "left",
    )
    streamed_since_load = streamed.filter(
        "last_load IS NULL OR batch_id > last_load"
    ).drop("last_load")
    return get_latest_per_key(
        union_by_name(batch_loaded, streamed_since_load),
        [KEY],
        [DELIVERY_ID, "batch_id"],
    )


def _load_pages(
    warehouse: Warehouse,
    transaction: Transaction,
    scratch: ScratchSpace,
    new_pages: DataFrame,
    outcomes: DataFrame,
) -> DataFrame:
    """Load the pages, log each fetch in ``outcomes`` (``batch_id``, ``error_message``), and return delivery counts."""
    started_at = timestamp_literal(datetime.now(UTC))
    items = pages.explode_items(new_pages, *{"step"}.intersection(new_pages.columns))
    works = scratch.store(flatten_lines(warehouse.archive.add_bundle(items)))
    delivery_counts = materialize(count_deliveries_per_key(works), "tally")

    page_order = struct("batch_id", "response_id")
    existing_rows = get_matching_bronze_rows(
        transaction.read(BRONZE, with_bookkeeping=True), delivery_counts
    )
    keys = delivery_counts.join(
        existing_rows.select(KEY, INSERTED_BY, page_order.alias("stored")), KEY, "left"
    )
    inserted_by = when(isnull("stored"), col("first_batch_id")).otherwise(
        col(INSERTED_BY)
    )
    keys = scratch.store(keys.select(KEY, "stored", inserted_by.alias(INSERTED_BY)))

    # A late-arriving page must not overwrite records from a later page or fetch.
    upserts = (
        _get_latest_lines(works)
        .join(keys, KEY)
        .filter(isnull("stored.response_id") | (page_order > col("stored")))
    )
    line_counts = join_summary(
        works.groupBy(KEY, "batch_id").agg(count("*").alias("lines")), keys, [KEY]
    )
    batch_counts = line_counts.groupBy("batch_id").agg(
        *line_count_aggregates(col("batch_id").eqNullSafe(col(INSERTED_BY)), "lines")
    )
    runs = _build_ledger_rows(
        outcomes.join(batch_counts, "batch_id", "left"),
        transaction.read(LEDGER),
        started_at,
    )
    run_concurrently(
        warehouse.spark,
        lambda: transaction.upsert(
            BRONZE, upserts.withColumn("ingested_at", started_at)
        ),
        lambda: transaction.upsert(
            LOADED_PAGES, new_pages.withColumnRenamed("cursor", "request_cursor")
        ),
        lambda: transaction.upsert(LEDGER, runs),
    )
    return delivery_counts


def _build_ledger_rows(
    fetches: DataFrame, ledger: DataFrame, started_at: Column
) -> DataFrame:
    """Build one ledger row per fetch, including empty ones. Counts are added to those of previously loaded pages."""
    existing_runs = ledger.select(
        "batch_id", "started_at", *(f"{name}_count" for name in _COUNT_COLUMNS)
    )
    return fetches.join(existing_runs, "batch_id", "left").select(
        "batch_id",
        coalesce("started_at", started_at).alias("started_at"),
        current_timestamp().alias("completed_at"),
        when(isnull("error_message"), SUCCESS).otherwise(FAILED).alias("status"),
        *(
            (zeroifnull(name) + zeroifnull(f"{name}_count")).alias(f"{name}_count")
            for name in _COUNT_COLUMNS
        ),
        *(
            lit(None).cast("string").alias(name)
            for name in ("search_text", "incremental_from")
        ),
        "error_message",
    )
