"""Streaming Bronze loads: raw line ingestion with archive and ledger, and delivery upserts with live topic trends.

Bronze itself holds the state. Each row stores its delivery id and is only overwritten by a greater id,
so micro-batches can arrive out of order or be replayed, and late records are never dropped.
"""

import hashlib
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, max_by, struct
from pyspark.sql.streaming import DataStreamWriter

from scholarspark.functions.times import timestamp_literal
from scholarspark.operators.flatten import flatten_lines
from scholarspark.operators.gold import apply_aggregate_deltas
from scholarspark.operators.ledger import SUCCESS
from scholarspark.operators.silver import silver_works
from scholarspark.operators.tagging import Tagger
from scholarspark.operators.topics import topic_month_totals
from scholarspark.operators.upsert import (
    line_count_aggregates,
    get_matching_bronze_rows,
)
from scholarspark.plans.runs import LoadCounts, logged_run, new_batch_id
from scholarspark.runtime.files import Files, join
from scholarspark.runtime.scratch import ScratchSpace
from scholarspark.runtime.session import run_concurrently
from scholarspark.schemas import KEY
from scholarspark.sources.catalog import BRONZE, DELIVERY_ID, LEDGER, TOPIC_TRENDS
from scholarspark.sources.warehouse import Snapshot, Warehouse


def ingest_stream(lines: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Archive, flatten, upsert and log each micro-batch of a stream of raw lines."""

    def process_batch(batch_df: DataFrame, epoch_id: int) -> None:
        # The query id is stored in the checkpoint, so it is stable across restarts.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        load_micro_batch(
            Warehouse(batch_df.sparkSession, warehouse.root),
            batch_df,
            f"{query_id}/{epoch_id}",
        )

    return lines.writeStream.foreachBatch(process_batch)


def load_micro_batch(
    warehouse: Warehouse, lines: DataFrame, micro_batch_id: str
) -> None:
    """Load raw lines as one logged batch, exactly once per ``micro_batch_id``.

    The first attempt writes its batch id to a marker file named after the micro-batch. A retry uses the marker
    to find its ledger row, and either skips the load or completes it under the same batch id.
    """
    spark = warehouse.spark
    fs = Files(warehouse.spark)
    marker_path = join(
        warehouse.root, "portions", hashlib.sha256(micro_batch_id.encode()).hexdigest()
    )
    if fs.exists(marker_path):
        batch_id = fs.read_text(marker_path)
        if (
            warehouse.read(LEDGER)
            .filter((col("batch_id") == batch_id) & (col("status") == SUCCESS))
            .first()
        ):
            return
    else:
        batch_id = new_batch_id(datetime.now(UTC))
        fs.create_text(marker_path, batch_id)
    with ScratchSpace(spark, "portion") as scratch, logged_run(
        warehouse, batch_id=batch_id
    ) as run:
        warehouse.archive.add_portion(batch_id, lines)
        batch_lines = lines.select(
            col("line_id").alias(DELIVERY_ID),
            lit(batch_id).alias("batch_id"),
            "payload",
        )
        works = scratch.store(_get_latest_deliveries(flatten_lines(batch_lines)))
        with warehouse.transaction() as transaction:
            joined = _with_stored_ids(
                works,
                scratch.store(_look_up(transaction, works).select(KEY, DELIVERY_ID)),
            )
            counts = joined.agg(*line_count_aggregates(isnull("known"), "lines"))
            upserts = _filter_rows_to_upsert(joined).withColumn(
                "ingested_at", timestamp_literal(run.started_at)
            )
            run_concurrently(
                spark,
                lambda: transaction.upsert(BRONZE, upserts),
                lambda: run.log_success(transaction, LoadCounts(*counts.first())),
            )


def topic_trends_stream(
    deliveries: DataFrame, warehouse: Warehouse, tagger: Tagger, today: date
) -> DataStreamWriter:
    """Upsert a stream of flattened deliveries and keep the monthly topic table in sync with Bronze.

    An existing topic table must match Bronze and the tagger, as it does after a build; a missing one is built first.
    """
    if not warehouse.snapshot().has(TOPIC_TRENDS):
        with warehouse.transaction() as transaction:
            transaction.replace(
                TOPIC_TRENDS,
                _compute_topic_totals(transaction.read(BRONZE), tagger, today),
            )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        restate_topic_trends(
            Warehouse(batch_df.sparkSession, warehouse.root), batch_df, tagger, today
        )

    return deliveries.writeStream.foreachBatch(process_batch)


def restate_topic_trends(
    warehouse: Warehouse, deliveries: DataFrame, tagger: Tagger, today: date
) -> None:
    """Upsert deliveries into Bronze, adding new versions to the topic totals and retracting the replaced ones.

    Both tables are committed atomically, so a replayed micro-batch has no new versions and changes nothing.
    """
    works = deliveries.withColumnsRenamed(
        {"arrival_id": DELIVERY_ID, "received_at": "ingested_at"}
    )
    with ScratchSpace(
        warehouse.spark, "portion"
    ) as scratch, warehouse.transaction() as transaction:
        stored = scratch.store(_look_up(transaction, works).drop("raw_payload"))
        upserts = transaction.upsert(
            BRONZE,
            _filter_rows_to_upsert(
                _with_stored_ids(_get_latest_deliveries(works), stored)
            ),
        )
        added, retracted = (
            _compute_topic_totals(df, tagger, today)
            for df in (upserts, get_matching_bronze_rows(stored, upserts))
        )
        trends = apply_aggregate_deltas(
            transaction.read(TOPIC_TRENDS),
            added,
            retracted,
            ["publication_month", "topic"],
        )
        transaction.replace(TOPIC_TRENDS, trends)


def _compute_topic_totals(
    bronze_df: DataFrame, tagger: Tagger, today: date
) -> DataFrame:
    return topic_month_totals(tagger.tag(silver_works(bronze_df, today)))


def _get_latest_deliveries(works: DataFrame) -> DataFrame:
    """Return the row with the greatest delivery id for each key, with the key's row count in ``lines``."""
    latest = max_by(struct(*works.drop(KEY).columns), DELIVERY_ID)
    return (
        works.groupBy(KEY)
        .agg(latest.alias("last"), count("*").alias("lines"))
        .select(KEY, "last.*", "lines")
    )


def _look_up(snapshot: Snapshot, works: DataFrame) -> DataFrame:
    """Return the Bronze rows matching a micro-batch's keys. Callers materialize them to scan Bronze only once."""
    return get_matching_bronze_rows(snapshot.read(BRONZE, with_bookkeeping=True), works)


def _with_stored_ids(works: DataFrame, stored: DataFrame) -> DataFrame:
    """Left join to the stored rows, adding a ``known`` flag and the existing delivery id as ``stored_id``."""
    stored_ids = stored.select(
        KEY, lit(True).alias("known"), col(DELIVERY_ID).alias("stored_id")
    )
    return works.join(stored_ids, KEY, "left")


def _filter_rows_to_upsert(joined: DataFrame) -> DataFrame:
    return joined.filter(isnull("stored_id") | (col(DELIVERY_ID) > col("stored_id")))
