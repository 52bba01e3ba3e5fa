"""Streaming aggregations that keep operational tables up to date.

Neither has a watermark: a late row updates its original day or run and is never dropped. Each micro-batch emits
the complete new values of the groups that it changed, so the upsert is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from scholarspark.operators.audits import index_activity
from scholarspark.operators.ledger import run_states
from scholarspark.sources.catalog import INDEX_ACTIVITY, RUN_STATES, Table
from scholarspark.sources.warehouse import Warehouse


def index_activity_stream(
    deliveries: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Maintain the daily indexing metrics for each extraction."""
    return _upsert_stream(index_activity(deliveries), warehouse, INDEX_ACTIVITY)


def run_monitor_stream(events: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Update each run's state and alert as start and finish events arrive."""
    return _upsert_stream(run_states(events), warehouse, RUN_STATES)


def _upsert_stream(
    aggregates: DataFrame, warehouse: Warehouse, table: Table
) -> DataStreamWriter:
    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        with warehouse.transaction() as transaction:
            transaction.upsert(table, batch_df)

    return aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)
