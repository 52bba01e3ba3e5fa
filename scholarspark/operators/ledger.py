"""The run ledger, with one row per load attempt, and the start and finish events that update it."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, max_by, min_by, struct, when

from scholarspark import schemas
from scholarspark.functions.times import micros_between
from scholarspark.operators.frames import union_by_name

RUNNING = "running"
SUCCESS = "success"
FAILED = "failed"
COUNT_COLUMNS = ("fetched_count", "inserted_count", "updated_count")


def _is_start() -> Column:
    return col("status") == RUNNING


def apply_events(ledger: DataFrame, events: DataFrame) -> DataFrame:
    """Apply run events to the ledger idempotently.

    A batch's earliest start event inserts its row if none exists. Its latest finish event then sets the
    outcome. Finish events for batches that never started are ignored.
    """
    event_order = struct("event_at", "run_event_id")
    start_event = struct(
        col("event_at").alias("started_at"), "status", "search_text", "incremental_from"
    )
    outcome = {
        "completed_at": col("event_at"),
        "status": col("status"),
        **{name: coalesce(name, lit(0)) for name in COUNT_COLUMNS},
        "error_message": col("error_message"),
    }
    new_runs = (
        events.filter(_is_start())
        .groupBy("batch_id")
        .agg(min_by(start_event, event_order).alias("start"))
        .join(ledger, "batch_id", "left_anti")
        .select("batch_id", "start.*", *(lit(0).alias(name) for name in COUNT_COLUMNS))
    )
    finish_event = struct(*(value.alias(name) for name, value in outcome.items()))
    latest_finishes = (
        events.filter(~_is_start())
        .groupBy("batch_id")
        .agg(max_by(finish_event, event_order).alias("finish"))
    )
    has_finish = col("finish").isNotNull()
    return (
        union_by_name(ledger, new_runs)
        .join(latest_finishes, "batch_id", "left")
        .withColumns(
            {
                name: when(has_finish, col("finish")[name]).otherwise(col(name))
                for name in outcome
            }
        )
        .select(*schemas.INGESTION_RUNS.names)
    )


def get_latest_run(ledger: DataFrame) -> DataFrame:
    """Return the most recently started run regardless of status, or no rows if the ledger is empty."""
    latest_run = ledger.orderBy(desc("started_at"), desc("batch_id")).limit(1)
    return latest_run.select("batch_id", "status", *COUNT_COLUMNS, "completed_at")


def run_states(
    events: DataFrame, slow_threshold: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Pair each batch's start with its latest finish and add an ``alert`` column. Supports streaming input.

    Only min and max aggregates are used, so duplicate and out-of-order events do not affect the result.
    """
    finish_event = struct("event_at", "run_event_id", "status")
    alert = (
        when(col("started_at").isNull(), "no_start")
        .when(col("completed_at").isNull(), "unfinished")
        .when(col("final_status") != SUCCESS, "failed")
        .when(
            col("duration_micros") > slow_threshold // timedelta(microseconds=1), "slow"
        )
        .otherwise("none")
    )
    return (
        events.groupBy("batch_id")
        .agg(
            F.min(when(_is_start(), col("event_at"))).alias("started_at"),
            F.max(when(~_is_start(), finish_event)).alias("finish"),
        )
        .withColumns(
            {
                "completed_at": col("finish.event_at"),
                "final_status": col("finish.status"),
            }
        )
        .withColumn("duration_micros", micros_between("started_at", "completed_at"))
        .withColumn("alert", alert)
        .drop("finish")
    )
