"""Queries that replay an input table through a streaming job in chunks, restarting the job after each chunk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5

from scholarspark.queries.common import (
    AS_OF_DATE,
    load_current_tagger,
    create_warehouse,
    read_source_lines,
)
from scholarspark.runtime.scratch import new_scratch_folder
from scholarspark.schemas import KEY
from scholarspark.sources.catalog import (
    BRONZE,
    DELIVERY_ID,
    INDEX_ACTIVITY,
    RUN_STATES,
    TOPIC_TRENDS,
)
from scholarspark.sources.tables import read_table
from scholarspark.streaming import bronze, filters, monitors
from scholarspark.streaming.landing import replay


def streaming_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all source lines into Bronze and return the table with each delivered work's source line ID."""
    warehouse = create_warehouse(spark, sf_dir, BRONZE)
    replay(
        read_source_lines(spark, sf_dir),
        lambda lines: bronze.ingest_stream(lines, warehouse),
    )
    columns = (
        "doi",
        "title",
        "publisher",
        "venue",
        "published_date",
        "citation_count",
        "reference_count",
        "indexed_at",
    )
    bronze_works = warehouse.snapshot().read(BRONZE, with_bookkeeping=True)
    return bronze_works.select(KEY, *columns, col(DELIVERY_ID).alias("last_line_id"))


def streaming_topic_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the monthly topic table as the staged deliveries stream in, and return it."""
    warehouse = create_warehouse(spark, sf_dir, BRONZE)
    tagger = load_current_tagger(spark, sf_dir)
    deliveries = read_table(spark, sf_dir, "staged_works")
    replay(
        deliveries,
        lambda stream: bronze.topic_trends_stream(
            stream, warehouse, tagger, AS_OF_DATE
        ),
    )
    return warehouse.read(TOPIC_TRENDS)


def streaming_quarantine_routing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append each delivery exactly once to the accepted or quarantine folder and return the routed rows."""
    output_dir = new_scratch_folder(spark, "routed")
    replay(
        read_table(spark, sf_dir, "staged_works"),
        lambda stream: filters.routing_stream(stream, output_dir, AS_OF_DATE),
    )
    return filters.read_routed(spark, output_dir).select(
        "arrival_id", KEY, "batch_id", "route", "quarantine_reason"
    )


def streaming_redelivery_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the delivery stream and return each record version once."""
    output_dir = new_scratch_folder(spark, "first-sightings")
    replay(
        read_table(spark, sf_dir, "staged_works"),
        lambda stream: filters.deduplication_stream(stream, output_dir),
    )
    deduplicated = filters.read_deduplicated(spark, output_dir)
    return deduplicated.select(
        KEY, "indexed_at", md5("raw_payload").alias("payload_md5")
    )


def streaming_index_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return source indexing activity and delivery lag per extraction scope and day."""
    warehouse = create_warehouse(spark, sf_dir)
    replay(
        read_table(spark, sf_dir, "staged_works"),
        lambda stream: monitors.index_activity_stream(stream, warehouse),
    )
    return warehouse.read(INDEX_ACTIVITY)


def streaming_run_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each run's state from its start and finish events, with alerts for failed, slow and stuck loads."""
    warehouse = create_warehouse(spark, sf_dir)
    replay(
        read_table(spark, sf_dir, "run_events"),
        lambda stream: monitors.run_monitor_stream(stream, warehouse),
    )
    return warehouse.read(RUN_STATES)
