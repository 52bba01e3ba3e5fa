"""Change tracking for works: change feed, SCD Type 2 citation history and point-in-time snapshots.

Each key's versions are ordered with the Bronze row first, then deliveries by ``arrival_id``, regardless
of their timestamps. The Bronze row has a null ``arrival_id``, which sorts first.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from scholarspark import schemas
from scholarspark.functions.text import name_or_unknown
from scholarspark.functions.times import utc_midnight
from scholarspark.operators.frames import union_by_name
from scholarspark.operators.gold import paper_totals
from scholarspark.operators.ordered import ROWS_PER_SLICE, SlicedWindow
from scholarspark.operators.upsert import get_matching_bronze_rows
from scholarspark.operators.validation import is_valid
from scholarspark.runtime.scratch import materialize
from scholarspark.schemas import KEY

# Columns compared for change detection: all flat columns except the key, indexed timestamp and payload.
CONTENT_COLUMNS = [
    name
    for name in schemas.FLAT_WORK.names
    if name not in (KEY, "indexed_at", "raw_payload")
]


def build_change_feed(
    bronze: DataFrame, deliveries: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Classify each delivery as insert, update or unchanged relative to the previous version.

    Only ``CONTENT_COLUMNS`` are compared. ``is_stale`` flags a delivery indexed before the previous version.
    """
    version = struct(*CONTENT_COLUMNS, "indexed_at").alias("version")
    versions = union_by_name(
        deliveries.select(KEY, "arrival_id", version),
        get_matching_bronze_rows(bronze, deliveries).select(KEY, version),
    )
    arrival_window = SlicedWindow.measured(
        deliveries, KEY, "arrival_id", rows_per_slice
    )
    current = col("version")
    previous = col("before")
    has_previous = previous.isNotNull()
    changed_columns = (
        when(has_previous & ~current[name].eqNullSafe(previous[name]), name)
        for name in CONTENT_COLUMNS
    )
    change_type = (
        when(~has_previous, "insert")
        .when(col("changed_columns") != "", "update")
        .otherwise("unchanged")
    )
    citation_delta = zeroifnull(current["citation_count"]) - zeroifnull(
        previous["citation_count"]
    )
    return (
        arrival_window.with_previous(versions, "before", current)
        .filter(col("arrival_id").isNotNull())
        .withColumn("changed_columns", concat_ws(",", *changed_columns))
        .select(
            "arrival_id",
            KEY,
            change_type.alias("change_type"),
            "changed_columns",
            when(has_previous, citation_delta).alias("citation_delta"),
            coalesce(current["indexed_at"] < previous["indexed_at"], lit(False)).alias(
                "is_stale"
            ),
        )
    )


def initialize_history(bronze: DataFrame) -> DataFrame:
    """Build the initial citation history from Bronze alone, with one current version per work."""
    return bronze.select(
        KEY,
        lit(1).alias("version_no"),
        zeroifnull("citation_count").alias("citation_count"),
        col("ingested_at").alias("valid_from"),
        lit(None).cast("timestamp").alias("valid_to"),
        lit(True).alias("is_current"),
        "batch_id",
    )


def build_history_updates(
    history: DataFrame, deliveries: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Return the history rows to upsert: each delivered key's current version and any new versions.

    A delivery creates a new version if its citation count differs from the previous observation.
    """
    citations = col("citation_count")
    observations = deliveries.select(
        KEY,
        "arrival_id",
        zeroifnull(citations).alias("citation_count"),
        col("received_at").alias("valid_from"),
        "batch_id",
    )
    current_versions = get_matching_bronze_rows(
        history.filter("is_current"), deliveries
    )
    arrival_window = SlicedWindow.measured(
        deliveries, KEY, "arrival_id", rows_per_slice
    )
    versions = (
        arrival_window.with_previous(
            union_by_name(observations, current_versions), "previous_count", citations
        )
        .filter(~citations.eqNullSafe(col("previous_count")))
        .select(*observations.columns, coalesce("version_no", lit(1)).alias("step"))
    )
    if arrival_window.slice_id is not None:
        # Materialize because each sliced window operation below reads its input twice.
        versions = materialize(versions, "history-openings")
    versions_with_offsets = arrival_window.with_total_before(
        versions, "earlier", col("step")
    )
    return (
        arrival_window.with_next(versions_with_offsets, "valid_to", col("valid_from"))
        .withColumn("version_no", (col("earlier") + col("step")).cast("int"))
        .withColumn("is_current", isnull("valid_to"))
        .select(*schemas.CITATION_HISTORY.names)
    )


def publishers_as_of(
    bronze: DataFrame, deliveries: DataFrame, cutoffs: Sequence[date], today: date
) -> DataFrame:
    """Compute point-in-time publisher metrics as of 00:00 UTC on each cutoff date.

    A single aggregation finds each key's latest version at every cutoff, so works are shuffled once rather
    than once per cutoff. Invalid versions are excluded, with no fallback to an older version.
    """
    version = struct(
        "arrival_id",
        is_valid(today).alias("is_valid"),
        name_or_unknown("publisher").alias("publisher"),
        zeroifnull("citation_count").alias("citation_count"),
    )
    versions = union_by_name(deliveries, bronze).select(
        KEY,
        coalesce("received_at", "ingested_at").alias("known_at"),
        version.alias("version"),
    )
    snapshot_exprs = (
        struct(
            lit(cutoff).alias("cutoff_date"),
            F.max(when(col("known_at") < utc_midnight(cutoff), col("version"))).alias(
                "version"
            ),
        )
        for cutoff in cutoffs
    )
    return (
        versions.groupBy(KEY)
        .agg(array(*snapshot_exprs).alias("states"))
        .select(inline("states"))
        .select("cutoff_date", "version.*")
        .filter("is_valid")
        .groupBy("cutoff_date", "publisher")
        .agg(*paper_totals(), count_if(col("citation_count") > 0).alias("cited_papers"))
    )
