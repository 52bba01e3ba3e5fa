"""Warehouse table definitions: layers, schemas and keys."""

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from scholarspark import schemas
from scholarspark.schemas import KEY

# The id of the streamed record that produced a Bronze row; null for batch-loaded rows.
DELIVERY_ID = "delivery_id"
# For Bronze rows from saved responses: the fetch that inserted the key, if any. These rows also have a ``response_id``.
INSERTED_BY = "inserted_by"


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. ``key`` enables upserts; ``bookkeeping`` holds metadata columns returned only on request.

    A ``bucketed`` table is bucketed by its key on every full write, so joins on the key never shuffle it.
    """

    layer: str
    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    bookkeeping: StructType = field(default_factory=StructType)
    bucketed: bool = False


_LINEAGE_SCHEMA = schemas.struct(
    **{
        DELIVERY_ID: schemas.LONG,
        "response_id": schemas.LONG,
        INSERTED_BY: schemas.TEXT,
    }
)

BRONZE = Table(
    "bronze", "raw_works", schemas.RAW_WORKS, (KEY,), _LINEAGE_SCHEMA, bucketed=True
)
BACKFILLED_WORKS = Table("bronze", "backfilled_works", schemas.BACKFILLED_WORKS)
MERGED_WORKS = Table(
    "bronze",
    "merged_works",
    schemas.struct(schemas.RAW_WORKS, merged_into=schemas.TEXT),
)

WATERMARKS = Table("ops", "extract_state", schemas.EXTRACT_STATE, ("state_key",))
LEDGER = Table("ops", "ingestion_runs", schemas.INGESTION_RUNS, ("batch_id",))
RUN_STATES = Table("ops", "run_states", schemas.RUN_STATES, ("batch_id",))
INDEX_ACTIVITY = Table(
    "ops", "index_activity", schemas.INDEX_ACTIVITY, ("scope_id", "indexed_day")
)
APPLIED_DELIVERIES = Table(
    "ops", "applied_deliveries", schemas.APPLIED_DELIVERIES, ("arrival_id",)
)
LOADED_PAGES = Table(
    "ops", "loaded_pages", schemas.LOADED_PAGES, ("batch_id", "request_cursor")
)

DICTIONARY = Table("reference", "topic_dictionary", schemas.DICTIONARY)

SILVER_WORKS = Table("silver", "silver_works", schemas.SILVER_WORKS)
SILVER_AUTHORS = Table("silver", "silver_authors", schemas.SILVER_AUTHORS)
SILVER_VENUES = Table("silver", "silver_venues", schemas.SILVER_VENUES)
CITATION_HISTORY = Table(
    "silver", "citation_history", schemas.CITATION_HISTORY, (KEY, "version_no")
)

QUARANTINE = Table("quarantine", "quarantine_works", schemas.QUARANTINE_WORKS)

PAPERS_BY_MONTH = Table("gold", "papers_by_month", schemas.PAPERS_BY_MONTH)
TOPIC_TRENDS = Table("gold", "topic_trends", schemas.TOPIC_TRENDS)
PUBLISHER_STATS = Table("gold", "publisher_stats", schemas.PUBLISHER_STATS)
CITATION_METRICS = Table("gold", "citation_metrics", schemas.CITATION_METRICS)
PERSON_SKETCHES = Table("gold", "person_sketches", schemas.PERSON_SKETCHES)

# Tables that are fully replaced by each build.
BUILT_TABLES = (
    DICTIONARY,
    SILVER_WORKS,
    SILVER_AUTHORS,
    SILVER_VENUES,
    QUARANTINE,
    PAPERS_BY_MONTH,
    TOPIC_TRENDS,
    PUBLISHER_STATS,
    CITATION_METRICS,
)

ALL_TABLES = (
    BRONZE,
    BACKFILLED_WORKS,
    MERGED_WORKS,
    WATERMARKS,
    LEDGER,
    RUN_STATES,
    INDEX_ACTIVITY,
    APPLIED_DELIVERIES,
    LOADED_PAGES,
    CITATION_HISTORY,
    PERSON_SKETCHES,
    *BUILT_TABLES,
)
