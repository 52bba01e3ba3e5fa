"""Transform job: rebuild the Silver, quarantine and Gold tables from Bronze and run data quality checks."""

import logging
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scholarspark.operators import gold, silver
from scholarspark.operators.quality import (
    EVERY_ROW,
    Check,
    RelationshipCheck,
    RowCheck,
    UniqueCheck,
    any_negative,
    every_row,
    not_null,
    run_checks,
)
from scholarspark.operators.tagging import Tagger
from scholarspark.operators.topics import topic_trends
from scholarspark.operators.validation import quarantine_works
from scholarspark.runtime.files import Files
from scholarspark.runtime.records import to_json_document
from scholarspark.runtime.scratch import ScratchSpace
from scholarspark.runtime.session import run_concurrently
from scholarspark.schemas import KEY
from scholarspark.sources import catalog
from scholarspark.sources.catalog import Table
from scholarspark.sources.dictionary import load_dictionary, create_default_dictionary
from scholarspark.sources.warehouse import Transaction, Warehouse

_log = logging.getLogger(__name__)

REQUIRED_COLUMNS = {
    "raw_works": (KEY, "raw_payload"),
    "silver_works": (KEY, "doi", "title", "published_date"),
    "silver_authors": ("author_record_id", KEY),
    "silver_venues": ("venue_id",),
    "quarantine_works": (KEY, "quarantine_reason"),
    "papers_by_month": ("publication_month", "paper_count"),
    "publisher_stats": ("publisher",),
    "citation_metrics": ("paper_count",),
    "topic_trends": ("publication_month", "topic"),
}

UNIQUE_COLUMNS = {
    "raw_works": (KEY, "doi"),
    "silver_works": (KEY, "doi"),
    "silver_authors": ("author_record_id",),
    "silver_venues": ("venue_id",),
    "quarantine_works": (KEY,),
    "papers_by_month": ("publication_month",),
    "publisher_stats": ("publisher",),
}

MONTHLY_METRICS = ("paper_count", "total_citations", "average_citations")

_SILVER_CHECKED_COLUMNS = (
    KEY,
    "doi",
    "title",
    "publisher",
    "venue",
    "published_date",
    "citation_count",
    "authors",
)


@dataclass(frozen=True)
class CheckResult:
    table_name: str
    check_name: str
    failures: int
    passed: bool


@dataclass(frozen=True)
class Verdict:
    """Results of a build's data quality checks, with the row count of each checked table."""

    checks: tuple[CheckResult, ...]
    row_counts: Mapping[str, int] = field(default_factory=dict, compare=False)

    @property
    def failed_checks(self) -> list[str]:
        return sorted(
            f"{check.table_name}.{check.check_name}"
            for check in self.checks
            if not check.passed
        )

    @property
    def passed(self) -> bool:
        return not self.failed_checks

    @property
    def status(self) -> str:
        return "passed" if self.passed else "failed"


def standard_checks(today: date) -> list[Check]:
    """Return a build's quality checks. Silver accepts any date in the current year; ``not_future`` is stricter."""
    return [
        *(
            not_null(table, column)
            for table, columns in REQUIRED_COLUMNS.items()
            for column in columns
        ),
        *(
            UniqueCheck(table, column)
            for table, columns in UNIQUE_COLUMNS.items()
            for column in columns
        ),
        RelationshipCheck("silver_authors", KEY, parent="silver_works"),
        RowCheck(
            "papers_by_month", "nonnegative:metrics", any_negative(MONTHLY_METRICS)
        ),
        RowCheck(
            "silver_works", "not_future:published_date", col("published_date") > today
        ),
    ]


def quality_gate(
    tables: Mapping[str, DataFrame],
    today: date,
    known_failures: Mapping[tuple[str, str], int] | None = None,
) -> Verdict:
    """Run every standard check on Bronze and the derived tables, keyed by table name.

    ``known_failures`` holds failure counts already computed on these same tables, keyed by table and check name.
    """
    checks, failures = standard_checks(today), dict(known_failures or {})
    required_checks = [*checks, *map(every_row, REQUIRED_COLUMNS)]
    if pending := [
        check for check in required_checks if (check.table, check.name) not in failures
    ]:
        failures |= {
            (row.table_name, row.check_name): row.failures
            for row in run_checks(tables, pending).collect()
        }
    check_keys = [(check.table, check.name) for check in checks]
    validation = Verdict(
        tuple(
            CheckResult(*key, failures[key], passed=failures[key] == 0)
            for key in check_keys
        ),
        {table: failures[table, EVERY_ROW] for table in REQUIRED_COLUMNS},
    )
    _log.info(
        "data tests %s; failed checks: %s", validation.status, validation.failed_checks
    )
    return validation


def build_tables_from_bronze(bronze: DataFrame, today: date) -> dict[Table, DataFrame]:
    """Split Bronze into valid Silver works and quarantined works."""
    return {
        catalog.SILVER_WORKS: silver.silver_works(bronze, today),
        catalog.QUARANTINE: quarantine_works(bronze, today),
    }


def build_tables_from_silver(
    works: DataFrame, dictionary: DataFrame
) -> dict[Table, DataFrame]:
    """Build the six tables derived from the valid works."""
    return {
        catalog.SILVER_AUTHORS: silver.silver_authors(works),
        catalog.SILVER_VENUES: silver.silver_venues(works),
        catalog.PAPERS_BY_MONTH: gold.papers_by_month(works),
        catalog.TOPIC_TRENDS: topic_trends(Tagger(dictionary).tag(works)),
        catalog.PUBLISHER_STATS: gold.publisher_stats(works),
        catalog.CITATION_METRICS: gold.citation_metrics(works),
    }


def trial_build(bronze: DataFrame, dictionary: DataFrame, today: date) -> Verdict:
    """Validate a dry-run build without a warehouse. Only the Silver columns the checks need are materialized."""
    with ScratchSpace(bronze.sparkSession, "trial-build") as scratch:
        tables = {catalog.BRONZE: bronze} | build_tables_from_bronze(bronze, today)
        works = tables[catalog.SILVER_WORKS] = scratch.store(
            tables[catalog.SILVER_WORKS].select(*_SILVER_CHECKED_COLUMNS)
        )
        tables |= build_tables_from_silver(works, dictionary)
        return quality_gate({table.name: df for table, df in tables.items()}, today)


def rebuild_tables(
    warehouse: Warehouse, today: date, dictionary_csv: str | None = None
) -> None:
    """Overwrite the dictionary and the eight derived tables in a single warehouse version.

    Without a CSV file, the stored dictionary is kept, or the default dictionary is used if there is none.
    Pending upserts are merged into Bronze once, so the build, its checks and the report can read it without a join.
    Silver is written first and read back, so the six downstream tables scan only the columns they need.
    """
    with warehouse.transaction() as transaction:
        transaction.merge_upserts(catalog.BRONZE)
        upstream_tables = build_tables_from_bronze(
            transaction.read(catalog.BRONZE), today
        )
        if dictionary_csv is not None:
            upstream_tables[catalog.DICTIONARY] = load_dictionary(
                warehouse.spark, dictionary_csv
            )
        elif not transaction.has(catalog.DICTIONARY):
            upstream_tables[catalog.DICTIONARY] = create_default_dictionary(
                warehouse.spark
            )
        _replace_tables_concurrently(transaction, upstream_tables)
        works = transaction.read(catalog.SILVER_WORKS)
        dictionary = transaction.read(catalog.DICTIONARY)
        _replace_tables_concurrently(
            transaction, build_tables_from_silver(works, dictionary)
        )


def build(
    warehouse: Warehouse, today: date, dictionary_csv: str | None = None
) -> Verdict:
    """Rebuild every table, validate the stored data, and write the results to ``reports/latest_build.json``.

    If validation fails, the tables are kept for debugging.
    """
    rebuild_tables(warehouse, today, dictionary_csv)
    snapshot = warehouse.snapshot()
    validation = quality_gate(
        snapshot.read_all(catalog.BRONZE, *catalog.BUILT_TABLES), today
    )
    record = {
        "status": validation.status,
        "warehouse_version": snapshot.version,
        "checks": list(map(asdict, validation.checks)),
    }
    Files(warehouse.spark).replace_text(
        warehouse.verdict_path, to_json_document(record)
    )
    return validation


def _replace_tables_concurrently(
    transaction: Transaction, tables: Mapping[Table, DataFrame]
) -> None:
    run_concurrently(
        transaction.spark,
        *(partial(transaction.replace, table, df) for table, df in tables.items()),
    )
