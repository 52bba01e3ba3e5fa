"""End-to-end pipelines: load, rebuild and validate every table, and publish the report only if all checks pass."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from scholarspark.operators.extract import Scope
from scholarspark.plans.build import Verdict, build
from scholarspark.plans.bulk_load import load_responses
from scholarspark.plans.ingest import IngestResult, ingest
from scholarspark.plans.report import publish_report
from scholarspark.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """The ingest and validation results of a run. The report was written if and only if validation passed."""

    load: IngestResult
    verdict: Verdict


def build_and_report(
    warehouse: Warehouse, today: date, dictionary_csv: str | None = None
) -> Verdict:
    """Rebuild, validate and report, returning the validation result. If a check fails, the previous report is kept."""
    validation = build(warehouse, today, dictionary_csv)
    if validation.passed:
        publish_report(warehouse, validation.row_counts)
    return validation


def refresh(
    warehouse: Warehouse,
    source: DataFrame,
    today: date,
    scope: Scope = Scope(),
    *,
    max_records: int | None = None,
    full_refresh: bool = False,
    trim_members: bool = False,
    dictionary_csv: str | None = None,
) -> RefreshResult:
    """Ingest, build, validate and report. The load and its watermark stay committed even if a check fails."""
    ingest_result = ingest(
        warehouse,
        source,
        scope,
        max_records=max_records,
        full_refresh=full_refresh,
        trim_members=trim_members,
    )
    return RefreshResult(
        ingest_result, build_and_report(warehouse, today, dictionary_csv)
    )


def bootstrap(
    warehouse: Warehouse,
    responses: DataFrame,
    today: date,
    dictionary_csv: str | None = None,
) -> Verdict:
    """Initialize an empty warehouse from saved API responses, then build, validate and report."""
    load_responses(warehouse, responses)
    return build_and_report(warehouse, today, dictionary_csv)
