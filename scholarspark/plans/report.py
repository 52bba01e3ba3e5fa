"""Metrics job: publish a JSON document that summarizes the built warehouse."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame

from scholarspark.operators.metrics import LAYER_COUNTS, compute_report_metrics
from scholarspark.runtime.files import Files
from scholarspark.runtime.records import (
    from_records,
    to_json_document,
    collect_single_record,
)
from scholarspark.sources import catalog
from scholarspark.sources.warehouse import Warehouse


def publish_report(
    warehouse: Warehouse, known_counts: Mapping[str, int] | None = None
) -> DataFrame:
    """Overwrite ``reports/latest_metrics.json`` and return its metrics as one flat row. No tables are modified.

    ``known_counts`` holds row counts that the caller has just computed; the other tables are counted here.
    """
    snapshot = warehouse.snapshot()
    if not snapshot.has(catalog.SILVER_WORKS):
        raise ValueError(f"the warehouse in {warehouse.root} has not been built yet")
    metrics_df = compute_report_metrics(
        snapshot.read_all(catalog.BRONZE, catalog.LEDGER, *catalog.BUILT_TABLES),
        known_counts,
    )
    record = collect_single_record(metrics_df)
    Files(warehouse.spark).replace_text(
        warehouse.report_path, to_json_document(_group_into_sections(record))
    )
    return from_records(warehouse.spark, [record], metrics_df.schema)


def _group_into_sections(metrics: Mapping[str, Any]) -> dict[str, Any]:
    """Group the flat metrics into the report's sections."""

    def extract_section(prefix: str) -> dict[str, Any]:
        return {
            name.removeprefix(prefix): value
            for name, value in metrics.items()
            if name.startswith(prefix)
        }

    return {
        **{name: metrics[name] for name in LAYER_COUNTS},
        "publication_window": extract_section("window_"),
        "citation_metrics": {
            name: metrics[name] for name in catalog.CITATION_METRICS.schema.names
        },
        "top_publishers": metrics["top_publishers"],
        "topic_totals": metrics["topic_totals"],
        "latest_ingestion": extract_section("latest_"),
        "generated_at": metrics["generated_at"],
    }
