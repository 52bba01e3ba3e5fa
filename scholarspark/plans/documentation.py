"""Catalog job: publish a JSON document that describes every column of a built warehouse."""

from datetime import date

from pyspark.sql import DataFrame

from scholarspark.operators.profile import PROFILE_METRICS, profile_columns
from scholarspark.operators.quality import get_failures_from_profile
from scholarspark.plans.build import quality_gate
from scholarspark.runtime.files import Files
from scholarspark.runtime.records import from_records, to_json_document
from scholarspark.schemas import LONG, TEXT, struct
from scholarspark.sources import catalog
from scholarspark.sources.warehouse import Warehouse

_DOCUMENTED_TABLES = (catalog.BRONZE, *catalog.BUILT_TABLES)
_CATALOG_ENTRY_SCHEMA = struct(
    **dict.fromkeys(["layer", "table_name", "column_name", "data_type"], TEXT),
    **dict.fromkeys([*PROFILE_METRICS, "check_count", "failed_checks"], LONG),
)


def publish_catalog(warehouse: Warehouse, today: date) -> DataFrame:
    """Overwrite ``reports/latest_catalog.json`` and return one entry per stored column. No tables are modified."""
    snapshot = warehouse.snapshot()
    if not snapshot.has(catalog.SILVER_WORKS):
        raise ValueError(f"the warehouse in {warehouse.root} has not been built yet")
    tables = snapshot.read_all(*_DOCUMENTED_TABLES)
    profiles = profile_columns(tables).collect()
    validation = quality_gate(tables, today, get_failures_from_profile(profiles))
    metrics = {
        (row.table_name, row.column_name): {
            metric: row[metric] for metric in PROFILE_METRICS
        }
        for row in profiles
    }

    entries = []
    for table in _DOCUMENTED_TABLES:
        checks = [
            check for check in validation.checks if check.table_name == table.name
        ]
        for name, data_type in tables[table.name].dtypes:
            outcomes = [
                check.passed
                for check in checks
                if check.check_name.partition(":")[2] == name
            ]
            entries.append(
                {
                    "layer": table.layer,
                    "table_name": table.name,
                    "column_name": name,
                    "data_type": data_type,
                }
                | metrics.get((table.name, name), dict.fromkeys(PROFILE_METRICS, 0))
                | {"check_count": len(outcomes), "failed_checks": outcomes.count(False)}
            )
    document = to_json_document(
        {"warehouse_version": snapshot.version, "columns": entries}
    )
    Files(warehouse.spark).replace_text(warehouse.catalog_path, document)
    return from_records(warehouse.spark, entries, _CATALOG_ENTRY_SCHEMA)
