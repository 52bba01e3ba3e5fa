"""Data quality checks. Helpers list the failing rows of each check type, and ``run_checks`` counts failures in bulk."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    datediff,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from scholarspark.operators.frames import union_by_name
from scholarspark.runtime.records import from_records
from scholarspark.schemas import TEXT, struct

EVERY_ROW = "every_row"


def find_missing_values(table: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return each row once per null required column, identified by ``column_name``."""
    null_columns = array_compact(
        array(*(when(isnull(name), name) for name in required_columns))
    )
    incomplete_rows = table.filter(
        " OR ".join(f"`{name}` IS NULL" for name in required_columns)
    )
    return incomplete_rows.withColumn("column_name", explode(null_columns))


def repeated_values(table: DataFrame, column: str) -> DataFrame:
    """Return each non-null ``repeated_value`` in a column that should be unique, with its ``duplicate_count``."""
    values = table.select(col(column).alias("repeated_value")).dropna()
    return (
        values.groupBy("repeated_value")
        .agg(count("*").alias("duplicate_count"))
        .filter("duplicate_count > 1")
    )


def find_orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return child rows whose non-null key has no match in the parent table."""
    return (
        child.filter(col(key).isNotNull())
        .join(parent.select(key), key, "left_anti")
        .select(*child.columns)
    )


def any_negative(columns: Sequence[str]) -> Column:
    return least(lit(0), *columns) < 0


def find_future_works(works: DataFrame, today: date) -> DataFrame:
    """Return works dated after ``today``, with the difference as ``days_ahead``."""
    future_works = works.filter(col("published_date") > today)
    return future_works.withColumn("days_ahead", datediff("published_date", lit(today)))


@dataclass(frozen=True, eq=False)
class RowCheck:
    """Row-level check that counts one failure per row where ``broken`` is true."""

    table: str
    name: str
    broken: Column


@dataclass(frozen=True)
class UniqueCheck:
    """Uniqueness check that counts one failure per duplicated non-null value."""

    table: str
    column: str

    @property
    def name(self) -> str:
        return f"unique:{self.column}"


@dataclass(frozen=True)
class RelationshipCheck:
    """Foreign key check that counts one failure per row whose non-null ``column`` value is not in the parent table."""

    table: str
    column: str
    parent: str

    @property
    def name(self) -> str:
        return f"relationships:{self.column}"


Check = RowCheck | UniqueCheck | RelationshipCheck


def not_null(table: str, column: str) -> RowCheck:
    return RowCheck(table, f"not_null:{column}", isnull(column))


def every_row(table: str) -> RowCheck:
    """Build a check that fails on every row, which yields the row count in the same scan as the other checks."""
    return RowCheck(table, EVERY_ROW, lit(True))


def get_failures_from_profile(
    profile_rows: Sequence[Row],
) -> dict[tuple[str, str], int]:
    """Return the failure counts already computed by ``profile.profile_columns``, keyed by table and check name."""
    failures = {}
    for row in profile_rows:
        table, column = row.table_name, row.column_name
        failures[table, EVERY_ROW] = row.row_count
        failures[table, not_null(table, column).name] = row.null_count
        failures[table, UniqueCheck(table, column).name] = row.repeated_values
    return failures


def run_checks(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with its ``failures`` and whether it ``passed``. All checks run even if some fail."""
    checks_by_no = {str(check_no): check for check_no, check in enumerate(checks)}
    single_table_checks = {
        check_no: check
        for check_no, check in checks_by_no.items()
        if not isinstance(check, RelationshipCheck)
    }
    failure_counts = (
        [_count_single_table_failures(tables, single_table_checks)]
        if single_table_checks
        else []
    )
    for check_no, check in checks_by_no.items():
        if isinstance(check, RelationshipCheck):
            orphans = find_orphans(
                tables[check.table], tables[check.parent], check.column
            )
            failure_counts.append(
                orphans.agg(
                    lit(check_no).alias("check_no"), count("*").alias("failures")
                )
            )
    check_metadata = from_records(
        failure_counts[0].sparkSession,
        [
            {"check_no": n, "table_name": check.table, "check_name": check.name}
            for n, check in checks_by_no.items()
        ],
        struct(check_no=TEXT, table_name=TEXT, check_name=TEXT),
    )
    results = (
        check_metadata.join(union_by_name(*failure_counts), "check_no", "left")
        .fillna(0)
        .drop("check_no")
    )
    return results.withColumn("passed", col("failures") == 0)


def _count_single_table_failures(
    tables: Mapping[str, DataFrame], checks: Mapping[str, RowCheck | UniqueCheck]
) -> DataFrame:
    """Count failures with one scan per table and a single large shuffle overall.

    Each row emits its value for each uniqueness check and a constant for each row check it fails. These are
    then counted by check and value. If a table has only row checks, its scan can skip rows that pass them all.
    """
    value_exprs = defaultdict(list)
    scan_filters = defaultdict(lambda: lit(False))
    for check_no, check in checks.items():
        value = (
            col(check.column).cast("string")
            if isinstance(check, UniqueCheck)
            else when(check.broken, "broken")
        )
        value_exprs[check.table].append(value.alias(check_no))
        scan_filters[check.table] |= (
            lit(True) if isinstance(check, UniqueCheck) else check.broken
        )
    scans = (
        tables[name]
        .filter(scan_filters[name])
        .select(*columns)
        .unpivot([], None, "check_no", "value")
        for name, columns in value_exprs.items()
    )
    is_unique_check = col("check_no").isin(
        [n for n, check in checks.items() if isinstance(check, UniqueCheck)]
    )
    failures = when(is_unique_check, (col("count") > 1).cast("long")).otherwise(
        col("count")
    )
    value_counts = (
        union_by_name(*scans)
        .filter(isnotnull("value"))
        .groupBy("check_no", "value")
        .count()
    )
    return value_counts.groupBy("check_no").agg(F.sum(failures).alias("failures"))
