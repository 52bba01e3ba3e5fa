"""Validation rules that split works into valid and quarantined sets.

Both sets are derived from the same rules, so every Bronze row belongs to exactly one of them.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull, when

# Maps each quarantine reason, in reporting order, to the null-safe predicate that a valid row satisfies.
# The predicates compare plain columns with constants so they can be pushed down to Parquet scans.
VALIDATION_RULES = {
    "missing_doi": "doi IS NOT NULL",
    "missing_title": "title IS NOT NULL AND trim(title) != ''",
    "missing_or_invalid_date": "published_date IS NOT NULL",
    "date_out_of_range": "published_date IS NULL OR published_date BETWEEN DATE '1900-01-01' AND DATE '{year}-12-31'",
    "negative_citation_count": "citation_count IS NULL OR citation_count >= 0",
    "negative_reference_count": "reference_count IS NULL OR reference_count >= 0",
}


def is_valid(today: date) -> Column:
    """Return whether a flattened work passes all rules. Dates are valid through the end of ``today.year``."""
    return expr(
        " AND ".join(
            f"({predicate})" for predicate in VALIDATION_RULES.values()
        ).format(year=today.year)
    )


def quarantine_reason(today: date) -> Column:
    """Return the ``;``-separated names of the rules that a flattened work fails, or null if it is valid."""
    reason_exprs = ", ".join(
        f"IF({predicate}, NULL, '{reason}')"
        for reason, predicate in VALIDATION_RULES.items()
    )
    return expr(f"nullif(concat_ws(';', {reason_exprs}), '')".format(year=today.year))


def quarantine_works(bronze: DataFrame, today: date) -> DataFrame:
    """Return the invalid rows unchanged, with ``quarantine_reason`` added."""
    return bronze.filter(~is_valid(today)).withColumn(
        "quarantine_reason", quarantine_reason(today)
    )


def with_route(deliveries: DataFrame, today: date) -> DataFrame:
    """Add ``quarantine_reason`` and ``route`` (``accepted`` or ``quarantine``). Also supports streaming DataFrames."""
    validated = deliveries.withColumn("quarantine_reason", quarantine_reason(today))
    return validated.withColumn(
        "route", when(isnull("quarantine_reason"), "accepted").otherwise("quarantine")
    )
