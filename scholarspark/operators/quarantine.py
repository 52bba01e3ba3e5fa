"""Quarantine triage reports: invalid records by publisher, status changes caused by a load, and suggested fixes."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    size,
    split,
    when,
    zeroifnull,
)

from scholarspark.functions.numbers import sum_where
from scholarspark.functions.text import fingerprint, name_or_unknown
from scholarspark.operators.frames import join_summary
from scholarspark.operators.gold import publication_year
from scholarspark.operators.silver import silver_works
from scholarspark.operators.upsert import get_latest_per_key, get_matching_bronze_rows
from scholarspark.operators.validation import quarantine_reason
from scholarspark.schemas import KEY


def summarize_reasons_by_publisher(bronze: DataFrame, today: date) -> DataFrame:
    """Return the record count, sole-reason count and record share for each publisher and individual reason."""
    reasons = split("reasons", ";")
    return (
        bronze.groupBy(
            name_or_unknown("publisher").alias("publisher"),
            quarantine_reason(today).alias("reasons"),
        )
        .agg(count("*").alias("records"))
        .withColumn(
            "publisher_records", F.sum("records").over(Window.partitionBy("publisher"))
        )
        .withColumn("reason", explode(reasons))
        .groupBy("publisher", "reason")
        .agg(
            F.sum("records").alias("record_count"),
            sum_where(size(reasons) == 1, "records").alias("sole_reason_count"),
            F.max("publisher_records").alias("publisher_records"),
        )
        .withColumn("record_share", col("record_count") / col("publisher_records"))
    )


def find_quarantine_transitions(
    bronze: DataFrame, deliveries: DataFrame, today: date
) -> DataFrame:
    """Return works whose quarantine reasons change when their latest delivery replaces the existing row.

    The transition is one of ``released``, ``quarantined``, ``new_invalid`` or ``reason_changed``.
    """
    reason = quarantine_reason(today)
    reason_before = col("reason_before")
    reason_after = col("reason_after")
    incoming = deliveries.select(
        KEY, "arrival_id", "batch_id", reason.alias("reason_after")
    )
    existing = get_matching_bronze_rows(bronze, deliveries).select(
        KEY, reason.alias("reason_before"), lit(True).alias("stored")
    )
    transition = (
        when(reason_after.isNull(), "released")
        .when(isnull("stored"), "new_invalid")
        .when(reason_before.isNull(), "quarantined")
        .otherwise("reason_changed")
    )
    return (
        get_latest_per_key(incoming, [KEY], ["arrival_id"])
        .join(existing, KEY, "left")
        .filter(~reason_before.eqNullSafe(reason_after))
        .select(
            KEY, transition.alias("transition"), reason_before, reason_after, "batch_id"
        )
    )


def suggest_dois(bronze: DataFrame, today: date) -> DataFrame:
    """Suggest DOIs for rows missing one, using valid works with the same title fingerprint and year.

    Candidates are aggregated before the join, so a common title cannot cause join fan-out.
    """
    join_keys = ["fingerprint", "publication_year"]
    key_exprs = [fingerprint("title").alias("fingerprint"), publication_year()]
    candidates = (
        silver_works(bronze, today)
        .filter(col("title").rlike(r"[\p{L}\p{Nd}]"))
        .groupBy(*key_exprs)
        .agg(
            count_distinct("doi").alias("candidate_count"),
            F.min("doi").alias("least_doi"),
        )
    )
    return join_summary(
        bronze.filter(isnull("doi")).select(KEY, *key_exprs),
        candidates,
        join_keys,
        "left",
    ).select(
        KEY,
        zeroifnull("candidate_count").alias("candidate_count"),
        when(col("candidate_count") == 1, col("least_doi")).alias("suggested_doi"),
    )
