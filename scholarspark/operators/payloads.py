"""Raw JSON operators: project fields, profile schema drift, and backfill columns from stored payloads."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    count,
    create_map,
    datediff,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_keys,
    size,
    sort_array,
    transform,
    transform_values,
    when,
    zeroifnull,
)

from scholarspark.functions import json_values as js
from scholarspark.functions.json_source import select_json_fields
from scholarspark.functions.text import to_plain_texts
from scholarspark.functions.times import date_from_parts
from scholarspark.operators.flatten import (
    REQUESTED_FIELDS,
    date_parts,
    item_field,
    parse_items,
    parse_objects,
)
from scholarspark.operators.frames import pushdown_barrier, join_summary


def _with_members(lines: DataFrame) -> DataFrame:
    """Add ``members``, a map of all top-level fields, or null if the line is not a JSON object."""
    return parse_objects(lines, col("payload"), "map<string, variant>", "members")


def project_json_fields(
    lines: DataFrame, fields: Sequence[str] = REQUESTED_FIELDS
) -> DataFrame:
    """Select the given fields from each JSON object, dropping lines that are not objects.

    Adds ``kept_fields`` (in the order of ``fields``), ``dropped_count`` and the projected ``item_json``, whose
    values preserve their source text.
    """
    return (
        _with_selected_members(lines, fields)
        .filter(isnotnull("_chosen"))
        .select(*lines.columns, "_chosen.*")
    )


def trim_payloads(
    lines: DataFrame, fields: Sequence[str] = REQUESTED_FIELDS
) -> DataFrame:
    """Trim each ``payload`` to the given fields and add ``dropped_count``. Non-object payloads are unchanged."""
    payload = coalesce("_chosen.item_json", "payload")
    dropped_count = zeroifnull("_chosen.dropped_count")
    return (
        _with_selected_members(lines, fields)
        .withColumns({"payload": payload, "dropped_count": dropped_count})
        .drop("_chosen")
    )


def _with_selected_members(lines: DataFrame, fields: Sequence[str]) -> DataFrame:
    return lines.withColumn(
        "_chosen", pushdown_barrier(select_json_fields(col("payload"), tuple(fields)))
    )


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Count lines by batch, top-level field and JSON type to detect schema drift.

    Lines that are not JSON objects are counted under an empty field name with the type ``unreadable``.
    """
    field_names = map_keys("members")

    def is_last_occurrence(entry: Column, index: Column) -> Column:
        return ~array_contains(
            F.slice(field_names, index + 2, size(field_names)), entry["key"]
        )

    entries = map_entries(
        transform_values("members", lambda _, value: js.type_name(value))
    )
    field_types = (
        when(isnull("members"), map_entries(create_map(lit(""), lit("unreadable"))))
        .when(size(array_distinct(field_names)) == size(field_names), entries)
        .otherwise(F.filter(entries, is_last_occurrence))
    )
    counts = (
        _with_members(lines)
        .select(
            "batch_id", "line_id", inline(field_types).alias("field_name", "json_type")
        )
        .groupBy("batch_id", "field_name", "json_type")
        .agg(count("*").alias("line_count"), F.min("line_id").alias("first_line_id"))
    )
    batch_sizes = lines.groupBy("batch_id").agg(count("*").alias("batch_lines"))
    return join_summary(counts, batch_sizes, ["batch_id"]).select(
        "batch_id",
        "field_name",
        "json_type",
        "line_count",
        (col("line_count") / col("batch_lines")).alias("line_share"),
        "first_line_id",
    )


def backfill_from_payloads(bronze: DataFrame) -> DataFrame:
    """Add the online date, print date, print lag and affiliations using only ``raw_payload``.

    The lag is null unless both source dates include a day, since an imputed day would distort it.
    """

    def extract_affiliations(author: Column) -> Column:
        return transform(
            js.array_elements(author, "affiliation"),
            lambda entry: js.string(js.get_path(entry, "name")),
        )

    raw_affiliations = flatten(
        transform(js.array_elements(item_field("author")), extract_affiliations)
    )
    both_have_days = (size("_online") >= 3) & (size("_print") >= 3)
    return (
        parse_items(
            bronze, ["published-online", "published-print", "author"], "raw_payload"
        )
        .withColumns(
            {
                "_online": date_parts("published-online"),
                "_print": date_parts("published-print"),
            }
        )
        .withColumns(
            {
                "online_date": date_from_parts(col("_online")),
                "print_date": date_from_parts(col("_print")),
            }
        )
        .select(
            *bronze.columns,
            "online_date",
            "print_date",
            when(both_have_days, datediff("print_date", "online_date")).alias(
                "print_lag_days"
            ),
            sort_array(
                array_distinct(array_compact(to_plain_texts(raw_affiliations)))
            ).alias("affiliations"),
        )
    )
