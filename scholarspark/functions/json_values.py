"""Typed accessors for loosely typed JSON in variant columns. Type mismatches never raise."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    is_variant_null,
    schema_of_variant,
    to_json,
    try_variant_get,
    when,
)

# Variant types for JSON strings and integers. Integers that overflow 64 bits are stored as decimals.
_STRING_OR_INTEGER = r"^(STRING|BIGINT|DECIMAL\((19|[23]\d),0\))$"


def _path(segments: tuple[str | int, ...]) -> str:
    return "$" + "".join(
        f"[{segment}]" if isinstance(segment, int) else f'["{segment}"]'
        for segment in segments
    )


def get_path(value: Column, *segments: str | int, as_type: str = "variant") -> Column:
    """Extract and cast the value at a path of keys and array indices; null if it is missing or the cast fails."""
    return try_variant_get(value, _path(segments), as_type)


def is_object(value: Column) -> Column:
    return get_path(value, as_type="struct<>").isNotNull()


def array_elements(value: Column, *segments: str | int) -> Column:
    """Return the elements of a JSON array, or an empty array for any other value."""
    return coalesce(get_path(value, *segments, as_type="array<variant>"), array())


def string(value: Column) -> Column:
    """Return a JSON string unchanged, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def string_or_digits(value: Column) -> Column:
    """Return a JSON string or integer as a string, or null for any other type."""
    return when(
        schema_of_variant(value).rlike(_STRING_OR_INTEGER), value.cast("string")
    )


def to_integer(value: Column) -> Column:
    """Cast a JSON number (truncated toward zero) or an optionally signed digit string to bigint; otherwise null."""
    variant_type = schema_of_variant(value)
    # Spark would cast the double 2**63 to the maximum bigint even though it is out of range by one.
    is_number = variant_type.rlike("^(BIGINT|DECIMAL)") | (
        (variant_type == "DOUBLE") & (value.try_cast("double") < 2.0**63)
    )
    return when(
        is_number | value.cast("string").rlike(r"\A[+-]?[0-9]+\z"),
        value.try_cast("bigint"),
    )


def type_name(value: Column) -> Column:
    """Return the JSON type name of a value."""
    scalar_type = schema_of_variant(value)
    return (
        when(is_variant_null(value), "null")
        .when(is_object(value), "object")
        .when(get_path(value, as_type="array<variant>").isNotNull(), "array")
        .when(scalar_type == "STRING", "string")
        .when(scalar_type == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def to_json_with_nulls(value: Column | str) -> Column:
    """Serialize an array or struct to JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})
