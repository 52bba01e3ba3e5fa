"""Flatten raw JSON work items into the Bronze columns.

Each step only adds columns, so no rows are dropped and nothing is shuffled. The payload is parsed
once, into the struct ``item`` with one variant per field. An invalid value becomes null or 0 in its
own column and never fails a batch; downstream validation decides how to handle the record.

The larger expressions are cached, because a stream would otherwise rebuild them for every micro-batch.
"""

import secrets
from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    isnull,
    lit,
    lower,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from scholarspark import schemas
from scholarspark.functions import json_values as js
from scholarspark.functions import text
from scholarspark.functions.json_source import deduplicate_json_keys
from scholarspark.functions.times import date_from_parts, parse_instant
from scholarspark.operators.frames import pushdown_barrier
from scholarspark.runtime.session import ALLOW_DUPLICATE_KEYS
from scholarspark.schemas import KEY

# Work item fields requested from the source.
REQUESTED_FIELDS = (
    "DOI",
    "title",
    "container-title",
    "publisher",
    "type",
    "published",
    "published-print",
    "published-online",
    "indexed",
    "is-referenced-by-count",
    "references-count",
    "subject",
    "author",
    "URL",
)

# Fields that can hold a publication date, in order of preference.
DATE_FIELDS = ("published-print", "published-online", "published")
# Fields read by ``with_typed_fields`` and ``with_clean_text``.
TYPED_FIELDS = (
    "type",
    "is-referenced-by-count",
    "references-count",
    "subject",
    "indexed",
    "URL",
)
TEXT_FIELDS = ("title", "container-title", "publisher")
# Fields used to derive the record key.
KEY_FIELDS = ("DOI", *TEXT_FIELDS, *DATE_FIELDS)

# A record without a DOI is keyed by this prefix followed by this many hex digits of a hash.
FALLBACK_KEY_PREFIX = "missing-doi-"
FALLBACK_KEY_DIGITS = 24

# Key name used by the JSON envelope. It is random so that a payload cannot forge the end of the envelope.
_ENVELOPE_SENTINEL = f"seal_{secrets.token_hex(8)}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_objects(
    rows: DataFrame, source: Column, shape: str, target: str = "item"
) -> DataFrame:
    """Parse ``source`` into ``target``, a struct or map of variants; null unless it is exactly one JSON object.

    For duplicate keys, the last value is kept. If the session rejects duplicate keys, a slower fallback
    gives the same result by deduplicating the keys of rejected payloads and parsing them again.
    """
    if rows.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS).lower() == "true":
        return _parse_with_envelope(rows, source, shape, target)
    rejected = when(isnull("_first_try"), source)
    return (
        _parse_with_envelope(rows, source, shape, "_first_try")
        .transform(
            _parse_with_envelope, deduplicate_json_keys(rejected), shape, "_second_try"
        )
        .select(*rows.columns, coalesce("_first_try", "_second_try").alias(target))
    )


def _parse_with_envelope(
    rows: DataFrame, source: Column, shape: str, target: str
) -> DataFrame:
    """Parse JSON inside an envelope to detect trailing content.

    Spark's parser ignores anything after the first value, so two concatenated records would parse as one.
    """
    enveloped = concat(
        lit(f'{{"{_ENVELOPE_SENTINEL}":{{"value":'),
        source,
        lit(f',"{_ENVELOPE_SENTINEL}":null}}}}'),
    )
    parsed = from_json(
        enveloped,
        f"{_ENVELOPE_SENTINEL} map<string, {shape}>, damaged string",
        _STRICT_JSON_OPTIONS,
    )
    is_well_formed = f"_json.damaged IS NULL AND map_keys(_json.{_ENVELOPE_SENTINEL}) = array('value', '{_ENVELOPE_SENTINEL}')"
    unwrapped = expr(f"IF({is_well_formed}, _json.{_ENVELOPE_SENTINEL}['value'], NULL)")
    return rows.withColumn("_json", parsed).select(
        *rows.columns, pushdown_barrier(unwrapped).alias(target)
    )


def parse_items(
    rows: DataFrame, fields: Sequence[str] = REQUESTED_FIELDS, source: str = "payload"
) -> DataFrame:
    """Add ``item`` with the given fields of the work item in ``source``. Other fields are skipped for speed."""
    fields_ddl = ", ".join(f"`{name}`: variant" for name in fields)
    return parse_objects(rows, col(source), f"struct<{fields_ddl}>")


def item_field(name: str) -> Column:
    return col(f"item.`{name}`")


def date_parts(name: str) -> Column:
    """Return the raw year, month and day of an item's date field as an array of strings."""
    return js.get_path(item_field(name), "date-parts", 0, as_type="array<string>")


def with_publication_date(items: DataFrame) -> DataFrame:
    """Add ``date_source``, the first date field with non-empty date parts, and its ``published_date``.

    An invalid date becomes null. There is no fallback to the next field, which would mask the error.
    """
    return (
        items.withColumn("_chosen", _first_available_date_field())
        .withColumns(_date_columns())
        .drop("_chosen")
    )


@cache
def _first_available_date_field() -> Column:
    def build_candidate(name: str) -> Column:
        parts = date_parts(name)
        return when(
            size(parts) > 0, struct(lit(name).alias("name"), parts.alias("parts"))
        )

    return coalesce(*map(build_candidate, DATE_FIELDS))


@cache
def _date_columns() -> dict[str, Column]:
    return {
        "date_source": col("_chosen.name"),
        "published_date": date_from_parts(col("_chosen.parts")),
    }


def with_typed_fields(items: DataFrame) -> DataFrame:
    """Add the fields that only need a cast: work type, both counts, subjects, indexed timestamp and URL."""
    return items.withColumns(_typed_columns())


@cache
def _typed_columns() -> dict[str, Column]:
    return {
        "work_type": js.string(item_field("type")),
        "citation_count": zeroifnull(
            js.to_integer(item_field("is-referenced-by-count"))
        ),
        "reference_count": zeroifnull(js.to_integer(item_field("references-count"))),
        "subjects": transform(js.array_elements(item_field("subject")), js.string),
        "indexed_at": parse_instant(
            js.get_path(item_field("indexed"), "date-time", as_type="string")
        ),
        "source_url": js.string(item_field("URL")),
    }


def with_first_values(items: DataFrame) -> DataFrame:
    """Add ``first_title`` and ``first_venue`` with whitespace trimmed and markup preserved."""
    raw_columns = _raw_text_columns()
    return items.withColumns(
        {
            f"first_{name}": text.strip_whitespace(raw_columns[name])
            for name in ("title", "venue")
        }
    )


def with_clean_text(items: DataFrame) -> DataFrame:
    """Add ``title``, ``venue`` and ``publisher`` as plain text, using the first element of array fields."""
    return items.withColumns(
        {name: text.plain_text(raw) for name, raw in _raw_text_columns().items()}
    )


@cache
def _raw_text_columns() -> dict[str, Column]:
    return {
        "title": js.string_or_digits(js.get_path(item_field("title"), 0)),
        "venue": js.string_or_digits(js.get_path(item_field("container-title"), 0)),
        "publisher": js.string_or_digits(item_field("publisher")),
    }


def with_authors(items: DataFrame) -> DataFrame:
    """Add ``authors``: every entry in byline order, with plain-text names and the raw ORCID."""
    entries = js.get_path(
        item_field("author"),
        as_type="array<struct<given: variant, family: variant, ORCID: variant>>",
    )
    given, family, orcid = _raw_author_fields()
    authors = arrays_zip(
        text.to_plain_texts(given).alias("given"),
        text.to_plain_texts(family).alias("family"),
        orcid,
    )
    return items.withColumn("_entries", coalesce(entries, array())).select(
        *items.columns, authors.alias("authors")
    )


@cache
def _raw_author_fields() -> tuple[Column, Column, Column]:
    return (
        transform("_entries.given", js.string_or_digits),
        transform("_entries.family", js.string_or_digits),
        transform("_entries.ORCID", js.string).alias("orcid"),
    )


def with_record_key(items: DataFrame) -> DataFrame:
    """Add ``doi``, the stable ``source_record_key`` and its ``key_kind``; requires the clean text and date columns.

    Without a DOI, the key is a hash of title, publisher and date, so redelivered records get the same key.
    Unparseable lines are keyed by a hash of the raw payload, so each is quarantined separately.
    """
    return items.withColumn("doi", _normalized_doi()).withColumns(_key_columns())


@cache
def _normalized_doi() -> Column:
    return text.empty_to_null(
        lower(text.strip_whitespace(js.string_or_digits(item_field("DOI"))))
    )


@cache
def _key_columns() -> dict[str, Column]:
    is_parsed = col("item").isNotNull()
    composite_key = text.build_composite_key(
        col("title"), col("publisher"), col("published_date")
    )
    hash_input = when(is_parsed, composite_key).otherwise(col("payload"))
    return {
        KEY: coalesce(
            "doi",
            text.build_hash_key(FALLBACK_KEY_PREFIX, hash_input, FALLBACK_KEY_DIGITS),
        ),
        "key_kind": when(col("doi").isNotNull(), "doi")
        .when(is_parsed, "fallback")
        .otherwise("unreadable"),
    }


def flatten_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten each line to its non-payload columns, the ``schemas.FLAT_WORK`` columns and extras like ``key_kind``."""
    works = (
        parse_items(lines)
        .transform(with_publication_date)
        .transform(with_typed_fields)
        .transform(with_clean_text)
        .transform(with_authors)
        .transform(with_record_key)
        .withColumnRenamed("payload", "raw_payload")
    )
    return works.select(
        *(name for name in lines.columns if name != "payload"),
        *schemas.FLAT_WORK.names,
        *extra_columns,
    )


def with_json_lists(works: DataFrame) -> DataFrame:
    """Add subjects and authors as JSON strings, for consumers that do not support array types."""
    return works.withColumns(
        {
            "subjects_json": js.to_json_with_nulls("subjects"),
            "authors_json": js.to_json_with_nulls("authors"),
        }
    )
