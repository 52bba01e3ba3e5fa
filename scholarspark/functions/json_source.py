"""Arrow UDFs that extract JSON values while preserving their raw text.

Spark's JSON functions re-serialize values, which rounds long numbers, and they reject duplicate keys
unless the session is configured to allow them. Use these UDFs when records must be preserved as received.
For duplicate keys, the last value is kept.
"""

import json
import math
import re
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from scholarspark.schemas import INT, TEXT, struct

# Pickle this module by value so executors do not need to import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_WHITESPACE = re.compile(r"[ \t\n\r]*")
_CLOSING_BRACKETS = {"{": "}", "[": "]"}
_ITEM_TYPE = struct(item_position=INT, raw_doi=TEXT, item_json=TEXT)

# Parsing uses several times the input size in memory, so each batch is parsed and returned in chunks.
_CHUNK_BYTES = 1 << 20


def parse_response_page(body: Column) -> Column:
    """Parse a response into ``next_cursor``, ``item_count`` and ``items`` (objects only, each as single-line JSON).

    Return null unless both the body and its ``message`` field are JSON objects.
    """

    def extract_page(document: dict) -> dict | None:
        if not isinstance(message := document.get("message"), dict):
            return None
        elements = message["items"] if isinstance(message.get("items"), list) else []
        items = [
            (
                position,
                _text_or_none(value.get("DOI")),
                raw_json.replace("\r", " ").replace("\n", " "),
            )
            for position, (value, raw_json) in enumerate(elements, start=1)
            if isinstance(value, dict)
        ]
        cursor = message.get("next-cursor")
        next_cursor = _text_or_none(cursor[0]) if isinstance(cursor, tuple) else None
        return {
            "next_cursor": next_cursor or None,
            "item_count": len(elements),
            "items": items,
        }

    return _map_json_objects(
        body,
        3,
        extract_page,
        struct(next_cursor=TEXT, item_count=INT, items=ArrayType(_ITEM_TYPE)),
    )


def select_json_fields(payload: Column, field_names: Sequence[str]) -> Column:
    """Project a JSON object onto ``field_names``, returning ``kept_fields``, ``dropped_count`` and ``item_json``."""

    def select_fields(fields: dict) -> tuple:
        selected = {name: fields[name] for name in field_names if name in fields}
        return (
            ",".join(selected),
            len(fields) - len(selected),
            _serialize_json(selected),
        )

    return _map_json_objects(
        payload,
        1,
        select_fields,
        struct(kept_fields=TEXT, dropped_count=INT, item_json=TEXT),
    )


def deduplicate_json_keys(payload: Column) -> Column:
    """Remove duplicate keys from a JSON object at every nesting level."""
    return _map_json_objects(payload, math.inf, _serialize_json, TEXT)


def _map_json_objects(
    texts: Column, depth: float, transform: Callable[[dict], Any], result_type: DataType
) -> Column:
    """Parse each string to ``depth`` and apply ``transform``. Anything but a single JSON object yields null."""
    arrow_type = to_arrow_type(result_type)

    def cut_json(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Numeric values are never used, and ``int`` rejects NaN and Infinity, which are not valid JSON.
        decode = json.JSONDecoder(
            parse_int=len, parse_float=len, parse_constant=int
        ).raw_decode

        def parse_and_transform(text: str) -> Any:
            try:
                parts, end = _parse_to_depth(decode, text, 0, depth)
                return (
                    transform(parts)
                    if isinstance(parts, dict) and end == len(text)
                    else None
                )
            except (ValueError, IndexError, RecursionError):
                return None

        for chunk in _iter_text_chunks(batches):
            yield pa.array(
                [
                    parse_and_transform(raw.decode(errors="replace")) if raw else None
                    for raw in chunk
                ],
                arrow_type,
            )

    return arrow_udf(cut_json, result_type)(texts)


def _iter_text_chunks(batches: Iterator[pa.Array]) -> Iterator[list[bytes | None]]:
    """Yield the values in order, in chunks of at most ``_CHUNK_BYTES`` plus one value. Values are never split."""
    for batch in batches:
        texts = batch.cast(pa.large_binary())
        start = 0
        size = 0
        for end, length in enumerate(pc.binary_length(texts).to_pylist(), start=1):
            size += length or 0
            if size >= _CHUNK_BYTES or end == len(texts):
                yield texts[start:end].to_pylist()
                start, size = end, 0


def _parse_to_depth(
    decode: Callable, text: str, pos: int, depth: float
) -> tuple[dict | list | tuple, int]:
    """Parse the JSON value at ``pos`` and return it with the next offset.

    Objects and arrays become dicts and lists down to ``depth``. Everything else becomes a (value, raw text) tuple.
    """
    pos = _WHITESPACE.match(text, pos).end()
    closing_bracket = _CLOSING_BRACKETS.get(text[pos])
    if not depth or not closing_bracket:
        value, end = decode(text, pos)
        return (value, text[pos:end]), _WHITESPACE.match(text, end).end()

    parts = {}
    pos = _WHITESPACE.match(text, pos + 1).end()
    while text[pos] != closing_bracket:
        key = len(parts)
        pos = _consume_delimiter(",", text, pos) if parts else pos
        if closing_bracket == "}":
            _consume_delimiter('"', text, pos)
            (key, _), pos = _parse_to_depth(decode, text, pos, 0)
            pos = _consume_delimiter(":", text, pos)
        parts[key], pos = _parse_to_depth(decode, text, pos, depth - 1)
    return (
        parts if closing_bracket == "}" else list(parts.values())
    ), _consume_delimiter(closing_bracket, text, pos)


def _consume_delimiter(mark: str, text: str, pos: int) -> int:
    if text[pos] != mark:
        raise ValueError(f"expected {mark} at {pos}")
    return _WHITESPACE.match(text, pos + 1).end()


def _serialize_json(parts: dict | list | tuple) -> str:
    if isinstance(parts, dict):
        return (
            "{"
            + ",".join(
                f"{json.dumps(key)}:{_serialize_json(part)}"
                for key, part in parts.items()
            )
            + "}"
        )
    return (
        "[" + ",".join(map(_serialize_json, parts)) + "]"
        if isinstance(parts, list)
        else parts[1]
    )


def _text_or_none(value: Any) -> str | None:
    """Return a string as valid Unicode, or None for other types. JSON escapes can produce unpaired surrogates."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else None
