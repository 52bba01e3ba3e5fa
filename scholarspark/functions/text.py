"""Text expressions for markup removal, name normalization, tokenization and hashing."""

import html
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    arrow_udf,
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sha2,
    substring,
    substring_index,
    transform,
    trim,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, DataType, StringType

UNKNOWN = "Unknown"

# Java regex patterns: an HTML tag; Unicode whitespace plus the four ASCII separators; a letter or digit.
_HTML_TAG = r"<[^>]+>"
_WHITESPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_LETTER_OR_DIGIT = r"\p{L}\p{Nd}"


def _make_entity_decoder_udf(result_type: DataType):
    """Create an Arrow UDF that decodes HTML entities, since Spark has no built-in for this.

    The function is nested so it is pickled by value and executors do not need to import this package.
    """
    # Eight significant digits already exceed the Unicode range, and Python rejects integers with thousands of digits.
    long_entity_pattern = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

    def decode_entities(values: pa.Array) -> pa.Array:
        if pa.types.is_list(values.type):
            return pa.ListArray.from_arrays(
                values.offsets, decode_entities(values.values)
            )
        has_ampersand = pc.fill_null(pc.match_substring(values, "&"), False)
        texts = values.filter(has_ampersand).to_pylist()
        decoded = [
            html.unescape(long_entity_pattern.sub(r"&#\1", text)) for text in texts
        ]
        return pc.replace_with_mask(
            values, has_ampersand, pa.array(decoded, values.type)
        )

    return arrow_udf(decode_entities, result_type)


def decode_entities(text: Column) -> Column:
    """Decode each HTML5 character entity once, as a browser does for text content.

    Numeric references to noncharacters and to ASCII control characters other than HTML whitespace are removed.
    """
    return _make_entity_decoder_udf(StringType())(text)


def decode_entities_in_list(texts: Column) -> Column:
    """Apply ``decode_entities`` to each element of a non-null array. Spark does not allow UDFs inside lambdas."""
    return _make_entity_decoder_udf(ArrayType(StringType()))(texts)


def strip_tags(text: Column) -> Column:
    """Collapse each run of tags and whitespace into one space, trim, and convert empty strings to null."""
    # Most text is clean ASCII, where this check is several times cheaper than the replacement.
    needs_cleaning = text.contains("<") | text.contains("  ") | text.rlike("[^ -~]")
    # Skip the text after the last ">": it has no tags, and each "<" in it would make the regex scan to the end.
    tail = substring_index(text, ">", -1)
    without_tags = concat(
        regexp_replace(left(text, length(text) - length(tail)), _HTML_TAG, " "), tail
    )
    return blank_to_null(
        when(
            needs_cleaning, regexp_replace(without_tags, f"{_WHITESPACE}++", " ")
        ).otherwise(text)
    )


def plain_text(text: Column) -> Column:
    """Convert markup to plain text. Entities are decoded first, so escaped tags are also removed."""
    return strip_tags(decode_entities(text))


def to_plain_texts(texts: Column) -> Column:
    """Apply ``plain_text`` to each element of a non-null array."""
    return transform(decode_entities_in_list(texts), strip_tags)


def strip_whitespace(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes U+0020."""
    return regexp_replace(
        text, r"\A\p{IsWhite_Space}+|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z", ""
    )


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def blank_to_null(text: Column | str) -> Column:
    """Trim spaces and return null if the result is empty."""
    return empty_to_null(trim(text))


def name_or_unknown(name: Column | str) -> Column:
    """Return the trimmed publisher or venue name for reports, or ``UNKNOWN`` if it is null or blank."""
    return coalesce(blank_to_null(name), lit(UNKNOWN))


def words(text: Column | str) -> Column:
    """Lowercase the text and tokenize it into maximal runs of letters and decimal digits, in order."""
    return regexp_extract_all(lower(text), lit(f"[{_LETTER_OR_DIGIT}]+"), 0)


def bigrams(tokens: Column, min_length: int = 1) -> Column:
    """Return the space-separated bigrams in which both tokens have at least ``min_length`` characters."""

    def build_bigram(first: Column, second: Column) -> Column:
        meets_min_length = (length(first) >= min_length) & (
            length(second) >= min_length
        )
        return when(meets_min_length, concat_ws(" ", first, second))

    return array_compact(
        zip_with(tokens, F.slice(tokens, 2, array_size(tokens)), build_bigram)
    )


def fingerprint(text: Column | str) -> Column:
    """Lowercase the text and keep only letters and digits, so matching ignores whitespace and punctuation."""
    return regexp_replace(lower(text), f"[^{_LETTER_OR_DIGIT}]+", "")


def build_composite_key(*parts: Column) -> Column:
    """Join the parts with ``|`` and lowercase the result. Nulls become empty strings to preserve positions."""
    return lower(array_join(array(*(part.cast("string") for part in parts)), "|", ""))


def build_hash_key(prefix: str, text: Column, hash_length: int) -> Column:
    """Build a deterministic key from ``prefix`` and the first ``hash_length`` hex digits of the text's SHA-256."""
    return concat(lit(prefix), substring(sha2(text, 256), 1, hash_length))
