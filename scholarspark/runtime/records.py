"""Convert control values, such as run counts and watermarks, between Python and Spark.

Both directions use Arrow, so timestamps keep their time zone and no Python worker is started.
"""

import json
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def from_records(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few records. Missing fields are null; fields not in the schema are ignored."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(schema)), schema
    )


def collect_single_record(df: DataFrame) -> dict[str, Any]:
    """Collect a DataFrame with exactly one row into a dict."""
    [record] = df.toArrow().to_pylist()
    return record


def format_utc_timestamp(timestamp: datetime | None) -> str | None:
    """Format a timestamp as ISO 8601 in UTC, the format used to store and report watermarks."""
    return timestamp and timestamp.astimezone(UTC).isoformat().replace("+00:00", "Z")


def to_json_document(record: Mapping[str, Any]) -> str:
    """Serialize a record as a JSON document, with dates and timestamps in ISO 8601 format."""

    def format_iso(value: date) -> str:
        return (
            format_utc_timestamp(value)
            if isinstance(value, datetime)
            else value.isoformat()
        )

    return (
        json.JSONEncoder(indent=2, ensure_ascii=False, default=format_iso).encode(
            record
        )
        + "\n"
    )
