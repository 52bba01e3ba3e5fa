"""Streams that route or deduplicate deliveries into folders. Spark's file sink appends each row exactly once."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, sha2, struct, to_json, unhex, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from scholarspark import schemas
from scholarspark.operators.validation import with_route
from scholarspark.schemas import KEY

_ROUTED_SCHEMA = schemas.struct(
    schemas.STAGED_WORKS, quarantine_reason=schemas.TEXT, route=schemas.TEXT
)


def routing_stream(deliveries: DataFrame, path: str, today: date) -> DataStreamWriter:
    """Append each whole delivery to ``route=accepted`` or, with its reasons, to ``route=quarantine``.

    One sink writes both folders, so a portion is validated once and appears in both or in neither.
    """
    return (
        with_route(deliveries, today)
        .writeStream.format("parquet")
        .partitionBy("route")
        .option("path", path)
    )


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """Read both routes. Filter on ``route`` to select one: reading the root path honours the sink's commit log."""
    return spark.read.schema(_ROUTED_SCHEMA).parquet(path)


def deduplication_stream(
    deliveries: DataFrame, path: str, num_salts: int = 64
) -> DataStreamWriter:
    """Deduplicate deliveries on key, indexed time and payload, and append them to ``path``.

    There is no watermark, as a duplicate may arrive at any time; the state holds one digest per version. Streaming
    deduplication has no map-side aggregation, so a salted first pass reduces skew from heavily duplicated versions.
    """
    content = to_json(
        struct(KEY, unix_micros("indexed_at").alias("indexed"), "raw_payload")
    )
    salted = deliveries.withColumns(
        {
            "version": unhex(sha2(content, 256)),
            "salt": pmod(F.hash("arrival_id"), lit(num_salts)),
        }
    )
    deduplicated = (
        salted.dropDuplicates(["version", "salt"])
        .dropDuplicates(["version"])
        .drop("version", "salt")
    )
    return deduplicated.writeStream.format("parquet").option("path", path)


def read_deduplicated(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows that ``deduplication_stream`` has written so far."""
    return spark.read.schema(schemas.STAGED_WORKS).parquet(path)
