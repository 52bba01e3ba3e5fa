"""Store token ids in ORC files that a trainer can read stripe by stripe or query by document id.

    <folder>/tokens/     ORC files of (doc_id, ids, n_tokens, offset, shard), range-partitioned by doc_id
    <folder>/manifest/   per-shard id range, document count, token count and start offset; written last

ORC stores the ids with its integer run-length encoding. Each stripe can be read independently, and its row
index and Bloom filters let readers skip stripes and row groups that do not contain the requested documents.
"""

import zlib
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    spark_partition_id,
    xxhash64,
)

from scholarspark.llm.hot_groups import salt_duplicates
from scholarspark.llm.tasks import map_column, sizes_to_offsets
from scholarspark.llm.tokenizing import DEFAULT_TOKENIZER, broadcast_tokenizer
from scholarspark.operators.frames import broadcast_if_small
from scholarspark.runtime.files import join

STRIPE_BYTES = 32 << 20

_ENCODED_SCHEMA = "ids array<int>, n_tokens bigint, offset bigint"
_TOKENS_SCHEMA = f"doc_id bigint, {_ENCODED_SCHEMA}, shard int"
_MANIFEST_SCHEMA = "shard int, first_doc_id bigint, last_doc_id bigint, documents bigint, tokens bigint, start bigint"
_ORC_OPTIONS = {
    "compression": "zstd",
    "orc.write.format": "0.12",  # Enables version 2 of the integer run-length encoding (RLEv2)
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
_MAX_BROADCAST_SHARDS = 2_000_000


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str = DEFAULT_TOKENIZER,
    eos_token_id: int = 0,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each ``text``, append ``eos_token_id``, and write the ids to a new folder in ``doc_id`` order.

    Null or empty text produces only the EOS token. Null ids sort last; rows with duplicate ids are all
    written, ordered by text hash. Other columns are ignored. Texts are shuffled once, before tokenization,
    and token ids are never shuffled.
    """
    spark = docs.sparkSession
    tokenizer = broadcast_tokenizer(spark, tokenizer_file)
    partition_offset = 0

    def encode_batch(texts: pa.StringArray) -> tuple:
        nonlocal partition_offset
        encoded = tokenizer.value.encode(texts)
        lengths = encoded.value_lengths().to_numpy()
        ids = np.insert(encoded.flatten().to_numpy(), np.cumsum(lengths), eos_token_id)
        bounds = sizes_to_offsets(lengths + 1)
        offsets = partition_offset + bounds[:-1]
        partition_offset += len(ids)
        return (
            pa.ListArray.from_arrays(bounds.astype(np.int32), ids),
            lengths + 1,
            offsets,
        )

    sort_keys = asc_nulls_last("doc_id"), col("tie")
    texts = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
    )
    texts = salt_duplicates(texts, col("doc_id"), "tie")
    sorted_df = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("tie")
    )
    encoded = map_column(
        sorted_df, "text", encode_batch, _ENCODED_SCHEMA, keep=False
    ).withColumn("shard", spark_partition_id())
    encoded.write.options(**_ORC_OPTIONS).option("orc.stripe.size", stripe_bytes).orc(
        join(folder, "tokens")
    )

    shards = _read_stored_tokens(spark, folder).groupBy("shard")
    manifest = shards.agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        count("*").alias("documents"),
        F.sum("n_tokens").alias("tokens"),
    )
    start = F.sum("tokens").over(Window.orderBy("shard")) - col("tokens")
    manifest.withColumn("start", start).write.orc(join(folder, "manifest"))


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_MANIFEST_SCHEMA).orc(join(folder, "manifest"))


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``, optionally filtered by ``doc_ids``.

    Filters on ``doc_id`` are pushed down to the ORC reader, which prunes using statistics and Bloom filters.
    """
    tokens = _read_stored_tokens(spark, folder)
    if doc_ids is not None:
        tokens = tokens.filter(col("doc_id").isin(list(doc_ids)))
    shard_offsets = broadcast_if_small(
        read_manifest(spark, folder).select("shard", "start"), _MAX_BROADCAST_SHARDS
    )
    global_offset = (col("start") + col("offset")).alias("start")
    return tokens.join(shard_offsets, "shard").select(
        "doc_id", global_offset, "n_tokens", "ids"
    )


def compute_token_checksums(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` with ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def checksum_batch(id_lists: pa.ListArray) -> tuple:
        ids = id_lists.flatten().to_numpy().astype("<u4")
        bounds = sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).tolist()
        return ([zlib.crc32(ids[start:end]) for start, end in pairwise(bounds)],)

    return map_column(tokens, "ids", checksum_batch, "ids_crc32 bigint", keep=False)


def _read_stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(join(folder, "tokens"))
