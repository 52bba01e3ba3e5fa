"""Ready-made ``(spark, sf_dir)`` queries that run each operator on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    get,
    lit,
    sha2,
    size,
)

from scholarspark.llm import (
    bpe,
    mixing,
    quality,
    search,
    sharding,
    simhash,
    token_counts,
    token_files,
    toxicity,
)
from scholarspark.llm.columns import word_count
from scholarspark.llm.toxicity_model import ToxicityModel
from scholarspark.runtime.scratch import materialize, new_scratch_folder
from scholarspark.sources.tables import repartition_for_parsing, table_path

# Source weights at the start, middle and end of training. Their means are 5, 2 and 1: high weights
# decay over time while low weights increase.
CURRICULUM = ((6.0, 5.5, 3.0), (2.0, 2.0, 2.0), (0.5, 0.75, 2.0))
SHARDS = 40
NEIGHBOURS = 5
QUERY_SPACING = 50

NEAREST_EMBEDDINGS_SQL = """
WITH usable AS (
    SELECT row_number() OVER () AS row_no, vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS (
    SELECT q.row_no, q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM usable q JOIN usable c ON q.row_no <> c.row_no
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY row_no ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words the curriculum samples from each document, ordered by first training position."""
    sizes = _read_table(spark, sf_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    sizes = materialize(sizes, "document-sizes")
    schedules = mixing.assign_schedules_round_robin(sizes, CURRICULUM)
    positioned = mixing.assign_training_positions(
        sizes, schedules, col("size"), identity=("doc_id", "size")
    )
    sampled_words = (col("size") * size("positions")).alias("taken")
    first_position = get("positions", 0).alias("first_position")
    mix = positioned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        first_position,
    )
    return mix.orderBy(asc_nulls_last("first_position"), "doc_id")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files and read back each document's offset, length and checksum."""
    folder = new_scratch_folder(spark, "token-files")
    token_files.write_token_files(_read_table(spark, sf_dir, "documents"), folder)
    return token_files.compute_token_checksums(
        token_files.read_token_files(spark, folder)
    )


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document a ``shard`` and a position within it (``slot``), balancing shards by byte size."""
    checksum = crc32(coalesce(col("text"), lit("")).cast("binary")).alias("text_crc32")
    records = _read_table(spark, sf_dir, "documents").select(
        "doc_id", sharding.record_bytes().alias("size"), checksum
    )
    records = materialize(records, "record-sizes")
    map_folder = new_scratch_folder(spark, "slot-maps")
    return sharding.assign_shards(
        records, SHARDS, map_folder, col("size"), key=("doc_id", "text_crc32")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained without the labels of the 25% ``held_out`` split."""
    scored = toxicity.score_toxicity(
        _read_document_texts(spark, sf_dir),
        fit_toxicity_model(spark, sf_dir),
        keep_text=False,
    )
    predicted = (
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "n_windows"
    )


def fit_toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labelled documents, excluding the held-out split."""
    labels = _read_table(spark, sf_dir, "labels").filter(~_is_held_out())
    return toxicity.train_toxicity(_read_table(spark, sf_dir, "documents"), labels)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    return simhash.near_duplicate_groups(_read_document_texts(spark, sf_dir))


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics, the lines removed per rule, and whether it passes the filter."""
    results = quality.assess_quality(_read_document_texts(spark, sf_dir)).drop(
        "clean_text"
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(
        *leading_cols, *(name for name in results.columns if name not in leading_cols)
    )


def token_length_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return, per token length, the document count, quantile and total tokens after truncating to that length."""
    return token_counts.length_histogram(_read_document_texts(spark, sf_dir))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and decoded bytes."""
    return bpe.encode_documents(
        _read_document_texts(spark, sf_dir), decode_again=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five neighbours by integer inner product for each embedding whose id is divisible by 50."""
    is_query = col("vec_id") % QUERY_SPACING == 0
    embeddings = _read_table(spark, sf_dir, "embeddings")
    return search.top_k_neighbours(
        embeddings, search.quantize_vector("embedding"), is_query, NEIGHBOURS
    )


def _read_table(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, table))


def _read_document_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_for_parsing(
        _read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
