"""Toxicity scoring with a recurrent network trained on a bounded sample and applied to every text window."""

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from scholarspark.llm.columns import unpack_with_text, pack_except_text
from scholarspark.llm.evidence import FeatureEvidence
from scholarspark.llm.tasks import map_column
from scholarspark.llm.toxicity_model import ToxicityModel
from scholarspark.runtime.files import Files

TOXICITY_THRESHOLD = 0.3
SAMPLE_ROWS = 16_000
SAMPLE_BYTES = 32 << 20


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    seed: int = 0,
) -> ToxicityModel:
    """Train the model on the ``text`` of documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Documents are sampled by ID hash, up to ``sample_rows`` IDs and ``sample_bytes`` of untruncated text. These
    limits bound all broadcast and collected data. Null IDs and labels are ignored, and an ID with conflicting
    labels is treated as toxic. Text is the only model input.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sample_key = xxhash64(lit(seed), "doc_id").alias("draw")
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(sample_key, "doc_id")
        .limit(sample_rows)
    )
    texts = docs.select(
        "doc_id",
        make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text"),
    )
    labelled = texts.join(broadcast(sampled_labels), "doc_id").select(
        sample_key, "toxic", "text"
    )

    selected_keys, remaining_bytes = [], sample_bytes
    for key, size in sorted(
        labelled.groupBy("draw").agg(F.sum(octet_length("text") + 1)).collect()
    ):
        if size <= remaining_bytes:
            selected_keys.append(key)
            remaining_bytes -= size
    selected_keys_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_keys, pa.int64())})
    )
    sample = labelled.join(broadcast(selected_keys_df), "draw").toArrow()
    sample = sample.sort_by([("draw", "ascending"), ("text", "ascending")])
    return ToxicityModel.fit(
        sample["text"].to_pylist(), sample["toxic"].to_pylist(), seed
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep_text: bool = True
) -> DataFrame:
    """Add ``score``, the maximum toxicity (0 to 1) across the ``n_windows`` overlapping windows of ``text``.

    Text that is null or has no words is scored as one padding-only window. Requires no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.StringArray) -> tuple:
        return broadcast_model.value.score(texts.to_pylist())

    return map_column(
        docs, "text", score_batch, "score double, n_windows bigint", keep=keep_text
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return the original rows whose toxicity score is below ``threshold``."""
    scored = score_toxicity(pack_except_text(docs), model)
    return unpack_with_text(scored.filter(col("score") < threshold), col("text"))


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save the model to a new NumPy archive so that later corpora can be scored consistently."""
    buffer = io.BytesIO()
    np.savez(
        buffer, embeddings=model.embeddings, **vars(model.evidence), **model.weights
    )
    Files(spark).create_bytes(path, buffer.getvalue())


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    arrays = dict(np.load(io.BytesIO(Files(spark).read_bytes(path))))
    evidence = FeatureEvidence(arrays.pop("features"), arrays.pop("strengths"))
    return ToxicityModel(evidence, arrays.pop("embeddings"), arrays)
