"""Pipeline that converts raw documents to token ids in training order.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from scholarspark.llm import bpe, mixing, quality, simhash, toxicity
from scholarspark.llm.queries import CURRICULUM, fit_toxicity_model
from scholarspark.runtime.scratch import ScratchSpace
from scholarspark.sources.tables import repartition_for_parsing, table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including documents with null or empty text."""
    cleaned = quality.clean_documents(repartition_for_parsing(docs))
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled data in ``sf_dir``. Null text is scored as empty."""
    return toxicity.drop_toxic(
        repartition_for_parsing(docs), fit_toxicity_model(spark, sf_dir)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per SimHash cluster. Duplicate rows and texts without words also form clusters."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times, in curriculum order. Null is treated as a separate source."""
    return mixing.mix_documents(
        docs, mixing.assign_schedules_round_robin(docs, CURRICULUM)
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the training ``sequence`` number and tokenize into ``ids`` and ``n_tokens``. Null text has no tokens."""
    return bpe.encode_documents(mixing.add_stored_row_numbers(docs))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet.

    Each output is deleted as soon as the next one is written, so at most two are on disk at a time.
    """

    def run_stages(num_stages: int, destination: ScratchSpace) -> DataFrame:
        if num_stages == 0:
            return spark.read.parquet(table_path(sf_dir, "documents"))
        name, stage = STAGES[num_stages - 1]
        with ScratchSpace(spark, f"before-{name}") as scratch:
            return destination.store(
                stage(spark, run_stages(num_stages - 1, scratch), sf_dir)
            )

    return run_stages(len(STAGES), ScratchSpace(spark, "corpus-tokens"))
