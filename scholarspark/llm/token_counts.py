"""Exact token statistics from a histogram of document lengths.

The corpus is tokenized once and aggregated by length. Suffix sums over that small table then give totals,
quantiles and truncated token counts for any context limit, without rescanning the documents.
"""

from collections.abc import Sequence
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, shiftright, when

from scholarspark.llm.tasks import map_column
from scholarspark.llm.tokenizing import DEFAULT_TOKENIZER, broadcast_tokenizer
from scholarspark.operators.ordered import SlicedWindow
from scholarspark.runtime.scratch import materialize

_SLICE_BITS = 8


def count_tokens(docs: DataFrame, tokenizer_file: str = DEFAULT_TOKENIZER) -> DataFrame:
    """Replace ``text`` with ``n_tokens``, its untruncated token count (0 for null)."""
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def count_batch_tokens(texts: pa.StringArray) -> tuple:
        return (tokenizer.value.encode(texts).value_lengths(),)

    return map_column(docs, "text", count_batch_tokens, "n_tokens bigint", keep=False)


def length_histogram(
    docs: DataFrame, tokenizer_file: str = DEFAULT_TOKENIZER
) -> DataFrame:
    """Return one row per distinct length ``n_tokens``, or no rows for empty input. Duplicates count separately.

    ``n_docs`` counts documents of exactly that length. ``docs_at_least`` and ``tokens_at_least`` sum over that
    length and above, so the row for the shortest length holds the corpus totals. ``quantile`` is the fraction of
    documents at or below the length, and ``truncated_tokens`` is the total after truncating all documents to it.
    """
    counts = (
        count_tokens(docs.select("text"), tokenizer_file)
        .groupBy("n_tokens")
        .agg(count("*").alias("n_docs"))
    )
    counts = materialize(counts, "length-histogram")
    length = col("n_tokens")
    n_docs = col("n_docs")
    total_docs, total_tokens = (
        total or 0
        for total in counts.agg(F.sum(n_docs), F.sum(length * n_docs)).first()
    )

    desc_window = SlicedWindow([], ["falling"], shiftright("falling", _SLICE_BITS))
    sums = desc_window.with_total_before(
        counts.withColumn("falling", -length), "longer_docs", n_docs
    )
    sums = desc_window.with_total_before(sums, "longer_tokens", length * n_docs)
    longer_docs = col("longer_docs")
    longer_tokens = col("longer_tokens")
    return sums.select(
        length,
        n_docs,
        (longer_docs + n_docs).alias("docs_at_least"),
        (longer_tokens + length * n_docs).alias("tokens_at_least"),
        ((total_docs - longer_docs) / total_docs).alias("quantile"),
        (total_tokens - longer_tokens + length * longer_docs).alias("truncated_tokens"),
        lit(total_docs).cast("long").alias("total_docs"),
        lit(total_tokens).cast("long").alias("total_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``), return the smallest ``n_tokens`` covering at least that fraction of documents."""
    decimal_probabilities = array(*(lit(Decimal(str(p))) for p in probabilities))
    exploded = histogram.withColumn("share", explode(decimal_probabilities))
    cumulative_docs = col("total_docs") - col("docs_at_least") + col("n_docs")
    candidates = exploded.filter(cumulative_docs >= col("share") * col("total_docs"))
    return candidates.groupBy(col("share").cast("double").alias("share")).agg(
        F.min("n_tokens").alias("n_tokens")
    )


def truncated_totals(histogram: DataFrame, context_limits: Sequence[int]) -> DataFrame:
    """For each ``context_limit``, count truncated documents (``cut_docs``) and retained tokens (``kept_tokens``)."""
    limit = col("context_limit")
    exploded = histogram.withColumn(
        "context_limit", explode(lit(list(context_limits)).cast("array<long>"))
    )
    # Suffix sums decrease with length, so the largest one above a limit covers all documents exceeding it.
    longer_docs, longer_tokens = (
        F.max(when(col("n_tokens") > limit, col(suffix_sum)).otherwise(0))
        for suffix_sum in ("docs_at_least", "tokens_at_least")
    )
    retained_tokens = F.max("total_tokens") - longer_tokens + limit * longer_docs
    return exploded.groupBy(limit).agg(
        longer_docs.alias("cut_docs"), retained_tokens.alias("kept_tokens")
    )
