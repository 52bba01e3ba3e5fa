"""Unsupervised theme discovery from titles, without a keyword dictionary.

Titles are too short for models based on per-document word counts. This model instead applies non-negative
matrix factorization to word co-occurrence statistics from all titles
(Yan, Guo, Liu, Cheng and Wang, SDM 2013). Subspace iteration finds the leading
eigenvectors, which are then rotated to be non-negative (Huang, Sidiropoulos and Swami, 2014).

The full vocabulary is used. Co-occurrence statistics and weights are DataFrames accessed through joins, and
nothing that grows with the vocabulary is collected or broadcast.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    log,
    posexplode,
    posexplode_outer,
    rint,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from scholarspark.functions.text import words
from scholarspark.models.tall_matrix import (
    sum_over_blocks,
    multiply_by_matrix,
    vector_sum,
)
from scholarspark.operators.frames import join_summary, scalar_aggregate
from scholarspark.operators.gold import publication_month
from scholarspark.runtime.scratch import ScratchSpace, materialize
from scholarspark.schemas import KEY

NO_THEME = 0

# Minimum and maximum word distance for a co-occurrence. Adjacent words are excluded because they mostly
# form fixed phrases, which would each become a separate theme.
_NEAREST, _FARTHEST = 2, 8
# Additive smoothing for observed and expected counts, to suppress chance co-occurrences of rare words.
_SMOOTHING = 3
_SUBSPACE_STEPS = 6
_ROTATION_STEPS = 15


@dataclass(frozen=True)
class ThemeModel:
    """``weights`` maps each ``word`` to a ``vector`` of weights over ``count`` themes. Theme IDs start at 1."""

    weights: DataFrame
    count: int

    def top_words(self, num_words: int = 8) -> DataFrame:
        """Return the highest-weighted ``theme_words`` for each ``theme_id``."""
        rank = row_number().over(
            Window.partitionBy("offset").orderBy(desc("weight"), "word")
        )
        return (
            self.weights.select("word", posexplode("vector").alias("offset", "weight"))
            .filter("weight > 0")
            .withColumn("place", rank)
            .filter(col("place") <= num_words)
            .groupBy("offset")
            .agg(
                sort_array(collect_list(struct("place", "word")))["word"].alias(
                    "theme_words"
                )
            )
            .select((col("offset") + 1).alias("theme_id"), "theme_words")
        )

    def assign(self, works: DataFrame, *extra_cols: str) -> DataFrame:
        """Return each work's key and the ``theme_id`` with the highest total weight for its title, or ``NO_THEME``."""
        terms = _with_terms(works).select(
            KEY, *extra_cols, explode_outer("terms").alias("word")
        )
        weighted = terms.join(self.weights, "word", "left").withColumn("weight", lit(1))
        max_weight = array_max("vector")
        theme_id = (
            when(max_weight > 0, array_position("vector", max_weight))
            .otherwise(NO_THEME)
            .cast("int")
        )
        return vector_sum(weighted, [KEY, *extra_cols], self.count).select(
            KEY, *extra_cols, theme_id.alias("theme_id")
        )


def learn_themes(works: DataFrame, num_themes: int = 16) -> ThemeModel:
    """Fit a theme model on the full vocabulary of all titles. The result is deterministic."""
    with ScratchSpace(works.sparkSession, "themes") as scratch:
        factors = scratch.store(
            _compute_leading_factors(
                _compute_word_pmi(works, scratch), num_themes, scratch
            )
        )
        rotated = multiply_by_matrix(factors, _fit_rotation(factors, num_themes))
        # Fixed-point weights sum exactly, so theme assignment does not depend on summation order.
        weights = transform(
            "vector", lambda weight: rint(greatest(weight, lit(0)) * 1e6)
        )
        return ThemeModel(
            materialize(rotated.withColumn("vector", weights), "theme-weights"),
            num_themes,
        )


def theme_trends(works: DataFrame, model: ThemeModel) -> DataFrame:
    """Return ``theme_words``, paper count and share of the monthly total for each theme and month."""
    assigned = model.assign(
        works.select(KEY, "title", publication_month()), "publication_month"
    )
    counts = assigned.groupBy("theme_id", "publication_month").agg(
        F.count("*").alias("paper_count")
    )
    monthly_totals = works.groupBy(publication_month()).agg(
        F.count("*").alias("month_papers")
    )
    return (
        join_summary(counts, monthly_totals, ["publication_month"])
        .join(model.top_words(), "theme_id", "left")
        .select(
            "theme_id",
            coalesce("theme_words", array()).alias("theme_words"),
            "publication_month",
            "paper_count",
            (col("paper_count") / col("month_papers")).alias("paper_share"),
        )
    )


def _with_terms(works: DataFrame) -> DataFrame:
    """Add ``terms``: the title's distinct words in order, excluding stop words, numbers and single letters."""
    title_words = F.filter(
        array_distinct(words("title")), lambda word: ~word.rlike(r"\A(\p{Nd}+|[a-z])\z")
    )
    remover = StopWordsRemover(
        inputCol="title_words", outputCol="terms", caseSensitive=True
    )
    return remover.transform(works.withColumn("title_words", title_words))


def _compute_word_pmi(works: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Compute smoothed pointwise mutual information (PMI) as the ``weight`` of each ``word``/``other`` pair.

    Only pairs with positive PMI are returned. The cost is linear in title length.
    """
    context_words = F.slice(
        "terms", col("place") + 1 + _NEAREST, _FARTHEST - _NEAREST + 1
    )
    symmetric_pairs = expr(
        "inline(array(struct(word, other), struct(other AS word, word AS other)))"
    )
    counts = scratch.store(
        _with_terms(works)
        .select("terms", posexplode_outer("terms").alias("place", "word"))
        .select("word", explode(context_words).alias("other"))
        .select(symmetric_pairs)
        .groupBy("word", "other")
        .count()
    )
    totals = scratch.store(
        counts.groupBy("word").agg(F.sum("count").cast("double").alias("total"))
    )
    expected = (
        col("total") * col("other_total") / scalar_aggregate(totals, F.sum("total"))
    )
    pmi = log((col("count") + _SMOOTHING) / (expected + _SMOOTHING))
    pairs = counts.join(totals, "word").join(
        totals.toDF("other", "other_total"), "other"
    )
    return scratch.store(
        pairs.select("word", "other", pmi.alias("weight")).filter("weight > 0")
    )


def _compute_leading_factors(
    pmi_df: DataFrame, num_themes: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each word's entries in the leading eigenvectors, scaled by the square roots of their eigenvalues."""
    width = 2 * num_themes
    initial_vector = transform(
        sequence(lit(1), lit(width)), lambda column: xxhash64(column, "word") / 2.0**63
    )
    basis = pmi_df.select("word").distinct().withColumn("vector", initial_vector)

    def multiply_by_basis() -> DataFrame:
        return scratch.store(
            vector_sum(
                pmi_df.join(basis.toDF("other", "vector"), "other"), ["word"], width
            )
        )

    for _ in range(_SUBSPACE_STEPS):
        product = multiply_by_basis()
        squared_norms, axes = np.linalg.eigh(
            sum_over_blocks(product, lambda block: block.T @ block, width)
        )
        is_nonzero = squared_norms > 1e-12 * squared_norms.max()
        basis = multiply_by_matrix(
            product, axes * is_nonzero / np.sqrt(np.where(is_nonzero, squared_norms, 1))
        )

    augmented = basis.join(multiply_by_basis().toDF("word", "image"), "word").select(
        concat("vector", "image").alias("vector")
    )
    projected = sum_over_blocks(
        augmented, lambda block: block[:, :width].T @ block[:, width:], 2 * width
    )
    eigenvalues, eigenvectors = (
        np.flip(part, -1)[..., :num_themes] for part in np.linalg.eigh(projected)
    )
    return multiply_by_matrix(basis, eigenvectors * np.sqrt(eigenvalues.clip(min=0)))


def _fit_rotation(factors: DataFrame, num_themes: int) -> np.ndarray:
    """Fit an orthogonal rotation that minimizes the negative part of the factors. Inner products are preserved."""
    signed_squares = sum_over_blocks(
        factors, lambda block: (block * np.abs(block)).sum(axis=0), num_themes
    )
    rotation = np.diag(np.where(signed_squares < 0, -1.0, 1.0))

    def compute_cross_covariance(block: np.ndarray) -> np.ndarray:
        return block.T @ (block @ rotation).clip(min=0)

    for _ in range(_ROTATION_STEPS):
        u, _, vt = np.linalg.svd(
            sum_over_blocks(factors, compute_cross_covariance, num_themes)
        )
        rotation = u @ vt
    return rotation
