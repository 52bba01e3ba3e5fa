"""Estimate the probability that each work has been cited, to identify unexpectedly uncited works.

The model is a logistic regression on age, reference count, team size, venue, publisher and
work type. Feature hashing maps categorical values to a fixed number of weights, so the model does not grow
with the data. Predictions for rare or unseen venues stay near the average.
"""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count_if,
    datediff,
    floor,
    greatest,
    lit,
    log,
    log1p,
    lower,
    zeroifnull,
)

from scholarspark.models.holdout import is_held_out, report_holdout_metrics
from scholarspark.runtime.scratch import materialize
from scholarspark.schemas import KEY

NUM_WEIGHTS = 1 << 18
# L2 penalty before dividing by the training set size. A venue needs dozens of works to have a noticeable effect.
_REGULARIZATION = 5.0
_PROBABILITY_BINS = 10_000


def _feature_columns(today: date) -> dict[str, Column]:
    """Return feature expressions, roughly centred for faster convergence. No feature uses the citation count."""
    age_in_years = greatest(datediff(lit(today), "published_date"), lit(0)) / 365.25
    return {
        "age": log(age_in_years + 0.1) - 0.5,
        "slow_age": log1p(age_in_years) - 1,
        "references": log1p("reference_count") - 3,
        "team": log1p(zeroifnull(array_size("authors"))) - 1,
        "venue": lower("venue"),
        "publisher": lower("publisher"),
        "work_type": lower("work_type"),
    }


def build_examples(works: DataFrame, today: date) -> DataFrame:
    """Return each Silver work's features, ``is_cited`` label and ``held_out`` flag."""
    features = (expr.alias(name) for name, expr in _feature_columns(today).items())
    return works.select(
        KEY,
        (col("citation_count") > 0).alias("is_cited"),
        is_held_out().alias("held_out"),
        *features,
    )


def train(examples: DataFrame) -> PipelineModel | None:
    """Fit the model on the training split, or return ``None`` if it is empty."""
    train_df = examples.filter(~col("held_out")).withColumn(
        "label", col("is_cited").cast("double")
    )
    train_count = train_df.count()
    if train_count == 0:
        return None
    feature_cols = examples.drop(KEY, "is_cited", "held_out").columns
    stages = [
        FeatureHasher(
            inputCols=feature_cols, outputCol="features", numFeatures=NUM_WEIGHTS
        ),
        LogisticRegression(
            family="binomial",
            regParam=_REGULARIZATION / train_count,
            standardization=False,
            maxIter=25,
            tol=1e-4,
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def predict(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Predict ``cited_probability`` for each example, defaulting to 0.5 if ``model`` is ``None``."""
    scored = examples if model is None else model.transform(examples)
    probability = lit(0.5) if model is None else vector_to_array(col("probability"))[1]
    return scored.select(
        KEY, "is_cited", "held_out", probability.alias("cited_probability")
    )


def evaluate_holdout(predictions: DataFrame) -> dict[str, float | None]:
    """Compute holdout ROC AUC and the calibration gap (mean predicted probability minus the fraction cited).

    Both metrics use a fixed number of probability bins; works in the same bin are treated as ties.
    """
    bins = (
        predictions.filter("held_out")
        .groupBy(floor(col("cited_probability") * _PROBABILITY_BINS).alias("bin"))
        .agg(
            count_if("is_cited"), count_if(~col("is_cited")), F.sum("cited_probability")
        )
        .collect()
    )
    cited = uncited = expected = concordant_pairs = 0
    for _, bin_cited, bin_uncited, bin_expected in sorted(bins):
        concordant_pairs += bin_cited * (uncited + bin_uncited / 2)
        cited = cited + bin_cited
        uncited = uncited + bin_uncited
        expected = expected + bin_expected
    work_count = cited + uncited
    return {
        "held_out_works": work_count,
        "auc": concordant_pairs / (cited * uncited) if cited and uncited else None,
        "calibration_gap": (expected - cited) / work_count if work_count else None,
    }


def train_and_predict(works: DataFrame, today: date, model_dir: str) -> DataFrame:
    """Train the model, score all Silver works, and write holdout metrics to a new directory."""
    examples = build_examples(works, today)
    predictions = materialize(predict(train(examples), examples), "cited-probabilities")
    report_holdout_metrics(works.sparkSession, model_dir, evaluate_holdout(predictions))
    return predictions
