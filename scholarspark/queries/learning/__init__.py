"""Queries that train machine learning models on valid works."""

from pyspark.sql import DataFrame, SparkSession

from scholarspark.models import citedness, themes
from scholarspark.models.topic_classifier import train_and_classify
from scholarspark.queries.common import AS_OF_DATE, read_valid_works
from scholarspark.runtime.scratch import new_scratch_folder
from scholarspark.sources.tables import read_table


def topic_classifier(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Train on curated labels and predict each valid work's topic. Save the model and its accuracy to ``folder``."""
    labels = read_table(spark, sf_dir, "topic_labels")
    return train_and_classify(
        read_valid_works(spark, sf_dir),
        labels,
        folder or new_scratch_folder(spark, "topic-classifier"),
    )


def cited_work_predictor(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Predict from metadata the probability that each paper has been cited. Save holdout metrics to ``folder``."""
    return citedness.train_and_predict(
        read_valid_works(spark, sf_dir),
        AS_OF_DATE,
        folder or new_scratch_folder(spark, "citedness"),
    )


def semantic_topic_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit an unsupervised topic model on titles and return each theme's terms and monthly share."""
    works = read_valid_works(spark, sf_dir)
    return themes.theme_trends(works, themes.learn_themes(works))
