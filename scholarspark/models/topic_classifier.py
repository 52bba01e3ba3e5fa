"""Train a topic classifier on curated labels and classify every work, including those with no keyword match.

The model is naive Bayes over title words. It trains in one aggregation and performs well on small, noisy
label sets. It is stored as a DataFrame with one row per word in the training vocabulary and applied with a
join; only the topic list is collected to the driver.
"""

import json
import math
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_position,
    avg,
    col,
    collect_list,
    count,
    element_at,
    exp,
    explode,
    explode_outer,
    isnull,
    lit,
    log,
    map_from_entries,
    rint,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
    zip_with,
)

from scholarspark.functions.text import words
from scholarspark.models.holdout import is_held_out, report_holdout_metrics
from scholarspark.models.tall_matrix import vector_sum
from scholarspark.operators.upsert import get_latest_per_key
from scholarspark.runtime.files import Files, join
from scholarspark.runtime.records import collect_single_record
from scholarspark.runtime.scratch import ScratchSpace, materialize
from scholarspark.runtime.session import run_concurrently
from scholarspark.schemas import KEY

_SMOOTHING = 0.5
# Log-likelihoods are stored as integer multiples of this unit, so their sums do not depend on row order.
_UNIT = 2.0**-24


@dataclass(frozen=True)
class Topic:
    """A topic and the number of training titles labelled with it."""

    name: str
    titles: int


@dataclass(frozen=True)
class TopicModel:
    """``likelihoods`` maps each ``word`` to a ``vector`` of log-likelihoods, one per entry in ``topics``."""

    topics: list[Topic]
    likelihoods: DataFrame

    def save(self, model_dir: str) -> None:
        self.likelihoods.write.parquet(join(model_dir, "likelihoods"))
        topics_json = json.dumps(list(map(asdict, self.topics)))
        Files(self.likelihoods.sparkSession).create_text(
            join(model_dir, "topics.json"), topics_json
        )


def with_labels(works: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each work's latest non-null ``labelled_topic`` and its ``data_role``: train, test or unlabelled."""
    latest_labels = get_latest_per_key(
        labels.dropna(subset=[KEY, "topic"]), [KEY], ["label_id"]
    )
    data_role = (
        when(isnull("labelled_topic"), "unlabelled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    labelled = works.join(
        latest_labels.select(KEY, col("topic").alias("labelled_topic")), KEY, "left"
    )
    return labelled.withColumn("data_role", data_role)


def train(labelled: DataFrame) -> TopicModel | None:
    """Fit the model on the titles in the training split, or return ``None`` if it is empty."""
    examples = _with_terms(labelled.filter(col("data_role") == "train"))
    topic_stats = sorted(
        examples.groupBy("labelled_topic")
        .agg(count("*"), F.sum(size("terms")))
        .collect()
    )
    if not topic_stats:
        return None
    names, title_counts, term_counts = map(list, zip(*topic_stats, strict=True))
    by_topic = examples.select(
        "labelled_topic", explode("terms").alias("word")
    ).groupBy("word", "labelled_topic")
    counts = map_from_entries(collect_list(struct("labelled_topic", "count")))
    with ScratchSpace(labelled.sparkSession, "word-counts") as scratch:
        by_word = scratch.store(
            by_topic.count().groupBy("word").agg(counts.alias("counts"))
        )
        total_pseudocount = _SMOOTHING * by_word.count()
        likelihoods = zip_with(
            lit(names),
            lit([total + total_pseudocount for total in term_counts]),
            lambda name, total: (
                zeroifnull(try_element_at("counts", name)) + _SMOOTHING
            )
            / total,
        )
        vector = transform(
            likelihoods, lambda likelihood: rint(log(likelihood) / _UNIT)
        ).alias("vector")
        return TopicModel(
            list(map(Topic, names, title_counts)),
            materialize(by_word.select("word", vector), "likelihoods"),
        )


def predict(model: TopicModel | None, works: DataFrame) -> DataFrame:
    """Add ``predicted_topic`` and ``confidence``. ``works`` must have a title column and a unique key."""
    if model is None:
        return works.withColumns(
            {
                "predicted_topic": lit(None).cast("string"),
                "confidence": lit(None).cast("double"),
            }
        )
    terms = _with_terms(works).select(
        KEY, explode_outer("terms").alias("word"), lit(_UNIT).alias("weight")
    )
    log_likelihoods = vector_sum(
        terms.join(model.likelihoods, "word", "left"), [KEY], len(model.topics)
    )
    log_priors = lit([math.log(topic.titles) for topic in model.topics])
    scored = log_likelihoods.withColumn(
        "scores",
        zip_with("vector", log_priors, lambda likelihood, prior: likelihood + prior),
    )
    max_score = array_max("scores")
    best_position = array_position("scores", max_score).cast("int")
    predictions = scored.select(
        KEY,
        element_at(lit([topic.name for topic in model.topics]), best_position).alias(
            "predicted_topic"
        ),
        (
            1
            / aggregate(
                "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
            )
        ).alias("confidence"),
    )
    return works.join(predictions, KEY)


def load(spark: SparkSession, model_dir: str) -> TopicModel:
    """Load a model saved by ``train_and_classify``, for scoring later batches with ``predict``."""
    topics = [
        Topic(**topic)
        for topic in json.loads(Files(spark).read_text(join(model_dir, "topics.json")))
    ]
    return TopicModel(
        topics,
        spark.read.schema("word string, vector array<double>").parquet(
            join(model_dir, "likelihoods")
        ),
    )


def train_and_classify(
    works: DataFrame, labels: DataFrame, model_dir: str
) -> DataFrame:
    """Train the model, classify all works, and save the model and its holdout accuracy to a new directory."""
    spark = works.sparkSession
    with ScratchSpace(spark, "classifier") as scratch:
        labelled = scratch.store(with_labels(works.select(KEY, "title"), labels))
        model = train(labelled)
        classified = materialize(
            predict(model, labelled).drop("title"), "classified-works"
        )
    is_correct = (col("predicted_topic") == col("labelled_topic")).cast("double")
    test_df = classified.filter(col("data_role") == "test")
    metrics = test_df.agg(
        count("*").alias("held_out_works"), avg(is_correct).alias("accuracy")
    )
    run_concurrently(
        spark,
        lambda: model and model.save(model_dir),
        lambda: report_holdout_metrics(
            spark, model_dir, collect_single_record(metrics)
        ),
    )
    return classified


def _with_terms(works: DataFrame) -> DataFrame:
    return works.withColumn("terms", array_distinct(words("title")))
