"""Evaluate the trained models on held-out works."""

import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lit,
    sequence,
    transform,
    when,
)

from scholarspark.models import citedness, themes, topic_classifier
from scholarspark.models.holdout import is_held_out
from scholarspark.queries import learning
from scholarspark.queries.common import read_valid_works
from scholarspark.schemas import KEY
from scholarspark.sources.tables import read_table
from tests import brute_force as bf
from tests.support import (
    TODAY,
    assert_same_rows,
    run_with_schema_check,
    make_input_df,
    input_rows,
    on_every_input,
    collect_rows,
    run_sql_as_rows,
    make_silver_works,
    collect_sorted_values,
    work,
)


def held_out(key: str) -> bool:
    return bf.md5(key)[0] in "0123"


def get_latest_labels(sf_dir: str) -> dict[str, str]:
    labels = sorted(input_rows(sf_dir, "topic_labels"), key=lambda row: row["label_id"])
    return {row[KEY]: row["topic"] for row in labels if row["topic"] is not None}


@on_every_input
def test_every_work_is_assigned_a_split_and_a_topic_seen_in_training(spark, sf_dir):
    actual = collect_rows(
        run_with_schema_check(learning.topic_classifier, spark, sf_dir)
    )
    labels = get_latest_labels(sf_dir)
    titles = {
        row[KEY]: row["title"].lower()
        for row in run_sql_as_rows("silver_works", sf_dir)
    }
    assert sorted(row[KEY] for row in actual) == sorted(titles)
    training_topics = {
        row["labelled_topic"] for row in actual if row["data_role"] == "train"
    }
    for row in actual:
        split = (
            "unlabelled"
            if row[KEY] not in labels
            else "test" if held_out(row[KEY]) else "train"
        )
        assert (row["labelled_topic"], row["data_role"]) == (
            labels.get(row[KEY]),
            split,
        )
        assert row["predicted_topic"] in training_topics
        assert 0 <= row["confidence"] <= 1
    assert len({(titles[row[KEY]], row["predicted_topic"]) for row in actual}) == len(
        set(titles.values())
    )


@pytest.mark.parametrize(
    ("scale", "least_accuracy"), [("sf0.01", 0.45), ("sf0.1", 0.75)]
)
def test_classifier_meets_min_accuracy_reports_it_and_can_be_reloaded(
    spark, data_root, tmp_path, scale, least_accuracy
):
    sf_dir = str(data_root / scale)
    works = read_valid_works(spark, sf_dir)
    predictions = collect_rows(
        topic_classifier.train_and_classify(
            works, read_table(spark, sf_dir, "topic_labels"), str(tmp_path)
        )
    )
    accuracy = mean(
        row["predicted_topic"] == row["labelled_topic"]
        for row in predictions
        if row["data_role"] == "test"
    )
    assert accuracy >= least_accuracy
    assert json.loads((tmp_path / "quality.json").read_text())[
        "accuracy"
    ] == pytest.approx(accuracy)
    reloaded_predictions = topic_classifier.predict(
        topic_classifier.load(spark, str(tmp_path)), works
    )
    assert_same_rows(
        reloaded_predictions.select(KEY, "predicted_topic", "confidence"), predictions
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, odd_dir):
    works = read_valid_works(spark, odd_dir)
    labels = read_table(spark, odd_dir, "topic_labels")
    altered_labels = labels.withColumn(
        "topic", when(is_held_out(), "Leaked").otherwise(col("topic"))
    )
    models = [
        topic_classifier.train(topic_classifier.with_labels(works, df))
        for df in (labels, altered_labels)
    ]
    assert_same_rows(
        *(
            topic_classifier.predict(model, works.select(KEY, "title"))
            for model in models
        )
    )


def test_classifier_trains_with_single_topic_and_empty_vocabulary(spark):
    key = next(name for name in "abcdef" if not held_out(name))
    works = make_silver_works(spark, [work(key, title="???")])
    labels = make_input_df(
        spark, "topic_labels", [{"label_id": 1, KEY: key, "topic": "Only"}]
    )
    model = topic_classifier.train(topic_classifier.with_labels(works, labels))
    assert collect_sorted_values(
        topic_classifier.predict(model, works), "predicted_topic", "confidence"
    ) == [("Only", 1.0)]


@on_every_input
def test_every_work_has_a_cited_probability(spark, sf_dir):
    actual = collect_rows(
        run_with_schema_check(learning.cited_work_predictor, spark, sf_dir)
    )
    assert all(0 <= row.pop("cited_probability") <= 1 for row in actual)
    works = run_sql_as_rows("silver_works", sf_dir)
    assert_same_rows(
        actual,
        [
            row
            | {"is_cited": row["citation_count"] > 0, "held_out": held_out(row[KEY])}
            for row in works
        ],
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_citedness_auc_and_calibration_meet_thresholds_and_are_reported(
    spark, data_root, tmp_path, scale
):
    predictions = citedness.train_and_predict(
        read_valid_works(spark, str(data_root / scale)), TODAY, str(tmp_path)
    )
    scores = bf.group_by_key(
        collect_sorted_values(
            predictions.filter("held_out"), "is_cited", "cited_probability"
        )
    )
    cited, uncited = scores[True], scores[False]
    auc = mean(
        bisect_left(uncited, score) + bisect_right(uncited, score) for score in cited
    ) / (2 * len(uncited))
    calibration_gap = (sum(cited + uncited) - len(cited)) / len(cited + uncited)
    assert auc >= 0.72
    assert abs(calibration_gap) <= 0.08
    reported = json.loads((tmp_path / "quality.json").read_text())
    assert (reported["auc"], reported["calibration_gap"]) == pytest.approx(
        (auc, calibration_gap), abs=1e-3
    )


def test_held_out_citations_do_not_leak_into_probabilities(spark, odd_dir):
    works = read_valid_works(spark, odd_dir)
    altered_works = works.withColumn(
        "citation_count", when(is_held_out(), 99).otherwise(col("citation_count"))
    )
    datasets = [citedness.build_examples(df, TODAY) for df in (works, altered_works)]
    assert_same_rows(
        *(
            citedness.predict(citedness.train(df), df).drop("is_cited")
            for df in datasets
        )
    )


@pytest.mark.parametrize("citations", [0, 4])
def test_citedness_handles_single_class_training_data(spark, citations):
    examples = citedness.build_examples(
        make_silver_works(
            spark, [work(str(n), citation_count=citations) for n in range(12)]
        ),
        TODAY,
    )
    assert set(
        collect_sorted_values(
            citedness.predict(citedness.train(examples), examples), "cited_probability"
        )
    ) == {min(citations, 1)}


@on_every_input
def test_theme_shares_cover_all_works_in_each_month(spark, sf_dir):
    actual = collect_rows(
        run_with_schema_check(learning.semantic_topic_model, spark, sf_dir)
    )
    monthly_totals = {
        row["publication_month"]: row["paper_count"]
        for row in run_sql_as_rows("papers_by_month", sf_dir)
    }
    counts_by_month = bf.group_by_key(
        (row["publication_month"], row["paper_count"]) for row in actual
    )
    assert {
        month: sum(counts) for month, counts in counts_by_month.items()
    } == monthly_totals
    for row in actual:
        assert row["paper_share"] == pytest.approx(
            row["paper_count"] / monthly_totals[row["publication_month"]]
        )
        assert bool(row["theme_words"]) == (row["theme_id"] != themes.NO_THEME)


def test_unsupervised_themes_meet_min_purity_against_curated_labels(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    works = read_valid_works(spark, sf_dir)
    labels = get_latest_labels(sf_dir)
    assignments = collect_sorted_values(
        themes.learn_themes(works).assign(works), "theme_id", KEY
    )
    topics_by_theme = bf.group_by_key(
        (theme_id, labels[key]) for theme_id, key in assignments if key in labels
    )
    purity = sum(
        max(Counter(topics).values()) for topics in topics_by_theme.values()
    ) / sum(map(len, topics_by_theme.values()))
    assert purity >= 0.6


def test_small_theme_of_rare_words_is_detected_in_large_vocabulary(spark):
    rng = random.Random(2)
    true_themes = [
        theme
        for theme, title_count in enumerate([5_400] * 7 + [2_000])
        for _ in range(title_count)
    ]
    rows = [
        work(
            f"{theme}/{n}",
            title=" ".join(f"t{theme}w{word}" for word in rng.sample(range(440), 8)),
        )
        for n, theme in enumerate(true_themes)
    ]
    works = make_silver_works(spark, rows)
    model = themes.learn_themes(works)
    assert model.weights.count() == 8 * 440
    clusters = bf.group_by_key(
        (theme_id, key[0])
        for theme_id, key in collect_sorted_values(model.assign(works), "theme_id", KEY)
    )
    assert themes.NO_THEME not in clusters
    assert all(len(set(true_labels)) == 1 for true_labels in clusters.values())


def test_classifier_vocabulary_has_no_size_or_frequency_cutoff(spark):
    long_title = array_join(
        transform(sequence(lit(1), lit(900)), lambda n: concat_ws("x", "id", n)), " "
    )
    columns = {
        KEY: col("id").cast("string"),
        "labelled_topic": (col("id") % 2).cast("string"),
        "title": long_title,
    }
    labelled = spark.range(300).withColumns(columns | {"data_role": lit("train")})
    model = topic_classifier.train(labelled)
    assert model.likelihoods.count() == 270_000
    single_word_predictions = topic_classifier.predict(
        model, labelled.withColumn("title", concat_ws("x", "id", lit(900)))
    )
    assert single_word_predictions.filter("predicted_topic != labelled_topic").isEmpty()
