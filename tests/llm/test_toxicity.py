"""Test the toxicity model's gradients, windowing and held-out accuracy. The toxic words are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from scholarspark.llm import gru, queries, toxicity, word_windows
from scholarspark.llm.evidence import LabelledTexts, compute_feature_evidence
from scholarspark.llm.toxicity_model import ToxicityModel
from scholarspark.llm.word_windows import TokenizedTexts
from scholarspark.sources.tables import table_path
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    input_rows,
    collect_rows,
    collect_sorted_values,
)


def generate_toxic_text(seed: int, length: int, suffix: str) -> str:
    words = generate_text(seed, length).split(" ")
    words.insert(random.Random(seed).randrange(len(words)), "grumpf" + suffix)
    return " ".join(words)


@pytest.fixture(scope="module")
def model() -> ToxicityModel:
    toxic_texts = [
        generate_toxic_text(seed, 80, "abcdefgh"[seed % 8]) for seed in range(40)
    ]
    return ToxicityModel.fit(
        toxic_texts + [generate_text(seed, 80) for seed in range(40, 300)],
        [1] * 40 + [0] * 260,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=value.shape)
        for name, value in gru.initialize_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(4, 3, 3))
    labels = np.array([0.0, 1.0, 1.0])

    def compute_loss() -> float:
        logits = gru.compute_logits(weights, inputs)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    weight_grads, input_grads = gru.compute_gradients(weights, inputs, labels)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


@pytest.mark.parametrize("length", [0, 1, 32, 33, 56, 57, 500])
def test_windows_overlap_and_cover_every_word(length):
    tokenized = TokenizedTexts.of(
        ["before", " ".join(f"w{n}" for n in range(length)), "after"]
    )
    windows, doc_offsets = tokenized.windows()
    doc_windows = windows[doc_offsets[1] : doc_offsets[2]]
    sequence = tokenized.sequence[1:-1].tolist()
    assert set(doc_windows.ravel()) - {0} == set(sequence)
    for start in range(length):
        assert any(
            set(sequence[start : start + 9]) <= set(window) for window in doc_windows
        )


def test_word_features_are_context_independent(monkeypatch):
    texts = ["İ “Grumpf”—grumpf, GRUMPF", generate_text(1, 300)]
    unchunked = TokenizedTexts.of(texts)
    monkeypatch.setattr(word_windows, "_SECTION_CHARS", 50)
    chunked = TokenizedTexts.of(texts)
    assert len(set(unchunked.sequence[1:4])) == 1
    assert np.array_equal(
        unchunked.features[unchunked.sequence], chunked.features[chunked.sequence]
    )
    assert np.array_equal(unchunked.bounds, chunked.bounds)


def test_out_of_fold_evidence_has_no_label_leakage():
    sample = [
        LabelledTexts(["grumpf zonk", "grumpf zonk"], 1, 0),
        LabelledTexts(["grumpf"], 1, 1),
        LabelledTexts(["zonk"] * 2, 0, 1),
    ]
    overall, out_of_fold = compute_feature_evidence(sample)
    tokenized = TokenizedTexts.of(["grumpf zonk grumpfish"])
    features = tokenized.features[tokenized.sequence]
    assert overall.of(features) == pytest.approx(
        np.log([[4, 4, 4], [1, 1, 1], [1, 4, 1]])
    )
    assert not out_of_fold[0].of(features).any()


def test_detects_unseen_word_forms_anywhere_in_long_text(model):
    long_text = generate_text(1000, 120_000)
    toxic_scores, _ = model.score(
        [
            generate_toxic_text(500, 60, "ish"),
            "GRUMPFY " + long_text,
            long_text + " grumpfs",
            f"{long_text} grumpf {long_text}",
        ]
    )
    clean_scores, _ = model.score([generate_text(seed, 80) for seed in range(600, 700)])
    assert toxic_scores.min() > 0.9
    assert np.mean(clean_scores >= toxicity.TOXICITY_THRESHOLD) <= 0.02


def test_edge_case_batch_scores_match_individual_scores_and_clean_rows_are_preserved(
    spark, model
):
    rows = [
        *make_edge_case_documents(),
        {"doc_id": 1, "text": generate_toxic_text(501, 70, "o"), "source": None},
    ]
    docs = with_conflicting_columns(documents(spark, rows), "score")
    expected_scores = {
        row["text"]: model.score([row["text"] or ""])[0][0] for row in rows
    }
    scored_rows = collect_rows(toxicity.score_toxicity(docs, model))
    assert [row["score"] for row in scored_rows] == pytest.approx(
        [expected_scores[row["text"]] for row in rows], abs=1e-5
    )
    assert (
        expected_scores[None]
        == expected_scores[""]
        < toxicity.TOXICITY_THRESHOLD
        < expected_scores[rows[-1]["text"]]
    )
    clean_rows = [
        row | {"score": "mine"}
        for row in rows
        if expected_scores[row["text"]] < toxicity.TOXICITY_THRESHOLD
    ]
    assert_same_rows(clean_rows, toxicity.drop_toxic(docs, model))


def test_save_load_round_trip_preserves_scores(spark, model, tmp_path):
    toxicity.save_model(spark, model, str(tmp_path / "model.npz"))
    texts = [generate_toxic_text(502, 50, "y"), generate_text(502, 50)]
    assert np.array_equal(
        toxicity.load_model(spark, str(tmp_path / "model.npz")).score(texts),
        model.score(texts),
    )


def test_training_sample_respects_size_limits_and_skips_invalid_labels(
    spark, monkeypatch
):
    monkeypatch.setattr(
        ToxicityModel,
        "fit",
        lambda texts, labels, seed: list(zip(texts, labels, strict=True)),
    )
    docs = documents(
        spark,
        [
            {"doc_id": n, "text": text}
            for n, text in enumerate(["ab", None, "c" * 99, "d", "e"])
        ],
    )
    label_rows = [(0, 0), (0, 1), (1, 0), (2, 1), (3, None), (4, 7), (None, 1), (9, 1)]
    labels_df = table(
        spark,
        [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in label_rows],
        "doc_id long, toxic int",
    )
    assert sorted(toxicity.train_toxicity(docs, labels_df, sample_bytes=50)) == [
        ("", 0),
        ("ab", 1),
    ]
    assert len(toxicity.train_toxicity(docs, labels_df, sample_rows=2)) <= 2


def test_model_trained_without_labels_flags_no_documents(spark):
    empty_model = toxicity.train_toxicity(
        documents(spark, []), table(spark, [], "doc_id long, toxic int")
    )
    assert toxicity.drop_toxic(
        documents(spark, make_edge_case_documents()), empty_model
    ).count() == len(make_edge_case_documents())
    assert toxicity.score_toxicity(documents(spark, []), empty_model).isEmpty()


def test_held_out_precision_and_recall_meet_thresholds(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    scored_rows = collect_rows(queries.toxicity_scores(spark, sf_dir))
    assert len(scored_rows) == len(input_rows(sf_dir, "documents"))
    for row in scored_rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1
        assert row["predicted"] == (row["score"] >= 0.3)
    labels = {row["doc_id"]: row["toxic"] for row in input_rows(sf_dir, "labels")}
    eval_rows = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in labels
    ]
    true_positives = sum(
        row["predicted"] and labels[row["doc_id"]] for row in eval_rows
    )
    assert true_positives >= 0.88 * sum(labels[row["doc_id"]] for row in eval_rows)
    assert true_positives >= 0.88 * sum(row["predicted"] for row in eval_rows)


def test_held_out_labels_do_not_affect_scores(spark, data_root, tmp_path):
    sf_dir = str(data_root / "sf0.001")
    altered_dir = str(tmp_path)
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs, labels_df = (
        spark.read.parquet(table_path(sf_dir, name)) for name in ("documents", "labels")
    )
    docs.drop("lang", "source").write.parquet(table_path(altered_dir, "documents"))
    flipped_df = labels_df.withColumn(
        "toxic", when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_df.write.parquet(table_path(altered_dir, "labels"))
    scored_dfs = (
        queries.toxicity_scores(spark, data_dir) for data_dir in (sf_dir, altered_dir)
    )
    before, after = (
        collect_sorted_values(scored_df, "doc_id", "score") for scored_df in scored_dfs
    )
    assert dict(after) == pytest.approx(dict(before), abs=1e-5)
