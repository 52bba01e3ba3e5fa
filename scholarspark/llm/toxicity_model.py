"""Input features, training and inference for the GRU toxicity model.

Each word is represented by a word embedding, a character n-gram embedding, and the ``evidence`` scores of
the word, its prefixes and its suffixes. Training uses out-of-fold evidence to avoid label leakage, so the
network learns how reliable the evidence is on unseen texts.

A label does not say which part of a text is toxic, so both scoring and training use its highest-scoring window.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np

from scholarspark.llm import gru
from scholarspark.llm.evidence import (
    FOLDS,
    FeatureEvidence,
    LabelledTexts,
    compute_feature_evidence,
)
from scholarspark.llm.tasks import portions
from scholarspark.llm.word_windows import TokenizedTexts, mix_bits

HIDDEN_SIZE = 12
EMBEDDING_DIM = 4
BUCKETS = 1 << 15

_PASSES = 2
_STEPS_PER_PASS = 200
_WINDOWS_PER_STEP = 64
_RATE, _EMBEDDING_RATE = 0.02, 0.2
_WINDOWS_PER_BATCH = 512
_CHARS_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. Its size is bounded by the size of the training sample."""

    evidence: FeatureEvidence
    embeddings: np.ndarray
    weights: gru.Weights

    @classmethod
    def fit(cls, texts: Sequence[str], labels: Sequence[int], seed: int = 0) -> Self:
        """Fit on texts labelled 0 or 1. With no toxic examples, the model scores every text near 0."""
        rng = np.random.default_rng(seed)
        sample = []
        for label in (0, 1):
            unique_texts = _drop_near_duplicate_texts(
                [
                    text
                    for text, text_label in zip(texts, labels, strict=True)
                    if text_label == label
                ]
            )
            sample += (
                LabelledTexts(batch, label, fold)
                for fold in range(FOLDS)
                for batch in _batch_texts(unique_texts[fold::FOLDS])
            )
        full_evidence, out_of_fold = compute_feature_evidence(sample)
        weights = gru.initialize_weights(2 * EMBEDDING_DIM + 3, HIDDEN_SIZE, rng)
        model = cls(
            full_evidence, np.zeros((BUCKETS, EMBEDDING_DIM), np.float32), weights
        )
        if not any(batch.label for batch in sample):
            weights["output_bias"] -= 10
            return model
        optimizer_step = gru.make_adam_optimizer(weights)
        for epoch in range(_PASSES):
            examples = [
                model._worst_windows(batch, out_of_fold[batch.fold], epoch > 0)
                for batch in sample
            ]
            buckets, evidence, targets = map(
                np.concatenate, zip(*examples, strict=True)
            )
            for step in range(_STEPS_PER_PASS):
                lr_scale = 1 - (epoch + step / _STEPS_PER_PASS) / _PASSES
                indices = rng.integers(len(targets), size=_WINDOWS_PER_STEP)
                inputs = model._inputs(buckets[indices], evidence[indices]).swapaxes(
                    0, 1
                )
                gradients, d_inputs = gru.compute_gradients(
                    weights, inputs, targets[indices]
                )
                optimizer_step(gradients, _RATE * lr_scale)
                model._move_embeddings(
                    buckets[indices],
                    -_EMBEDDING_RATE * lr_scale * d_inputs.swapaxes(0, 1),
                )
        return model

    def score(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's maximum toxicity probability across all its windows, and its window count."""
        scores, window_counts = [], []
        for batch in _batch_texts(texts):
            tokens = TokenizedTexts.of(batch)
            windows, offsets = tokens.windows()
            inputs = self._inputs(
                _buckets(tokens.features), self.evidence.of(tokens.features)
            )
            scores += gru.sigmoid(
                np.maximum.reduceat(self._logits(inputs, windows), offsets).astype(
                    float
                )
            ).tolist()
            window_counts += np.diff(offsets, append=len(windows)).tolist()
        return np.array(scores), np.array(window_counts)

    def _inputs(self, buckets: np.ndarray, evidence: np.ndarray) -> np.ndarray:
        word, *affixes = (
            self.embeddings.take(column, axis=0)
            for column in np.moveaxis(buckets, -1, 0)
        )
        return np.concatenate([word, sum(affixes), evidence], axis=-1)

    def _move_embeddings(self, buckets: np.ndarray, delta: np.ndarray) -> None:
        np.add.at(self.embeddings, buckets[..., 0], delta[..., :EMBEDDING_DIM])
        np.add.at(
            self.embeddings,
            buckets[..., 1:],
            delta[..., None, EMBEDDING_DIM : 2 * EMBEDDING_DIM],
        )
        self.embeddings[0] = 0

    def _logits(self, inputs: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batches = np.split(
            windows, range(_WINDOWS_PER_BATCH, len(windows), _WINDOWS_PER_BATCH)
        )
        return np.concatenate(
            [
                gru.compute_logits(self.weights, inputs.take(batch.T, axis=0))
                for batch in batches
            ]
        )

    def _worst_windows(
        self, batch: LabelledTexts, fold_evidence: FeatureEvidence, use_logits: bool
    ) -> tuple[np.ndarray, ...]:
        """Return the buckets, evidence and label of each text's top window, ranked by evidence unless ``use_logits``."""
        tokens = TokenizedTexts.of(batch.texts)
        windows, offsets = tokens.windows()
        buckets = _buckets(tokens.features)
        evidence = fold_evidence.of(tokens.features)
        if use_logits:
            window_scores = self._logits(self._inputs(buckets, evidence), windows)
        else:
            window_scores = evidence.max(axis=1)[windows].max(axis=1)
        top_windows = windows[
            offsets
            + [scores.argmax() for scores in np.split(window_scores, offsets[1:])]
        ]
        return (
            buckets[top_windows],
            evidence[top_windows],
            np.full(len(top_windows), batch.label, np.float32),
        )


def _buckets(features: np.ndarray) -> np.ndarray:
    return (features & (BUCKETS - 1)).astype(np.uint16)


def _batch_texts(texts: Sequence[str]) -> list[Sequence[str]]:
    return [
        texts[start:end]
        for start, end in portions([len(text) + 1 for text in texts], _CHARS_PER_BATCH)
    ]


def _drop_near_duplicate_texts(texts: Sequence[str]) -> list[str]:
    """Drop near-duplicates of earlier texts using MinHash, since they would inflate the evidence of rare words."""
    seen_hashes, unique_texts = set(), []
    for batch in _batch_texts(texts):
        tokens = TokenizedTexts.of(batch)
        for text, (start, end) in zip(batch, pairwise(tokens.bounds), strict=True):
            word_hashes = np.pad(
                tokens.features[tokens.sequence[start:end], 0],
                (0, 3 if start == end else 2),
            )
            shingles = (
                mix_bits(mix_bits(word_hashes[:-2]) + word_hashes[1:-1])
                + word_hashes[2:]
            )
            signature = (
                mix_bits(shingles + np.arange(4, dtype=np.uint64)[:, None])
                .min(axis=1)
                .tolist()
            )
            if len(seen_hashes.intersection(signature)) < 2:
                unique_texts.append(text)
            seen_hashes.update(signature)
    return unique_texts
