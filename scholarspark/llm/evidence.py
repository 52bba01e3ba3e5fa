"""Estimate from labelled texts how strongly words, prefixes and suffixes indicate toxicity.

A feature's evidence is the log-count ratio of toxic to clean texts containing it (Wang and Manning, "Baselines
and Bigrams", ACL 2012). Using it as a network input makes a few hundred labels enough for training.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scholarspark.llm.word_windows import PREFIXES, SUFFIXES, WHOLE, TokenizedTexts

FOLDS = 16

# A text counts once per distinct word with the feature, up to this limit, which gives stems more weight.
_MAX_FORMS = 3
# Down-weight a feature that occurs less than once per this many words, as happens by chance in long texts.
_INFORMATIVE_RATE = 200


class LabelledTexts(NamedTuple):
    """A batch of training texts with the same label and fold."""

    texts: Sequence[str]
    label: int
    fold: int


@dataclass(frozen=True)
class FeatureEvidence:
    """Features with positive evidence and their scores."""

    features: np.ndarray
    strengths: np.ndarray

    def of(self, features: np.ndarray) -> np.ndarray:
        """Return the word score and the highest prefix and suffix scores per row of ``TokenizedTexts.features``."""
        scores = np.append(self.strengths, np.float32(0))[
            _find_feature_indices(features.T.ravel(), self.features)
        ]
        max_scores = (
            scores.reshape(features.T.shape)[kind].max(axis=0)
            for kind in (WHOLE, PREFIXES, SUFFIXES)
        )
        return np.stack(list(max_scores), axis=1)


def compute_feature_evidence(
    sample: Sequence[LabelledTexts],
) -> tuple[FeatureEvidence, list[FeatureEvidence]]:
    """Compute evidence for the full sample and out-of-fold evidence for each fold.

    Features that occur in fewer than two toxic texts are ignored.
    """
    toxic_features = [
        _weighted_features(group.texts)[0] for group in sample if group.label
    ]
    features, doc_counts = np.unique(
        np.concatenate([np.zeros(0, np.uint64), *toxic_features]), return_counts=True
    )
    features = features[(doc_counts > 1) & (features != 0)]

    # Per fold and feature: weighted clean count, weighted toxic count, and number of toxic texts.
    fold_counts = np.zeros((FOLDS, 3, len(features)), np.float32)
    for group in sample:
        group_features, weights = _weighted_features(group.texts)
        indices = _find_feature_indices(group_features, features)
        fold_counts[group.fold, group.label] += np.bincount(
            indices, weights, len(features) + 1
        )[:-1]
        fold_counts[group.fold, 2] += (
            group.label * np.bincount(indices, minlength=len(features) + 1)[:-1]
        )

    def build_evidence(
        clean: np.ndarray, toxic: np.ndarray, toxic_doc_counts: np.ndarray
    ) -> FeatureEvidence:
        is_predictive = (toxic_doc_counts > 1) & (toxic > clean)
        return FeatureEvidence(
            features[is_predictive],
            np.log((toxic[is_predictive] + 1) / (clean[is_predictive] + 1)),
        )

    totals = fold_counts.sum(axis=0)
    return build_evidence(*totals), [
        build_evidence(*(totals - held_out)) for held_out in fold_counts
    ]


def _weighted_features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features and their weights, concatenated across texts."""
    tokenized = TokenizedTexts.of(texts)
    features = []
    weights = []
    for start, end in pairwise(tokenized.bounds):
        word_ids, counts = np.unique(tokenized.sequence[start:end], return_counts=True)
        dict_encoded = pa.array(
            tokenized.features[word_ids].ravel()
        ).dictionary_encode()
        indices = dict_encoded.indices.to_numpy()
        rate = (
            np.bincount(indices, counts.repeat(tokenized.features.shape[1]))
            * _INFORMATIVE_RATE
            / max(end - start, 1)
        )
        features.append(dict_encoded.dictionary.to_numpy())
        weights.append(np.minimum(np.bincount(indices).clip(max=_MAX_FORMS), rate))
    return np.concatenate(features), np.concatenate(weights)


def _find_feature_indices(queries: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the index of each query in ``features``, or ``len(features)`` if it is missing."""
    return pc.index_in(queries, pa.array(features)).fill_null(len(features)).to_numpy()
