"""Rule-based quality filtering: remove non-prose lines, then reject documents that lost too much content.

A word is a run of characters other than ASCII whitespace, and lines end at line feeds. Each document is
evaluated independently and in full, so no shuffle is needed.
"""

import re
from collections import Counter
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from scholarspark.llm.columns import unpack_with_text, pack_except_text
from scholarspark.llm.tasks import map_column

# Characters counted in ``n_symbols``, and the wider set used to detect noisy lines.
SYMBOLS = b"#*$%&|<>"
_NOISE_SYMBOLS = SYMBOLS + b"!?^~={}"
# Punctuation that ends a sentence or introduces a clause, in several scripts.
_SENTENCE_PUNCTUATION = re.compile("[.!?:;…。！？।؟]")
# Standalone tokens that separate menu or breadcrumb entries.
_SEPARATORS = frozenset(mark.encode() for mark in "| || > >> :: » › • · →".split())
# Lines that consist only of a web page UI control.
_UI_CONTROL_PATTERN = re.compile(
    r"\W*(home|menu|search|share|log ?(in|out)|sign (in|up)|read more|click here|back to top"
    r"|skip to (main )?content|(next|previous)( page)?|page \d+ of \d+)\W*",
    re.IGNORECASE,
)
# Phrases found in legal notices, consent banners and placeholder text.
_LEGAL_NOTICE_PATTERN = re.compile(
    r"all rights reserved|licen[sc]ed under|released under .{0,40}licen[sc]e|copyright (©|\(c\)|\d{4})|© ?\d{4}"
    r"|(privacy|cookie) policy|uses? cookies|terms of (use|service)|enable javascript|lorem ipsum"
)
_MAX_UI_CONTROL_BYTES = 40
_WHITESPACE_AND_CONTINUATION_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))

_RESULT_SCHEMA = (
    "n_words bigint, n_repeat_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,"
    " navigation_lines bigint, boilerplate_lines bigint, punctuation_lines bigint, removed_chars bigint,"
    " clean_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules."""

    max_separator_share: float = 0.2
    max_notice_words: int = 25
    max_noise_share: float = 0.15
    max_fragment_words: int = 3
    max_removed_percent: int = 30
    min_words: int = 50
    max_repeat_percent: int = 50

    def broken_by(self, line: bytes) -> str | None:
        """Return the first rule that a UTF-8 line violates, or ``None``. Blank lines always pass.

        ``navigation``: a UI control, or a menu whose two or more separators make up too many of its words.
        ``boilerplate``: a short line containing a boilerplate phrase.
        ``punctuation``: too high a share of noise symbols, or a short fragment without sentence punctuation.
        """
        words = line.split()
        if not words:
            return None
        n_separators = (
            0
            if _SEPARATORS.isdisjoint(words)
            else sum(map(_SEPARATORS.__contains__, words))
        )
        if n_separators > max(1, self.max_separator_share * len(words)):
            return "navigation"
        if len(line) <= _MAX_UI_CONTROL_BYTES and _UI_CONTROL_PATTERN.fullmatch(
            line.decode()
        ):
            return "navigation"
        if len(words) <= self.max_notice_words and _LEGAL_NOTICE_PATTERN.search(
            line.decode().lower()
        ):
            return "boilerplate"
        n_noise_symbols = _count_occurrences(line, _NOISE_SYMBOLS)
        if (
            n_noise_symbols > 2
            and n_noise_symbols > self.max_noise_share * _count_word_chars(line)
        ):
            return "punctuation"
        if len(words) <= self.max_fragment_words and not _SENTENCE_PUNCTUATION.search(
            line.decode()
        ):
            return "punctuation"
        return None


DEFAULT_RULES = QualityRules()


def assess_quality(
    docs_df: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Replace ``text`` with ``clean_text``, the lines that pass every rule, and add quality metrics and flags.

    The metrics describe the original text: ``n_words``; ``word_chars``, the code points in words;
    ``n_symbols``; ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the
    words covered by trigrams that occur more than once. ``<rule>_lines`` counts the lines removed by each rule,
    and ``removed_chars`` counts their word characters.

    ``base_failed`` flags documents that are too short or too repetitive. A document is ``kept`` unless that flag
    is set or too many of its word characters were removed. Null text is treated as empty and fails as too short.
    """

    def compute_metrics(texts: pa.StringArray) -> list:
        cleaning_results = (
            _clean_lines(text, rules) for text in texts.cast(pa.binary()).to_pylist()
        )
        return [*_count_words(texts), *zip(*cleaning_results, strict=True)]

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    exceeds_removal_limit = 100 * col(
        "removed_chars"
    ) > rules.max_removed_percent * col("word_chars")
    metrics_df = map_column(
        docs_df, "text", compute_metrics, _RESULT_SCHEMA, keep=False
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~(base_failed | exceeds_removal_limit)}
    )


def clean_documents(
    docs_df: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the documents that pass ``assess_quality``, with their original columns and cleaned ``text``."""
    return unpack_with_text(
        assess_quality(pack_except_text(docs_df), rules).filter("kept"),
        col("clean_text"),
    )


class _CleaningResult(NamedTuple):
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    navigation_lines: int
    boilerplate_lines: int
    punctuation_lines: int
    removed_chars: int
    clean_text: bytes


def _clean_lines(text: bytes, rules: QualityRules) -> _CleaningResult:
    lines = text.split(b"\n")
    violations = [rules.broken_by(line) for line in lines]
    clean_text = b"\n".join(
        [
            line
            for line, violation in zip(lines, violations, strict=True)
            if not violation
        ]
    )
    non_blank_lines = [line for line in lines if line.strip()]
    violation_counts = Counter(violations)
    word_chars = _count_word_chars(text)
    return _CleaningResult(
        word_chars=word_chars,
        n_symbols=_count_occurrences(text, SYMBOLS),
        n_dup_lines=len(non_blank_lines) - len(set(non_blank_lines)),
        navigation_lines=violation_counts["navigation"],
        boilerplate_lines=violation_counts["boilerplate"],
        punctuation_lines=violation_counts["punctuation"],
        removed_chars=word_chars - _count_word_chars(clean_text),
        clean_text=clean_text,
    )


def _count_occurrences(text: bytes, characters: bytes) -> int:
    return len(text) - len(text.translate(None, characters))


def _count_word_chars(text: bytes) -> int:
    """Count the code points in words by excluding whitespace and UTF-8 continuation bytes."""
    return len(text.translate(None, _WHITESPACE_AND_CONTINUATION_BYTES))


def _count_words(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and the number of its words covered by trigrams repeated within it."""
    tokens = pc.ascii_split_whitespace(texts)
    is_non_empty = pc.not_equal(tokens.flatten(), "")
    text_ids = pc.list_parent_indices(tokens).filter(is_non_empty).to_numpy()
    word_ids = (
        tokens.flatten().filter(is_non_empty).dictionary_encode().indices.to_numpy()
    )

    def encode_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return (
            pa.array(first.astype(np.int64) << 32 | second)
            .dictionary_encode()
            .indices.to_numpy()
        )

    # Dictionary-encoding one pair at a time gives exact trigram ids, whereas hashes could collide.
    trigram_ids = encode_pairs(
        encode_pairs(encode_pairs(text_ids[:-2], word_ids[:-2]), word_ids[1:-1]),
        word_ids[2:],
    )
    valid_starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    repeat_starts = valid_starts[
        np.bincount(trigram_ids[valid_starts])[trigram_ids[valid_starts]] > 1
    ]
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[repeat_starts] = is_repeated[repeat_starts + 1] = is_repeated[
        repeat_starts + 2
    ] = True
    return np.bincount(text_ids, minlength=len(texts)), np.bincount(
        text_ids[is_repeated], minlength=len(texts)
    )
