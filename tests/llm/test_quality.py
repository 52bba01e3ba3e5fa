"""Test line rules on synthetic examples, and quality metrics against a pure-Python reference."""

import random
from collections import Counter

import pytest

from scholarspark.llm import quality, queries
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    get_query_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_same_rows,
    input_rows,
    collect_rows,
    collect_sorted_values,
)

NAVIGATION_MENU = "Home | News | Sport | Weather | Contact"


def plain_measures(row: dict) -> dict:
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


@pytest.mark.parametrize(
    ("line", "rule"),
    [
        (NAVIGATION_MENU, "navigation"),
        ("Shop » Garden » Tools", "navigation"),
        ("  Back to top ↑", "navigation"),
        ("Copyright © 2021 Harbour Press. All rights reserved.", "boilerplate"),
        ("This site uses cookies.", "boilerplate"),
        ("BUY!! NOW!! CHEAP!!", "punctuation"),
        ("win### big$$$ today.", "punctuation"),
        ("posted in misc", "punctuation"),
        ("", None),
        ("No!", None),
        ("Is 3 > 2? It is, and so is 4 > 3, as the table on this page shows.", None),
        ("日本語の文です。", None),
        ("a line that a hard wrap has cut in the middle of a", None),
        (
            "The court read the terms of use "
            + "and weighed them again " * 6
            + "before it ruled.",
            None,
        ),
    ],
)
def test_line_rules(line, rule):
    assert quality.QualityRules().broken_by(line.encode()) == rule


def test_edge_case_metrics_match_reference(spark):
    rng = random.Random(3)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "#\n", "é\t"], k=length))
        for length in range(120)
    ]
    rows = make_edge_case_documents() + [
        {"doc_id": 1000 + n, "text": text} for n, text in enumerate(repetitive_texts)
    ]
    assessed_df = quality.assess_quality(
        with_conflicting_columns(documents(spark, rows), "kept", "N_WORDS")
    )
    assert_same_rows(
        [plain_measures(row) | {"a.b": "mine"} for row in rows], assessed_df
    )
    assert assessed_df.filter("base_failed AND kept").isEmpty()
    assert "Exchange" not in get_query_plan(assessed_df)


def test_removes_bad_lines_and_drops_documents_over_removal_threshold(spark):
    body = generate_text(1, 96)
    texts = [
        body,
        f"{NAVIGATION_MENU}\n{body}\nAll rights reserved.",
        body + "".join(f"\nn{n} | o{n} | p{n}" for n in range(60)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [{"doc_id": n, "text": text} for n, text in enumerate(texts)]),
        "kept",
    )
    cleaned_df = quality.clean_documents(docs)
    assert cleaned_df.columns == docs.columns
    assert collect_sorted_values(cleaned_df, "doc_id", "text", "kept") == [
        (0, body, "mine"),
        (1, body, "mine"),
    ]


def test_thresholds_are_exclusive(spark):
    rules = quality.QualityRules(min_words=4, max_removed_percent=50)
    texts = ["a b cd.\nvwxyz", "a b cd.\nuvwxyz", "a b c."]
    assessed_df = quality.assess_quality(
        documents(spark, [{"doc_id": n, "text": t} for n, t in enumerate(texts)]), rules
    )
    assert collect_sorted_values(assessed_df, "doc_id", "kept") == [
        (0, True),
        (1, False),
        (2, False),
    ]


def test_quality_verdicts_match_labels(spark, typical_dir):
    verdicts = collect_rows(queries.quality_verdicts(spark, typical_dir))
    assert_same_rows(
        list(map(plain_measures, input_rows(typical_dir, "documents"))), verdicts
    )
    labels = {
        row["doc_id"]: row["quality"] for row in input_rows(typical_dir, "labels")
    }
    eval_rows = [
        row for row in verdicts if row["doc_id"] in labels and row["n_words"] >= 50
    ]
    assert sum(row["kept"] == labels[row["doc_id"]] for row in eval_rows) >= 0.99 * len(
        eval_rows
    )


def test_empty_input_returns_no_rows(spark):
    assert quality.clean_documents(documents(spark, [])).isEmpty()
