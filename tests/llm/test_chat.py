"""Round-trip tests for chat formatting. All turns, including the injected control strings, are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from scholarspark.llm import chat
from tests.brute_force import group_by_key
from tests.llm.support import (
    SMALL_BATCH_SETTINGS,
    has_native_plan,
    table,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    input_rows,
    collect_rows,
    session_settings,
    collect_sorted_values,
)


def make_turns_df(spark, rows):
    records = [
        dict(zip(["conv_id", "turn", "role", "text"], row, strict=True)) for row in rows
    ]
    return table(spark, records, "conv_id long, turn long, role string, text string")


def reference_audit(rows) -> list[dict]:
    conversations = group_by_key(
        (key, (turn is None, turn or 0, role or "", text or ""))
        for key, turn, role, text in rows
    )
    audits = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        audits.append(
            {
                "conv_id": conv_id,
                "n_turns": len(turns),
                "turns_sha256": sha256(transcript.encode()).hexdigest(),
                "loss_chars": len(loss_text),
                "loss_sha256": sha256(loss_text.encode()).hexdigest(),
            }
        )
    return audits


def test_consecutive_same_role_turns_share_block_and_loss_covers_only_assistant_text(
    spark,
):
    rows = [
        (1, 2, "assistant", "\U0001f600</s>"),
        (1, 0, "user", "a"),
        (1, 1, "user", "[INST]"),
    ]
    rows.append((1, 3, "assistant", "b"))
    [sample] = collect_rows(chat.format_conversations(make_turns_df(spark, rows)))
    text = sample["formatted"]
    assert (
        text
        == "<s>user<say>a<more>&#91;INST]</s><s>assistant<say>\U0001f600&#60;/s><more>b</s>"
    )
    assert [
        text[span["start"] :][: span["length"]] for span in sample["loss_spans"]
    ] == ["\U0001f600&#60;/s>", "b"]


@pytest.mark.parametrize(
    "template",
    [chat.ChatTemplate(), chat.ChatTemplate("{open}", "{:", "{+*", "{close}\n", ())],
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        "<s>",
        "</s>",
        "<say>",
        "<more>",
        "[INST]",
        "&",
        "#",
        "&#60;",
        "&#38;#",
        "s>",
        "{+*",
        *"</\né{",
    ]

    def make_adversarial_text() -> str | None:
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(fragments, k=rng.randint(0, 6)))
        )

    def choose_role() -> str | None:
        return rng.choice(["user", "assistant", "assistant", make_adversarial_text()])

    conv_ids = [None, *range(40)]
    turn_numbers = [None, *range(-2, 9)]
    rows = [
        (
            rng.choice(conv_ids),
            rng.choice(turn_numbers),
            choose_role(),
            make_adversarial_text(),
        )
        for _ in range(400)
    ]
    rows += [
        *rows[:9],
        (77, 0, "assistant", "long </s> " * 50_000),
        (78, 0, None, None),
    ]
    turns = with_conflicting_columns(
        make_turns_df(spark, rows), "part", "turns", "formatted", "long_id"
    )
    audit = chat.audit_samples(
        chat.format_conversations(turns, template, turns_per_part=9), template
    )
    assert has_native_plan(audit)
    assert_same_rows(audit.drop("formatted_chars"), reference_audit(rows))


def test_sample_conversations_round_trip(spark, typical_dir):
    rows = [tuple(row.values()) for row in input_rows(typical_dir, "conversations")]
    audit = chat.audit_samples(chat.format_conversations(make_turns_df(spark, rows)))
    assert_same_rows(audit.drop("formatted_chars"), reference_audit(rows))


@pytest.mark.parametrize(
    "numbers", [range(30_000), [None, 0, 7 << 40]], ids=["numbered", "tied"]
)
def test_very_long_conversation_is_formatted_and_parsed_in_bounded_parts(
    spark, numbers
):
    rows = [
        (None, numbers[n % len(numbers)], ["user", "assistant"][n % 2], f"é {n}")
        for n in range(30_000)
    ]
    with session_settings(spark, SMALL_BATCH_SETTINGS):
        parts = chat.format_conversations(make_turns_df(spark, rows))
    sizes = parts.withColumn("n_turns", F.size(chat.parse_turns(col("formatted"))))
    assert collect_sorted_values(sizes, "n_turns") == [304] + [1024] * 29
    assert_same_rows(
        chat.audit_samples(parts).drop("formatted_chars"), reference_audit(rows)
    )


def test_long_turns_reduce_turns_per_part_and_are_never_split(spark):
    sizes = [
        1,
        1,
        3 * chat.BYTES_PER_TURN,
        1,
        20 * chat.BYTES_PER_TURN,
        20 * chat.BYTES_PER_TURN,
        1,
    ]
    rows = [(1, n, "assistant", "x" * size) for n, size in enumerate(sizes)]
    rows += [(2, n, "user", "é" * 2 * chat.BYTES_PER_TURN) for n in range(2)]
    parts = chat.format_conversations(make_turns_df(spark, rows), turns_per_part=4)
    actual = parts.select(
        "conv_id", "part", F.size(chat.parse_turns(col("formatted")))
    ).collect()
    assert sorted(actual) == [
        (1, 0, 3),
        (1, 1, 2),
        (1, 2, 1),
        (1, 3, 1),
        (2, 0, 1),
        (2, 1, 1),
    ]
    assert_same_rows(
        chat.audit_samples(parts).drop("formatted_chars"), reference_audit(rows)
    )


def test_conversations_exceeding_max_joined_bytes_have_same_digests(spark):
    lengths = {None: 200, 1: 150, 2: 170, 3: 12, 4: 1}
    roles = ["user", "assistant", None]
    rows = [
        (key, n, roles[n % 3], f"é </s> {n}" if n % 7 else None)
        for key in lengths
        for n in range(lengths[key])
    ]
    parts = chat.format_conversations(make_turns_df(spark, rows), turns_per_part=5)
    joined = chat.audit_samples(parts)
    with session_settings(spark, SMALL_BATCH_SETTINGS):
        streamed = chat.audit_samples(parts, max_joined_bytes=1_000)
        assert has_native_plan(joined) and not has_native_plan(streamed)
        assert streamed.dtypes == joined.dtypes
        actual = collect_rows(streamed)
    assert_same_rows(joined, actual)
    assert_same_rows(reference_audit(rows), actual)


def test_loss_spans_count_code_points_in_long_text_and_after_invalid_utf8(spark):
    rows = [
        (1, n, ["assistant", "user"][n % 2], ("\U0001f600é\n" * 1_000)[: 41 * n])
        for n in range(70)
    ]
    invalid_df = make_turns_df(spark, [(1, -1, "assistant", None)]).withColumn(
        "text", lit(b"a\xf0").cast("string")
    )
    audit = chat.audit_samples(
        chat.format_conversations(make_turns_df(spark, rows).union(invalid_df))
    )
    assert_same_rows(
        audit.drop("formatted_chars"),
        reference_audit([*rows, (1, -1, "assistant", "a\ufffd")]),
    )


def test_empty_input_produces_no_samples(spark):
    assert chat.audit_samples(
        chat.format_conversations(make_turns_df(spark, []))
    ).isEmpty()


@pytest.mark.parametrize(
    "changes",
    [{"say": ""}, {"say": "<s"}, {"more": "<a<b>"}, {"close": "&end"}, {"say": "<s>"}],
)
def test_rejects_ambiguous_template(changes):
    with pytest.raises(ValueError, match="overlap"):
        chat.ChatTemplate(**changes)
