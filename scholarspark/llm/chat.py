"""Format conversations for supervised training using only Spark expressions.

Each conversation's turns are collected as structs and sorted, consecutive turns with the same role are
merged into a block, and the blocks are concatenated:

    <s>user<say>first question<more>an afterthought</s><s>assistant<say>the answer</s>

Control strings in roles and texts are escaped, so a text cannot inject a turn and ``parse_turns``
recovers every turn exactly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    floor,
    isnull,
    least,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from scholarspark.llm.digests import sha256_of_parts
from scholarspark.llm.hot_groups import add_group_row_numbers, split_hot_keys
from scholarspark.operators.frames import (
    broadcast_if_small,
    join_summary,
    union_by_name,
)
from scholarspark.runtime.scratch import materialize

TURNS_PER_PART = 1024
# A turn takes one slot in a part per this many bytes, so parts with long turns hold fewer of them.
BYTES_PER_TURN = 8 << 10
# Maximum size of a conversation whose parts the audit concatenates into a single value.
MAX_JOINED_BYTES = 32 << 20

_BLOCKS_SCHEMA = "array<struct<role:string,texts:array<string>>>"
_PAGE_CHARS = 1024
_DIGEST_COLUMNS = {"transcript": "turns_sha256", "trained": "loss_sha256"}


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that open a block, end its role, separate its turns and close it, plus others to escape."""

    open: str = "<s>"
    say: str = "<say>"
    more: str = "<more>"
    close: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        controls = self._controls()
        first_chars = {control[:1] for control in controls}
        tail_chars = set("".join(control[1:] for control in controls))
        has_prefix_conflict = sum(
            a.startswith(b) for a in controls for b in controls
        ) > len(controls)
        if (
            has_prefix_conflict
            or first_chars & (tail_chars | set("&#;0123456789"))
            or "&" in tail_chars
        ):
            raise ValueError(
                "control strings must not be able to overlap each other or an escape"
            )

    def escape(self, text: Column) -> Column:
        """Escape each control string's first character as a numeric reference: ``</s>`` becomes ``&#60;/s>``."""
        for plain, escaped in self._escapes():
            text = replace(text, lit(plain), lit(escaped))
        return text

    def unescape(self, text: Column) -> Column:
        for plain, escaped in reversed(self._escapes()):
            text = replace(text, lit(escaped), lit(plain))
        return text

    def _controls(self) -> tuple[str, ...]:
        return self.open, self.say, self.more, self.close, *self.reserved

    def _escapes(self) -> list[tuple[str, str]]:
        return [
            (plain, f"&#{ord(plain[0])};{plain[1:]}")
            for plain in ("&#", *self._controls())
        ]


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build training samples ``(conv_id, part, formatted, loss_spans)`` from ``(conv_id, turn, role, text)`` rows.

    A part has at most ``turns_per_part`` consecutive turns and, excluding its last turn, at most
    ``turns_per_part * BYTES_PER_TURN`` bytes of text. Oversized conversations are therefore distributed across
    rows and tasks, while all others have only part 0. Turns are never split. ``loss_spans`` locates the texts of
    ``trained_roles`` in ``formatted``, using zero-based code point offsets. Empty input produces no samples.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text, and
    duplicate rows count as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    role, text = (
        make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)
        for name in ("role", "text")
    )
    df = turns_df.select(
        "conv_id",
        struct(isnull("turn").alias("unnumbered"), "turn", role, text).alias("turn"),
    )
    parts_df = (
        _assign_parts(df, turns_per_part)
        .groupBy("conv_id", "part")
        .agg(collect_list("turn").alias("turns"))
    )
    blocks_df = parts_df.withColumn(
        "blocks", _merge_consecutive_turns(sort_array("turns"), template)
    )

    def render_block(block: Column) -> Column:
        content = array_join(block.texts, template.more)
        return concat(
            lit(template.open),
            block.role,
            lit(template.say),
            content,
            lit(template.close),
        )

    formatted = array_join(transform("blocks", render_block), "").alias("formatted")
    layout_df = blocks_df.withColumn(
        "layout", _text_layout(col("blocks"), template, trained_roles)
    )
    return layout_df.select(
        "conv_id",
        "part",
        formatted,
        _loss_spans(col("layout"), template).alias("loss_spans"),
    )


def parse_turns(formatted: Column, template: ChatTemplate = DEFAULT_TEMPLATE) -> Column:
    """Parse formatted text into an array of ``(role, text)`` structs, one per turn."""

    def split_on(text: Column, delimiter: str) -> Column:
        return split(
            text, "".join(f"\\x{{{ord(character):x}}}" for character in delimiter)
        )

    def parse_block(role_and_content: Column) -> Column:
        role = template.unescape(
            substr(role_and_content[0], lit(len(template.open) + 1))
        ).alias("role")
        texts = split_on(role_and_content[1], template.more)
        return transform(
            texts, lambda text: struct(role, template.unescape(text).alias("text"))
        )

    blocks = transform(
        array_remove(split_on(formatted, template.close), ""),
        lambda x: split_on(x, template.say),
    )
    return flatten(transform(blocks, parse_block))


def extract_loss_text(
    formatted: Column, loss_spans: Column, template: ChatTemplate = DEFAULT_TEMPLATE
) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated.

    ``substr`` scans code points from the start of its input, so the text is split into fixed-size pages and each
    span is extracted from only the pages that contain it.
    """

    def extract_spans(pages: Column) -> Column:
        def extract_span(span: Column) -> Column:
            first_page, n_full_pages = (
                floor(chars / _PAGE_CHARS).cast("int")
                for chars in (span.start, span.length)
            )
            page_text = array_join(F.slice(pages, first_page + 1, n_full_pages + 2), "")
            return template.unescape(
                substr(page_text, span.start % _PAGE_CHARS + 1, span.length)
            )

        return array_join(transform(loss_spans, extract_span), "")

    # Bind the pages to a lambda argument so they are computed once rather than per span.
    page_array = regexp_extract_all(formatted, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return transform(array(page_array), extract_spans)[0]


def audit_samples(
    df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    max_joined_bytes: int = MAX_JOINED_BYTES,
) -> DataFrame:
    """Compute per-conversation counts and digests from only the samples' formatted text and loss masks.

    Each part is parsed independently. The few multipart conversations are then concatenated if they fit within
    ``max_joined_bytes``. Only larger ones need Python, which computes the same digests incrementally.
    """
    multipart_ids_df = (
        df.filter(col("part") > 0).select(col("conv_id").alias("long_id")).distinct()
    )
    if multipart_ids_df.isEmpty():
        return _hash_conversations(_parse_samples(df, template))

    multipart_ids_df, condition = broadcast_if_small(multipart_ids_df), col(
        "conv_id"
    ).eqNullSafe(col("long_id"))
    single_df, multipart_df = (
        _parse_samples(df.join(multipart_ids_df, condition, how), template)
        for how in ("anti", "semi")
    )
    multipart_df = materialize(multipart_df, "chat-parts")
    small_df, large_df = split_hot_keys(
        multipart_df, col("conv_id"), max_joined_bytes, octet_length("transcript")
    )

    totals = [
        F.sum(name).alias(name) for name in ("n_turns", "loss_chars", "formatted_chars")
    ]
    sorted_parts = sort_array(collect_list(struct("part", *_DIGEST_COLUMNS)))
    full_texts = (
        array_join(sorted_parts[name], "").alias(name) for name in _DIGEST_COLUMNS
    )
    audit_df = _hash_conversations(
        union_by_name(single_df, small_df.groupBy("conv_id").agg(*totals, *full_texts))
    )
    if large_df is None:
        return audit_df
    digests_df = sha256_of_parts(
        large_df, "conv_id", "part", list(_DIGEST_COLUMNS)
    ).withColumnsRenamed(_DIGEST_COLUMNS)
    return audit_df.unionByName(
        join_summary(digests_df, large_df.groupBy("conv_id").agg(*totals), ["conv_id"])
    )


def _parse_samples(samples_df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each part's counts, its ``transcript`` of roles and texts, and its ``trained`` text."""
    formatted = col("formatted")
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parsed = {
        "turns": parse_turns(formatted, template),
        "trained": extract_loss_text(formatted, col("loss_spans"), template),
    }
    return samples_df.withColumns(parsed).select(
        "conv_id",
        "part",
        size("turns").cast("long").alias("n_turns"),
        array_join(lines, "").alias("transcript"),
        length("trained").cast("long").alias("loss_chars"),
        "trained",
        length(formatted).cast("long").alias("formatted_chars"),
    )


def _hash_conversations(conversations_df: DataFrame) -> DataFrame:
    digests = {name: sha2(name, 256) for name in _DIGEST_COLUMNS}
    return (
        conversations_df.drop("part")
        .withColumns(digests)
        .withColumnsRenamed(_DIGEST_COLUMNS)
    )


def _assign_parts(df: DataFrame, turns_per_part: int) -> DataFrame:
    slots = least(
        floor(octet_length("turn.text") / BYTES_PER_TURN) + 1, lit(turns_per_part)
    )
    short_df, long_df = split_hot_keys(df, col("conv_id"), turns_per_part, slots)
    short_df = short_df.withColumn("part", lit(0).cast("long"))
    if long_df is None:
        return short_df
    indexed_df = add_group_row_numbers(
        long_df.orderBy("conv_id", "turn"), "conv_id", slots
    )
    return short_df.unionByName(
        indexed_df.withColumn("part", floor(col("number") / turns_per_part)).drop(
            "number"
        )
    )


def _merge_consecutive_turns(turns: Column, template: ChatTemplate) -> Column:
    """Merge sorted turns into one block per run of the same role, escaping roles and texts."""

    def to_block(turn: Column) -> Column:
        return struct(
            template.escape(turn.role).alias("role"),
            array(template.escape(turn.text)).alias("texts"),
        )

    def merge_or_append(blocks: Column, block: Column) -> Column:
        last = try_element_at(blocks, lit(-1))
        extended_block = struct(
            block.role.alias("role"), concat(last.texts, block.texts).alias("texts")
        )
        merged = concat(F.slice(blocks, 1, size(blocks) - 1), array(extended_block))
        return when(last.role == block.role, merged).otherwise(
            concat(blocks, array(block))
        )

    return aggregate(
        transform(turns, to_block), array().cast(_BLOCKS_SCHEMA), merge_or_append
    )


def _text_layout(
    blocks: Column, template: ChatTemplate, trained_roles: Sequence[str]
) -> Column:
    """Return each turn's ``gap`` (markup length since the previous text), text ``length`` and ``trained`` flag."""

    def get_block_layout(block: Column) -> Column:
        header_length = length(block.role) + len(
            template.close + template.open + template.say
        )
        is_trained = (
            template.unescape(block.role).isin(list(trained_roles)).alias("trained")
        )

        def get_turn_layout(text: Column, index: Column) -> Column:
            gap = when(index == 0, header_length).otherwise(len(template.more))
            return struct(gap.alias("gap"), length(text).alias("length"), is_trained)

        return transform(block.texts, get_turn_layout)

    return flatten(transform(blocks, get_block_layout))


def _loss_spans(layout: Column, template: ChatTemplate) -> Column:
    def append_end_offset(acc: Column, turn: Column) -> Column:
        return concat(acc, array(element_at(acc, -1) + turn.gap + turn.length))

    def build_span(turn: Column, previous_end: Column) -> Column:
        return when(
            turn.trained,
            struct(
                (previous_end + turn.gap).alias("start"), turn.length.alias("length")
            ),
        )

    # The first gap includes a closing delimiter although no block precedes it, so start at a negative offset.
    end_offsets = aggregate(layout, array(lit(-len(template.close))), append_end_offset)
    return array_compact(zip_with(layout, end_offsets, build_span))
