"""Edge-case documents and reference encoders for the corpus operator tests. All texts are synthetic."""

import random
import re
from collections.abc import Sequence
from contextlib import redirect_stdout
from functools import cache
from io import StringIO

import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from scholarspark.llm import bpe
from scholarspark.llm.chunks import SPLIT_PATTERN, resolve_vocabulary_path
from scholarspark.llm.tokenizing import DEFAULT_TOKENIZER
from scholarspark.runtime.records import from_records

# Settings that spread even a few rows across many tasks and Arrow batches.
SMALL_BATCH_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "a b c",
    "it's we'LL don't 'tis x'd''s",
    "no\u00a0break \u00a0 thin\u2009 \u3000 wide\x85 next\x1c \x00nul",
    "İstanbul ÉCOLE Straße ΣΟΦΟΣ e\u0301",
    "日本語のテキスト。\U0001f600\U0001f600 ٣٤٥",
    "<|endoftext|> 12345 3.14!!!  \n\n  end \r\n",
    "a" * 5001,
    " " * 301 + "x",
    "same line.\nsame line.\n\n \n \nsame line.\r\nsame line.",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    syllables = "ka lo mi ren tu sha vel or in é ba du".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]) + "." for start in range(0, num_words, 12)
    )


def make_edge_case_documents() -> list[dict]:
    """Build typical, edge-case and very long documents, with null sources and ids and a duplicate id and row."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 60 + 7 * seed) for seed in range(30)),
        generate_text(99, 70_000),
    ]
    sources = ["web", "web", "books", None, "", "Zine"]
    rows = [
        {"doc_id": 3 * n - 9, "text": text, "source": sources[n % 6]}
        for n, text in enumerate(texts)
    ]
    null_id_row = {"doc_id": None, "text": generate_text(78, 90), "source": "web"}
    return [*rows, rows[20], rows[21] | {"text": generate_text(77, 80)}, null_id_row]


def table(spark, rows: Sequence[dict], schema: str) -> DataFrame:
    return from_records(spark, rows, StructType.fromDDL(schema))


def documents(spark, rows: Sequence[dict]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string, source string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns and others whose names are keywords or need quoting, all set to ``mine``."""
    return df.withColumns(
        dict.fromkeys(["row", "a.b", "odd `name", *names], lit("mine"))
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def has_native_plan(df: DataFrame) -> bool:
    return not re.search(
        "Python|Pandas|MapInArrow|Cartesian|NestedLoop", get_query_plan(df)
    )


@cache
def plain_tokenizer(name: str = DEFAULT_TOKENIZER) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def plain_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    return plain_tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def plain_bpe() -> tiktoken.Encoding:
    ranks = bpe.read_ranks(bpe.DEFAULT_RANKS)
    return tiktoken.Encoding(
        "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
