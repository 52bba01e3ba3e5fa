"""Test token files and token counts against unchunked, per-document encoding with the tokenizers library."""

import math
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pyarrow.orc
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id, unhex

from scholarspark.llm import chunks, queries, token_counts, token_files
from scholarspark.llm.tokenizing import TextTokenizer
from tests.llm.support import (
    SMALL_BATCH_SETTINGS,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    plain_ids,
    plain_tokenizer,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    input_rows,
    collect_rows,
    session_settings,
    collect_sorted_values,
)

EDGE_CASE_CHARACTERS = (
    "  \n\n\t\r'stdLl1.é\x85\xa0\x1c\x00\u1680\u2003\u2028\u3000あ’\U0001f600"
)


def test_chunked_encoding_matches_full_text_encoding():
    encode = TextTokenizer(plain_tokenizer().to_str()).encode
    assert isinstance(encode, chunks.ChunkedEncoder)

    @settings(max_examples=500, deadline=None)
    @given(st.lists(st.text(EDGE_CASE_CHARACTERS, max_size=25) | st.text(), max_size=6))
    def check(texts):
        assert encode(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
            map(plain_ids, texts)
        )

    check()


def test_full_chunk_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(chunks, "MEMORY_BYTES", 500)
    encode = TextTokenizer(plain_tokenizer().to_str()).encode
    for text in (generate_text(seed, 200) for seed in range(5)):
        assert encode(pa.array([text])).to_pylist() == [plain_ids(text)]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    encode = TextTokenizer(plain_tokenizer("word_bpe_49k.json").to_str()).encode
    texts = EDGE_CASE_TEXTS[1:]
    assert encode(pa.array(texts)).to_pylist() == [
        plain_ids(text, "word_bpe_49k.json") for text in texts
    ]


def test_token_file_index_matches_reference(spark, typical_dir):
    expected, start = [], 0
    for row in sorted(
        input_rows(typical_dir, "documents"), key=lambda row: row["doc_id"]
    ):
        ids = [*plain_ids(row["text"]), 0]
        checksum = zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        expected.append(
            {
                "doc_id": row["doc_id"],
                "start": start,
                "n_tokens": len(ids),
                "ids_crc32": checksum,
            }
        )
        start += len(ids)
    with session_settings(spark, SMALL_BATCH_SETTINGS):
        assert (
            collect_rows(queries.token_file_index(spark, typical_dir).orderBy("doc_id"))
            == expected
        )


def test_edge_case_documents_are_written_in_order_with_contiguous_offsets(
    spark, tmp_path
):
    rows = make_edge_case_documents()
    with session_settings(spark, SMALL_BATCH_SETTINGS):
        token_files.write_token_files(
            with_conflicting_columns(documents(spark, rows), "ids", "shard", "tie"),
            str(tmp_path),
        )
    stored_rows = collect_rows(
        token_files.read_token_files(spark, str(tmp_path)).orderBy("start")
    )
    assert [row["doc_id"] for row in stored_rows] == [
        *sorted(row["doc_id"] for row in rows[:-1]),
        None,
    ]
    assert [row["start"] for row in stored_rows] == [
        0,
        *accumulate(len(row["ids"]) for row in stored_rows[:-1]),
    ]
    assert_same_rows(
        [
            {"doc_id": row["doc_id"], "ids": [*plain_ids(row["text"]), 0]}
            for row in rows
        ],
        stored_rows,
    )


def test_heavily_duplicated_row_is_split_across_files(spark, tmp_path):
    docs = spark.range(3000).selectExpr("greatest(id, 2000) AS doc_id", "'a' AS text")
    with session_settings(spark, SMALL_BATCH_SETTINGS):
        token_files.write_token_files(docs, str(tmp_path))
    assert (
        max(
            collect_sorted_values(
                token_files.read_manifest(spark, str(tmp_path)), "documents"
            )
        )
        <= 600
    )
    stored_rows = collect_sorted_values(
        token_files.read_token_files(spark, str(tmp_path)), "doc_id", "start"
    )
    assert stored_rows == [(max(n, 2000), 2 * n) for n in range(3000)]


def test_stripes_are_read_in_parallel_and_bloom_filters_skip_row_groups(
    spark, tmp_path
):
    docs = spark.range(0, 80_000, 2).selectExpr(
        "id AS doc_id", "md5(string(id)) AS text"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        token_files.write_token_files(docs, str(tmp_path), stripe_bytes=1 << 16)
    [path] = tmp_path.glob("tokens/*.orc")
    assert pyarrow.orc.ORCFile(path).nstripes > 2
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200000"}):
        partition_counts_df = (
            token_files.read_token_files(spark, str(tmp_path))
            .groupBy(spark_partition_id())
            .count()
        )
        counts = collect_sorted_values(partition_counts_df, "count")
    assert len(counts) > 2
    assert sum(counts) == 40_000

    def count_scanned_and_matched_rows(doc_id: int) -> tuple[int, int]:
        lookup_df = token_files.read_token_files(spark, str(tmp_path), [doc_id])
        match_count = len(lookup_df.collect())
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value(), match_count

    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert count_scanned_and_matched_rows(2_500) == (1000, 1)
        assert count_scanned_and_matched_rows(2_501) == (0, 0)


def test_histogram_statistics_match_raw_lengths(spark):
    lengths = sorted(len(plain_ids(row["text"])) for row in make_edge_case_documents())
    histogram_df = token_counts.length_histogram(
        with_conflicting_columns(
            documents(spark, make_edge_case_documents()), "n_tokens", "n_docs"
        )
    )
    expected = [
        {
            "n_tokens": length,
            "n_docs": lengths.count(length),
            "docs_at_least": sum(other >= length for other in lengths),
            "tokens_at_least": sum(other for other in lengths if other >= length),
            "quantile": sum(other <= length for other in lengths) / len(lengths),
            "truncated_tokens": sum(min(other, length) for other in lengths),
            "total_docs": len(lengths),
            "total_tokens": sum(lengths),
        }
        for length in set(lengths)
    ]
    assert_same_rows(expected, histogram_df)
    quantiles = [0.0, 0.25, 0.5, 0.99, 1.0]
    limits = [0, 1, lengths[20], 1000, 1 << 40]
    assert sorted(
        collect_sorted_values(
            token_counts.length_quantiles(histogram_df, quantiles), "share", "n_tokens"
        )
    ) == [
        (quantile, lengths[max(math.ceil(quantile * len(lengths)), 1) - 1])
        for quantile in quantiles
    ]
    assert collect_sorted_values(
        token_counts.truncated_totals(histogram_df, limits),
        "context_limit",
        "cut_docs",
        "kept_tokens",
    ) == [
        (
            limit,
            sum(length > limit for length in lengths),
            sum(min(length, limit) for length in lengths),
        )
        for limit in limits
    ]


def test_token_length_histogram_matches_reference(spark, typical_dir):
    counts = collect_sorted_values(
        queries.token_length_histogram(spark, typical_dir), "n_tokens", "n_docs"
    )
    expected = sorted(
        len(plain_ids(row["text"])) for row in input_rows(typical_dir, "documents")
    )
    assert [length for length, count in counts for _ in range(count)] == expected


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("61ff62")).cast("string").alias("TEXT")
    )
    assert collect_sorted_values(
        token_counts.count_tokens(invalid_utf8_df), "n_tokens"
    ) == [len(plain_ids("a\ufffdb"))]


def test_empty_input_produces_no_tokens(spark, tmp_path):
    token_files.write_token_files(documents(spark, []), str(tmp_path))
    assert token_files.compute_token_checksums(
        token_files.read_token_files(spark, str(tmp_path))
    ).isEmpty()
    assert token_counts.length_histogram(documents(spark, [])).isEmpty()
