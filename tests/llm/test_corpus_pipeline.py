"""Run the corpus pipeline stages in sequence and validate each one against its own input."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

import corpus_pipeline
from scholarspark.sources.tables import table_path
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    plain_bpe,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_mixing import reference_targets
from tests.llm.test_simhash import reference_groups
from tests.support import assert_same_rows, input_rows, collect_rows


def run_stages_separately(spark, docs, sf_dir: str, output_dir) -> list[list[dict]]:
    results, input_dtypes = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, sf_dir).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        results.append(collect_rows(docs))
    return results


def get_doc_ids(rows: list[dict]) -> set[int]:
    return {row["doc_id"] for row in rows}


def test_each_stage_produces_expected_output_for_sample_documents(
    spark, typical_dir, tmp_path
):
    docs = spark.read.parquet(table_path(typical_dir, "documents"))
    cleaned, filtered, deduped, mixed, encoded = run_stages_separately(
        spark, docs, typical_dir, tmp_path
    )

    labels = input_rows(typical_dir, "labels")
    assert not get_doc_ids(cleaned) & get_doc_ids(
        [row for row in labels if not row["quality"]]
    )
    assert all(
        row["n_chars"] == len(row["text"]) and "rights reserved" not in row["text"]
        for row in cleaned
    )

    non_toxic_ids, toxic_ids = (
        get_doc_ids(cleaned)
        & get_doc_ids([row for row in labels if row["toxic"] == label])
        for label in (0, 1)
    )
    assert len(toxic_ids & get_doc_ids(filtered)) <= 0.2 * len(toxic_ids)
    assert len(non_toxic_ids & get_doc_ids(filtered)) >= 0.97 * len(non_toxic_ids)

    assert sorted(row["doc_id"] for row in deduped) == sorted(
        {row["component_id"] for row in reference_groups(filtered)}
    )

    for source, target in reference_targets(deduped).items():
        max_words = max(
            len(split_words(row["text"])) for row in deduped if row["source"] == source
        )
        assert (
            abs(
                sum(
                    len(split_words(row["text"]))
                    for row in mixed
                    if row["source"] == source
                )
                - target
            )
            <= max_words / 2
        )

    expected = [
        {"doc_id": row["doc_id"], "ids": plain_bpe().encode_ordinary(row["text"])}
        for row in mixed
    ]
    assert_same_rows(expected, encoded)
    assert sorted(row["sequence"] for row in encoded) == list(range(len(mixed)))
    assert_same_rows(corpus_pipeline.run(spark, typical_dir), encoded)


def test_intermediate_outputs_are_deleted_once_consumed(
    spark, typical_dir, monkeypatch
):
    input_paths, existing_inputs = [], []

    def record_inputs(spark, docs, sf_dir):
        input_paths.append(Path(urlparse(docs.inputFiles()[0]).path))
        existing_inputs.append(
            [n for n, path in enumerate(input_paths) if path.exists()]
        )
        return docs.select("doc_id")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("observe", record_inputs)] * 4)
    assert_same_rows(
        corpus_pipeline.run(spark, typical_dir), input_rows(typical_dir, "documents")
    )
    assert existing_inputs == [[0], [0, 1], [0, 2], [0, 3]]
    assert [path.exists() for path in input_paths] == [True, False, False, False]


@pytest.mark.parametrize("rows", [make_edge_case_documents(), []], ids=["odd", "empty"])
@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, data_root, stage, rows
):
    docs = with_conflicting_columns(
        documents(spark, rows),
        "kept",
        "score",
        "identity",
        "size",
        "position",
        "positions",
        "file",
    )
    result = dict(corpus_pipeline.STAGES)[stage](
        spark, docs, str(data_root / "sf0.001")
    )
    if stage != "bpe_encoding":
        assert result.dtypes == docs.dtypes
    passthrough_values = {
        row[name] for row in collect_rows(result) for name in docs.columns[3:]
    }
    assert passthrough_values == ({"mine"} if rows else set())
