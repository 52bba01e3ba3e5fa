"""Test the predefined queries on empty or all-null tables with extra columns that conflict with output names."""

import pytest
from pyspark.sql.functions import lit

from scholarspark.llm import queries
from scholarspark.runtime.session import run_concurrently
from scholarspark.sources.tables import table_path
from tests.llm.support import with_conflicting_columns

CONFLICTING_COLUMNS = [
    "size",
    "target",
    "start",
    "shard",
    "slot",
    "score",
    "held_out",
    "n_tokens",
    "kept",
    "rank",
    "draw",
]
# Expected output row count of each query for three all-null input rows.
NULL_INPUT_ROW_COUNTS = {
    queries.source_mix: 3,
    queries.token_file_index: 3,
    queries.balanced_shards: 3,
    queries.toxicity_scores: 3,
    queries.simhash_groups: 3,
    queries.quality_verdicts: 3,
    queries.token_length_histogram: 1,
    queries.bpe_round_trip: 3,
    queries.nearest_embeddings: 0,
}


@pytest.mark.parametrize("rows", [0, 3])
def test_queries_handle_empty_and_all_null_tables(spark, typical_dir, tmp_path, rows):
    for name in ("documents", "labels", "embeddings"):
        schema = spark.read.parquet(table_path(typical_dir, name)).schema
        nulls_df = spark.range(rows).select(
            *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        with_conflicting_columns(nulls_df, *CONFLICTING_COLUMNS).write.parquet(
            table_path(str(tmp_path), name)
        )
    jobs = (
        lambda query=query: len(query(spark, str(tmp_path)).collect())
        for query in NULL_INPUT_ROW_COUNTS
    )
    assert run_concurrently(spark, *jobs) == [
        min(rows, expected) for expected in NULL_INPUT_ROW_COUNTS.values()
    ]
