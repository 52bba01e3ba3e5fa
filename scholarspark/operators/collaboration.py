"""Connected components and author centrality in the co-authorship graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    count,
    explode,
    lit,
    size,
    try_divide,
)

from scholarspark.operators.authors import with_distinct_authors
from scholarspark.operators.components import connected_components
from scholarspark.operators.frames import join_summary
from scholarspark.operators.network import WORKS_PER_PARTITION, AuthorshipGraph
from scholarspark.runtime.scratch import ScratchSpace, materialize

_CHECKPOINT_INTERVAL = 2


def components(works: DataFrame) -> DataFrame:
    """Return each author's connected component, named by its minimum author key, with author and paper counts.

    Linking a work's authors to its minimum author key connects them all with one edge per author.
    """
    teams = (
        with_distinct_authors(works)
        .filter(size("team") > 0)
        .select("team", array_min("team").alias("node"))
    )
    nodes = connected_components(
        teams.select(explode("team").alias("source"), col("node").alias("target"))
    )
    component_stats = (
        nodes.join(teams.groupBy("node").count(), "node", "left")
        .groupBy("leader")
        .agg(
            F.min("node").alias("component"),
            count("*").alias("component_persons"),
            F.sum("count").alias("component_papers"),
        )
    )
    return join_summary(
        nodes.withColumnRenamed("node", "person"), component_stats, ["leader"]
    ).drop("leader")


def influence_rank(
    works: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    works_per_partition: int = WORKS_PER_PARTITION,
) -> DataFrame:
    """Compute author PageRank, where each step moves from an author to one of their works to one of its authors.

    The scores sum to 1.
    """
    author_contribution = (col("score") / col("paper_count")).alias("share")
    work_contribution = avg("share").alias("share")
    score_aggs = [
        count("*").alias("paper_count"),
        (1 - damping + damping * F.sum("share")).alias("score"),
    ]
    with ScratchSpace(works.sparkSession, "influence") as scratch:
        graph = AuthorshipGraph(
            with_distinct_authors(works), scratch, works_per_partition
        )
        # Scores have a mean of 1 while iterating and are normalized by the author count at the end.
        scores = graph.persons.select("person", "paper_count", lit(1.0).alias("score"))
        for iteration in range(iterations):
            if iteration and iteration % _CHECKPOINT_INTERVAL == 0:
                scores = scratch.store(scores)
            work_shares = (
                graph.to_works(
                    scores.select("person", "paper_count", author_contribution)
                )
                .groupBy("work")
                .agg(work_contribution)
            )
            scores = graph.to_persons(work_shares).groupBy("person").agg(*score_aggs)
        named_scores = scores.join(graph.persons.select("person", "name"), "person")
        normalized_score = try_divide("score", lit(graph.persons.count())).alias(
            "score"
        )
        return materialize(
            named_scores.select(
                col("name").alias("person"), "paper_count", normalized_score
            ),
            "influence",
        )
