"""Community detection: find groups of authors who publish with each other far more than with outsiders.

Runs label propagation on the author-work graph (Raghavan, Albert and Kumara, 2007): each work takes the
most voted label among its authors, and each author the most voted among their works. A community that is
strongly linked to a larger neighbour is then merged into it. Both rules use only a community's own edges, so
communities do not get coarser as the dataset grows (the resolution limit of modularity maximization).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    inline,
    least,
    log2,
    row_number,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from scholarspark.operators.authors import person_works, with_distinct_authors
from scholarspark.operators.frames import join_summary
from scholarspark.operators.network import WORKS_PER_PARTITION, AuthorshipGraph
from scholarspark.runtime.scratch import ScratchSpace, materialize
from scholarspark.schemas import KEY

# Vote weight grows logarithmically with paper count and decays on this scale, since a name on very many
# papers is probably shared by many people. At full weight it would collapse everyone into one community.
_TYPICAL_WORKS_PER_AUTHOR = 100
# Votes are scaled to integers by this factor so that sums and ties do not depend on row order.
_VOTE_SCALE = 1_000_000


def assign_communities(
    works: DataFrame,
    merge_threshold: float = 0.1,
    works_per_partition: int = WORKS_PER_PARTITION,
) -> DataFrame:
    """Assign each ``person`` with a co-author to a ``community``, named by its minimum author key.

    The result is independent of row order and partitioning: ties go to the label that originated at the
    more prolific author. Propagation runs until no label changes. Convergence is guaranteed because each change
    either increases the total weight of edges with matching labels, or preserves it and lowers a label.
    """
    with ScratchSpace(works.sparkSession, "communities") as scratch:
        graph = AuthorshipGraph(
            with_distinct_authors(works).filter(size("team") > 1),
            scratch,
            works_per_partition,
        )
        labels = graph.persons.select(
            "person", "paper_count", col("person").alias("label")
        )
        seen_checksums = set()
        while (checksum := _checksum(labels)) not in seen_checksums:
            seen_checksums.add(checksum)
            labels = scratch.store(_propagate_labels(graph, labels))

        merged_labels = scratch.store(
            labels.join(
                _find_community_merges(graph, labels, merge_threshold, scratch),
                "label",
                "left",
            )
            .join(graph.persons.select("person", "name"), "person")
            .select("name", coalesce("into", "label").alias("label"))
        )
        community_names = merged_labels.groupBy("label").agg(
            F.min("name").alias("community")
        )
        members = join_summary(merged_labels, community_names, ["label"]).select(
            col("name").alias("person"), "community"
        )
        return materialize(members, "communities")


def _checksum(labels: DataFrame) -> int | None:
    return labels.agg(bit_xor(xxhash64("person", "label"))).first()[0]


def _aggregate_votes_by_work(graph: AuthorshipGraph, labels: DataFrame) -> DataFrame:
    """Compute the total (``votes``) and maximum (``strongest``) author vote weight per work and label."""
    paper_count = col("paper_count")
    vote_weight = ceil(
        _VOTE_SCALE
        * log2(1 + paper_count)
        / (1 + (paper_count / _TYPICAL_WORKS_PER_AUTHOR) ** 2)
    )
    grouped_votes = graph.to_works(labels.withColumn("vote", vote_weight)).groupBy(
        "work", "label"
    )
    return grouped_votes.agg(
        F.sum("vote").alias("votes"), F.max("vote").alias("strongest")
    )


def _propagate_labels(graph: AuthorshipGraph, labels: DataFrame) -> DataFrame:
    """Run one label propagation iteration: update work labels, then author labels."""
    # A work's weight represents an author's co-authors, so a work shared only with a hub counts for little.
    weight = least(F.max("strongest"), F.sum("votes") - F.max("strongest"))
    work_labels = (
        _aggregate_votes_by_work(graph, labels)
        .groupBy("work")
        .agg(_most_voted_label("label"), weight.alias("weight"))
    )
    return (
        graph.to_persons(work_labels)
        .groupBy("person", "label")
        .agg(count("*").alias("papers"), F.sum("weight").alias("votes"))
        .groupBy("person")
        .agg(F.sum("papers").alias("paper_count"), _most_voted_label("label"))
    )


def _most_voted_label(label_col: str) -> Column:
    """Return the label with the most votes, breaking ties by lowest label."""
    return F.min(struct(-col("votes"), label_col))[label_col].alias(label_col)


def _find_community_merges(
    graph: AuthorshipGraph,
    labels: DataFrame,
    merge_threshold: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Map each ``label`` to a larger community (``into``) with at least ``merge_threshold`` of its edge weight, if any.

    An edge connects an author's label to the label of one of their works, weighted by the author's vote.
    """
    votes_desc_window = Window.partitionBy("work").orderBy(desc("votes"), "label")
    symmetric_edges = array(
        struct("label", "into"),
        struct(col("into").alias("label"), col("label").alias("into")),
    )
    edges = scratch.store(
        _aggregate_votes_by_work(graph, labels)
        .withColumn("into", first("label").over(votes_desc_window))
        .select(inline(symmetric_edges), "votes")
        .groupBy("label", "into")
        .agg(F.sum("votes").alias("votes"))
    )

    volumes = edges.groupBy("label").agg(F.sum("votes").alias("volume"))
    merge_candidates = scratch.store(
        join_summary(edges, volumes, ["label"])
        .filter(col("votes") >= merge_threshold * col("volume"))
        .transform(join_summary, volumes.toDF("into", "into_volume"), ["into"])
        .filter("into_volume > volume OR (into_volume = volume AND `into` < label)")
        .groupBy("label")
        .agg(_most_voted_label("into"))
    )
    # Skip targets that are merge candidates themselves, so merges cannot chain distant communities together.
    return merge_candidates.join(
        merge_candidates.select(col("label").alias("into")), "into", "left_anti"
    )


def describe_communities(
    tagged_works: DataFrame, members: DataFrame, top_n: int = 3
) -> DataFrame:
    """Enrich members with their community's author count, paper count, cohesion and top topics.

    ``internal_share`` is the share of a member's co-authors in the same community, averaged over authorships.
    """
    member_count = col("inside")
    team_size = col("team_size")
    papers = materialize(
        person_works(tagged_works)
        .join(members, "person")
        .groupBy("community", KEY, team_size, "topics")
        .agg(count("*").alias("inside"))
        .drop(KEY),
        "community-papers",
    )
    internal_share = F.sum(
        try_divide(member_count * (member_count - 1), team_size - 1)
    ) / F.sum(when(team_size > 1, member_count))
    cohesion = papers.groupBy("community").agg(
        count("*").alias("community_papers"), internal_share.alias("internal_share")
    )
    profiles = (
        members.groupBy("community")
        .agg(count("*").alias("community_persons"))
        .join(cohesion, "community")
        .join(_top_topics(papers, top_n), "community", "left")
        .withColumn("leading_topics", coalesce("leading_topics", array()))
    )
    return join_summary(members, profiles, ["community"])


def _top_topics(papers: DataFrame, top_n: int) -> DataFrame:
    rank_window = Window.partitionBy("community").orderBy(desc("count"), "topic")
    return (
        papers.select("community", explode("topics").alias("topic"))
        .groupBy("community", "topic")
        .count()
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .groupBy("community")
        .agg(
            sort_array(collect_list(struct("place", "topic")))["topic"].alias(
                "leading_topics"
            )
        )
    )
