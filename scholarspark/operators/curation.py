"""Reports for curating the topic dictionary: change impact, coverage gaps and accuracy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_union,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    inline,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from scholarspark.functions.numbers import sum_where
from scholarspark.functions.text import UNKNOWN, blank_to_null, bigrams, words
from scholarspark.operators.frames import union_by_name
from scholarspark.operators.gold import paper_totals, publication_year
from scholarspark.operators.tagging import Tagger


def change_impact(
    works: DataFrame, current_tagger: Tagger, draft_tagger: Tagger
) -> DataFrame:
    """Count the works and citations that each topic in either dictionary would gain or lose under the draft."""
    tagged_works = draft_tagger.tag(
        current_tagger.tag(works)
        .drop("matches")
        .withColumnRenamed("topics", "old_topics")
    )
    memberships = tagged_works.withColumn(
        "topic", explode(array_union("old_topics", "topics"))
    ).select(
        "topic",
        "citation_count",
        array_contains("old_topics", col("topic")).alias("before"),
        array_contains("topics", col("topic")).alias("after"),
    )
    all_topics = (
        union_by_name(current_tagger.dictionary, draft_tagger.dictionary)
        .select("topic")
        .dropna()
    )
    is_gained = col("after") & ~col("before")
    is_lost = col("before") & ~col("after")
    return (
        union_by_name(memberships, all_topics)
        .groupBy("topic")
        .agg(
            count_if("before").alias("papers_before"),
            count_if("after").alias("papers_after"),
            count_if(is_gained).alias("gained"),
            count_if(is_lost).alias("lost"),
            sum_where(is_gained, "citation_count").alias("gained_citations"),
            sum_where(is_lost, "citation_count").alias("lost_citations"),
        )
    )


def keyword_candidates(
    tagged_works: DataFrame, min_word_length: int = 4, min_papers: int = 3
) -> DataFrame:
    """Find frequent bigrams in titles that match no keyword."""
    phrases = array_distinct(bigrams(col("words"), min_word_length))
    return (
        tagged_works.select(
            words("title").alias("words"),
            "published_date",
            (size("matches") == 0).alias("unmatched"),
        )
        .select(explode(phrases).alias("phrase"), "published_date", "unmatched")
        .groupBy("phrase")
        .agg(
            count_if("unmatched").alias("unmatched_papers"),
            count("*").alias("all_papers"),
            (count_if("unmatched") / count("*")).alias("unmatched_share"),
            F.min("published_date").alias("first_published"),
        )
        .filter(col("unmatched_papers") >= min_papers)
    )


def subject_trends(tagged_works: DataFrame) -> DataFrame:
    """Count total and dictionary-matched papers per source-assigned subject and year.

    ``fractional_papers`` splits each work equally among its subjects, so it sums to the total number of works.
    """
    distinct_subjects = array_distinct(
        array_compact(transform("subjects", blank_to_null))
    )
    return (
        tagged_works.withColumn("subjects", distinct_subjects)
        .withColumn("share", 1 / greatest(size("subjects"), lit(1)))
        .withColumn("subject", explode_outer("subjects"))
        .groupBy(coalesce("subject", lit(UNKNOWN)).alias("subject"), publication_year())
        .agg(
            *paper_totals(),
            F.sum("share").alias("fractional_papers"),
            count_if(size("matches") > 0).alias("matched_papers"),
        )
    )


def dictionary_accuracy(labelled_works: DataFrame, tagger: Tagger) -> DataFrame:
    """Compute per-topic precision and recall on labelled works, using ``labelled_topic`` as ground truth.

    ``worst_keyword`` is the topic's keyword with the most false positives. Each work emits outcome records
    for its label, for each predicted topic and for each false-positive keyword.
    """
    label = col("labelled_topic")
    predicted_topics = col("topics")

    def make_outcome(kind: str, topic: Column, keyword: Column | None = None) -> Column:
        return struct(
            lit(kind).alias("kind"),
            topic.alias("topic"),
            lit(keyword).cast("string").alias("keyword"),
        )

    false_positives = F.filter(
        array_distinct("matches"), lambda match: match.topic != label
    )
    outcomes = concat(
        array(
            make_outcome("labelled", label),
            make_outcome(
                "agreed", when(array_contains(predicted_topics, label), label)
            ),
            make_outcome("untagged", when(size(predicted_topics) == 0, label)),
        ),
        transform(predicted_topics, lambda topic: make_outcome("tagged", topic)),
        transform(
            false_positives,
            lambda match: make_outcome("misled", match.topic, match.keyword),
        ),
    )
    outcome_counts = (
        tagger.tag(labelled_works)
        .select(inline(outcomes))
        .groupBy("kind", "topic", "keyword")
        .count()
    )
    kinds = ("labelled", "tagged", "agreed", "untagged")
    paper_counts = {kind: sum_where(col("kind") == kind, "count") for kind in kinds}
    top_false_positive = F.min(
        when(col("kind") == "misled", struct(-col("count"), "keyword"))
    )
    by_topic = (
        union_by_name(outcome_counts, tagger.dictionary.select("topic"))
        .filter(isnotnull("topic"))
        .groupBy("topic")
    )
    return by_topic.agg(
        *(paper_counts[kind].alias(f"{kind}_papers") for kind in kinds),
        try_divide(paper_counts["agreed"], paper_counts["tagged"]).alias(
            "tag_precision"
        ),
        try_divide(paper_counts["agreed"], paper_counts["labelled"]).alias(
            "tag_recall"
        ),
        top_false_positive["keyword"].alias("worst_keyword"),
    )
