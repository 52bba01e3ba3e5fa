"""Queries for keyword matches in titles, topic trends and dictionary curation."""

from pyspark.sql import DataFrame, SparkSession

from scholarspark.models.topic_classifier import with_labels
from scholarspark.operators import curation, topics
from scholarspark.operators.tagging import Tagger
from scholarspark.plans.maintenance import store_dictionary
from scholarspark.queries.common import (
    AS_OF_DATE,
    load_current_tagger,
    export_dictionary_csv,
    create_warehouse,
    read_tagged_works,
    read_valid_works,
)
from scholarspark.sources.catalog import DICTIONARY
from scholarspark.sources.tables import read_table


def topic_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the topic dictionary from CSV and return the stored table."""
    warehouse = create_warehouse(spark, sf_dir)
    store_dictionary(warehouse, export_dictionary_csv(spark, sf_dir))
    return warehouse.read(DICTIONARY)


def topic_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every dictionary keyword matched in each valid work's title."""
    return topics.topic_matches(read_tagged_works(spark, sf_dir))


def topic_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly paper and citation counts for each topic matched in titles."""
    return topics.topic_trends(read_tagged_works(spark, sf_dir))


def topic_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a gap-filled monthly series per topic, with rolling 12-month totals and their growth."""
    return topics.topic_growth(
        read_valid_works(spark, sf_dir), read_tagged_works(spark, sf_dir)
    )


def topic_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how often topics co-occur in titles relative to chance."""
    return topics.topic_cooccurrence(
        read_valid_works(spark, sf_dir), read_tagged_works(spark, sf_dir)
    )


def top_cited_by_topic(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most cited papers per topic and publication year."""
    return topics.top_cited(read_tagged_works(spark, sf_dir))


def publication_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast the reporting year's monthly papers per topic from the prior two years' trend, alongside actuals."""
    return topics.publication_forecast(
        read_tagged_works(spark, sf_dir), AS_OF_DATE.year
    )


def dictionary_change_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the works each topic would gain and lose if the draft replaced the current dictionary."""
    draft_tagger = Tagger(read_table(spark, sf_dir, "draft_keywords"))
    return curation.change_impact(
        read_valid_works(spark, sf_dir),
        load_current_tagger(spark, sf_dir),
        draft_tagger,
    )


def dictionary_accuracy(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate each topic's keywords against curated labels and find the keyword with the most false positives."""
    labelled_works = with_labels(
        read_valid_works(spark, sf_dir), read_table(spark, sf_dir, "topic_labels")
    )
    return curation.dictionary_accuracy(
        labelled_works.dropna(subset=["labelled_topic"]),
        load_current_tagger(spark, sf_dir),
    )


def keyword_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest keywords from recurring bigrams in titles with no dictionary match."""
    return curation.keyword_candidates(read_tagged_works(spark, sf_dir))


def subject_trends(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return paper counts, citations and dictionary coverage per source-assigned subject and year."""
    return curation.subject_trends(read_tagged_works(spark, sf_dir))
