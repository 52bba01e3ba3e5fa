"""Author metrics and co-authorship graph queries."""

from pyspark.sql import DataFrame, SparkSession

from scholarspark.operators import authors, collaboration, communities, pairs
from scholarspark.operators.silver import silver_authors
from scholarspark.queries.common import (
    create_warehouse,
    read_tagged_works,
    read_valid_works,
)
from scholarspark.sources.catalog import PERSON_SKETCHES


def author_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each author's paper count, first-author count, citations, h-index and active period."""
    return authors.author_impact(read_valid_works(spark, sf_dir))


def author_identity_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group name variants linked by shared researcher IDs, flagging groups that contain multiple people."""
    return authors.resolve_author_identities(
        silver_authors(read_valid_works(spark, sf_dir))
    )


def approx_distinct_authors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct authors per publisher and year, merging the stored sketches to compute totals."""
    warehouse = create_warehouse(spark, sf_dir)
    with warehouse.transaction() as transaction:
        transaction.replace(
            PERSON_SKETCHES, authors.person_sketches(read_valid_works(spark, sf_dir))
        )
    return authors.estimate_distinct_authors(warehouse.read(PERSON_SKETCHES))


def coauthor_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return author pairs with at least two shared works, down-weighting works with many authors."""
    return pairs.compute_recurring_pairs(read_valid_works(spark, sf_dir))


def coauthor_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the connected components of the co-authorship graph."""
    return collaboration.components(read_valid_works(spark, sf_dir))


def author_influence_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute author centrality with a PageRank-style damped random walk over the author-work graph."""
    return collaboration.influence_rank(read_valid_works(spark, sf_dir))


def coauthor_communities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each collaborating author's community, with its size, cohesion and top topics."""
    members = communities.assign_communities(read_valid_works(spark, sf_dir))
    return communities.describe_communities(read_tagged_works(spark, sf_dir), members)
