"""Find co-author pairs with at least two shared works without generating every pair in each team.

Given two shared works, the smaller team cannot be either author's largest. Candidate pairs are therefore
generated with each author's largest team excluded, and a single lookup adds back the only shared team that
could have been excluded. A very large team that is its members' largest generates no candidates but is still
fully counted. This is prefix filtering (Bayardo, Ma and Srikant, WWW 2007), and the result is exact.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scholarspark.operators.authors import with_distinct_authors
from scholarspark.operators.frames import join_summary
from scholarspark.operators.silver import publication_date_range
from scholarspark.runtime.scratch import materialize

# Larger teams are split into tiles of about this many authors, each with its own join key, to limit skew.
TILE_SIZE = 500


def compute_recurring_pairs(works: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Return each pair's shared paper count, date range and ``strength``, the sum of 1 / (team size - 1) per work."""
    memberships = materialize(_build_team_memberships(works), "teams")
    # Only the smaller of the two authors' largest teams can be shared, so check if the other author is a member.
    other_person = when(col("largest_a") < col("largest_b"), col("person_b")).otherwise(
        col("person_a")
    )
    return (
        _pairs_in_smaller_teams(memberships, tile_size)
        .withColumns(
            {
                "person": other_person,
                "team_no": least("largest_a", "largest_b")["team_no"],
            }
        )
        .join(memberships, ["person", "team_no"], "left")
        .select(
            "person_a",
            "person_b",
            (col("shared_papers") + zeroifnull("papers")).alias("shared_papers"),
            (col("strength") + zeroifnull(_pair_strength())).alias("strength"),
            least("first_publication_date", "first").alias("first_publication_date"),
            greatest("latest_publication_date", "latest").alias(
                "latest_publication_date"
            ),
        )
        .filter("shared_papers > 1")
    )


def _pair_strength() -> Column:
    return col("papers") / (col("size") - 1)


def _build_team_memberships(works: DataFrame) -> DataFrame:
    """Return one row per ``person`` and team, with the team's ``team_no``, ``size``, ``papers`` and date range.

    Works with the same author set are aggregated into at most two teams, one for a single paper and one
    for the remainder, so the cost of pairing does not grow with the number of times a team recurs.
    """
    split_paper_counts = array_remove(array(lit(1), col("papers") - 1), 0)
    return (
        with_distinct_authors(works)
        .filter(size("team") > 1)
        .groupBy(sort_array("team").alias("team"))
        .agg(
            count("*").alias("papers"),
            F.min("published_date").alias("first"),
            F.max("published_date").alias("latest"),
        )
        .withColumn("papers", explode(split_paper_counts))
        .withColumns({"team_no": monotonically_increasing_id(), "size": size("team")})
        .withColumn("person", explode("team"))
        .drop("team")
    )


def _pairs_in_smaller_teams(memberships: DataFrame, tile_size: int) -> DataFrame:
    """Aggregate each pair's papers over teams that are neither author's largest, and include both largest teams."""
    largest_teams = (
        memberships.groupBy("person")
        .agg(
            F.max(struct("size", "team_no")).alias("largest"), count("*").alias("teams")
        )
        .filter("teams > 1")
        .drop("teams")
    )
    smaller_teams = join_summary(memberships, largest_teams, ["person"]).filter(
        "team_no != largest.team_no"
    )
    smaller_teams = materialize(smaller_teams, "smaller-teams")

    num_tiles = ceil(col("size") / tile_size)
    left = smaller_teams.withColumn("tile", pmod(xxhash64("person"), num_tiles))
    right = smaller_teams.select(
        "team_no",
        "person",
        "largest",
        explode(sequence(lit(0), num_tiles - 1)).alias("tile"),
    )
    return (
        left.withColumnsRenamed({"person": "person_a", "largest": "largest_a"})
        .join(
            right.withColumnsRenamed({"person": "person_b", "largest": "largest_b"}),
            ["team_no", "tile"],
        )
        .filter("person_a < person_b")
        .groupBy("person_a", "person_b", "largest_a", "largest_b")
        .agg(
            F.sum("papers").alias("shared_papers"),
            F.sum(_pair_strength()).alias("strength"),
            *publication_date_range("first", "latest"),
        )
    )
