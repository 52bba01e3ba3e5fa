"""Author-level analytics for valid works: impact metrics, identity resolution and distinct counts.

An author is identified by ORCID, falling back to the lower-cased full name, and is counted once per work.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    lower,
    pmod,
    size,
    spark_partition_id,
    substr,
    transform,
    when,
)

from scholarspark.functions.text import blank_to_null
from scholarspark.operators.components import connected_components
from scholarspark.operators.frames import pushdown_barrier, join_summary
from scholarspark.operators.gold import publication_year
from scholarspark.operators.silver import full_name, publication_date_range

# 2**14 registers: at most 16 KB per sketch, with a standard error below 1%.
SKETCH_PRECISION = 14


def _person_key(author: Column) -> Column:
    name = full_name(author["given"], author["family"])
    return when(name != "", coalesce(blank_to_null(author["orcid"]), lower(name)))


def with_distinct_authors(works: DataFrame) -> DataFrame:
    """Add ``team``, the work's distinct author keys. Deduplicates within the row, without a shuffle."""
    return works.withColumn(
        "team",
        pushdown_barrier(
            array_distinct(array_compact(transform("authors", _person_key)))
        ),
    )


def person_works(works: DataFrame) -> DataFrame:
    """Explode works to one row per work and ``person``, adding ``team_size``."""
    teams = with_distinct_authors(works).withColumn("team_size", size("team"))
    return teams.withColumn("person", explode("team")).drop("team")


def author_impact(works: DataFrame) -> DataFrame:
    """Compute each author's paper count, first-author papers, citations, h-index and publication date range.

    The h-index is computed from a per-author histogram of citation counts, so even a hot key that appears
    on a third of all works is partially aggregated in each task before the shuffle.
    """
    citations = col("citation_count")
    citations_desc_window = Window.partitionBy("person").orderBy(citations.desc())
    return (
        person_works(works.withColumn("first_author", _person_key(get("authors", 0))))
        .groupBy("person", citations)
        .agg(
            count("*").alias("papers"),
            count_if(col("person") == col("first_author")).alias("led"),
            *publication_date_range(),
        )
        .withColumn("cited_as_often", F.sum("papers").over(citations_desc_window))
        .groupBy("person")
        .agg(
            F.sum("papers").alias("paper_count"),
            F.sum("led").alias("first_author_papers"),
            F.sum(col("papers") * citations).alias("total_citations"),
            F.max(least(citations, "cited_as_often")).cast("int").alias("h_index"),
            *publication_date_range(
                "first_publication_date", "latest_publication_date"
            ),
        )
    )


def resolve_author_identities(authorships: DataFrame) -> DataFrame:
    """Group author name variants that are transitively linked by shared ORCIDs.

    Names and ORCIDs form a bipartite graph, so an ORCID needs one edge per name variant rather than one
    per pair. A group with multiple ORCIDs is flagged ``is_ambiguous``, as it probably mixes several people.
    """
    name_orcid_pairs = authorships.dropna(subset=["given_name", "family_name"]).select(
        concat(lit("n"), lower("full_name")).alias("node"),
        concat(lit("i"), "orcid").alias("id_node"),
    )
    nodes = connected_components(
        name_orcid_pairs.select("node", coalesce("id_node", "node")).toDF(
            "source", "target"
        )
    )
    name = when(col("node").startswith("n"), substr("node", lit(2)))
    group_stats = nodes.groupBy("leader").agg(
        F.min(name).alias("group_name"),
        count(name).alias("group_names"),
        count_if(name.isNull()).alias("group_orcids"),
    )
    name_variants = (
        name_orcid_pairs.groupBy("node")
        .agg(count("*").alias("authorships"))
        .join(nodes, "node")
    )
    return join_summary(name_variants, group_stats, ["leader"]).select(
        name.alias("author_name"),
        "authorships",
        "group_name",
        "group_names",
        "group_orcids",
        (col("group_orcids") > 1).alias("is_ambiguous"),
    )


def person_sketches(works: DataFrame, num_salts: int = 64) -> DataFrame:
    """Compute exact ``authorships`` and a mergeable HyperLogLog ``sketch`` of authors per publisher and year.

    A large publisher produces a partial sketch in every scan task. Salting spreads the first merge across tasks.
    """
    return (
        person_works(works)
        .select("publisher", publication_year(), "person")
        .withColumn("salt", pmod(spark_partition_id(), lit(num_salts)))
        .groupBy("publisher", "publication_year", "salt")
        .agg(
            count("*").alias("authorships"),
            hll_sketch_agg("person", SKETCH_PRECISION).alias("sketch"),
        )
        .groupBy("publisher", "publication_year")
        .agg(
            F.sum("authorships").alias("authorships"),
            hll_union_agg("sketch").alias("sketch"),
        )
    )


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per publisher and year from the sketches alone. Null dimensions mark totals."""
    return sketches.cube("publisher", "publication_year").agg(
        F.sum("authorships").alias("authorships"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_persons"),
    )
