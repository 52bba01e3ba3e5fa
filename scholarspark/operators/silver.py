"""The Silver layer: valid works, their authorships and their venues."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    lower,
    md5,
    posexplode_outer,
    struct,
    trim,
    zeroifnull,
)

from scholarspark import schemas
from scholarspark.functions.text import blank_to_null, name_or_unknown
from scholarspark.operators.validation import is_valid
from scholarspark.schemas import KEY


def silver_works(bronze: DataFrame, today: date) -> DataFrame:
    """Return valid works with normalized identifiers and names, null counts set to 0, and the payload dropped."""
    normalized_columns = {
        "doi": lower(trim("doi")),
        "title": trim("title"),
        "publisher": name_or_unknown("publisher"),
        "venue": name_or_unknown("venue"),
        "citation_count": zeroifnull("citation_count"),
        "reference_count": zeroifnull("reference_count"),
    }
    return (
        bronze.filter(is_valid(today))
        .withColumns(normalized_columns)
        .select(*schemas.SILVER_WORKS.names)
    )


def explode_authors(works: DataFrame, id_column: str = KEY) -> DataFrame:
    """Return one row per author entry, including unnamed ones, with its 1-based position."""
    entries = works.select(
        id_column, posexplode_outer("authors").alias("offset", "author")
    )
    return entries.filter(col("offset").isNotNull()).select(
        id_column,
        (col("offset") + 1).alias("author_position"),
        col("author.given").alias("given_name"),
        col("author.family").alias("family_name"),
        col("author.orcid").alias("orcid"),
    )


def full_name(given: Column, family: Column) -> Column:
    return trim(concat_ws(" ", given, family))


def silver_authors(works: DataFrame) -> DataFrame:
    """Return one row per named authorship. Original positions are preserved, so unnamed entries leave gaps."""
    given = col("given_name")
    family = col("family_name")
    return (
        explode_authors(works)
        .filter(given.isNotNull() | family.isNotNull())
        .select(
            md5(concat_ws("|", KEY, "author_position")).alias("author_record_id"),
            KEY,
            "author_position",
            *(
                blank_to_null(name).alias(name)
                for name in ("given_name", "family_name", "orcid")
            ),
            full_name(given, family).alias("full_name"),
        )
    )


def publication_date_range(
    min_column: str = "published_date", max_column: str = "published_date"
) -> list[Column]:
    """Return aggregate expressions for a group's first and latest publication dates."""
    return [
        F.min(min_column).alias("first_publication_date"),
        F.max(max_column).alias("latest_publication_date"),
    ]


def silver_venues(works: DataFrame) -> DataFrame:
    """Return the paper count and date range per venue and publisher spelling. ``venue_id`` is case-insensitive."""
    return (
        works.groupBy("venue", "publisher")
        .agg(count("*").alias("paper_count"), *publication_date_range())
        .withColumn("venue_id", md5(concat_ws("|", lower("venue"), lower("publisher"))))
        .select(*schemas.SILVER_VENUES.names)
    )


def merge_venue_spellings(venues: DataFrame) -> DataFrame:
    """Return one row per ``venue_id`` with its most frequent spelling; ties go to the first in code point order."""
    sort_key = struct(-col("paper_count"), "venue", "publisher")
    return venues.groupBy("venue_id").agg(
        F.min(sort_key)["venue"].alias("venue"),
        F.min(sort_key)["publisher"].alias("publisher"),
        count("*").alias("spelling_count"),
        F.sum("paper_count").alias("paper_count"),
        *publication_date_range("first_publication_date", "latest_publication_date"),
    )
