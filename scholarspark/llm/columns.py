"""Column helpers that let operators pass input columns through without colliding with their working columns."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct

# A word is a run of characters other than ASCII whitespace, matching ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def exclude_column_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the names not in ``excluded``, comparing case-insensitively as Spark does."""
    excluded_lower = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded_lower]


def pack_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all columns of ``df`` into a struct named ``row`` and add the working columns alongside it."""
    row_struct = struct(*map(named, df.columns)).alias("row")
    return df.select(
        row_struct, *(value.alias(name) for name, value in working_cols.items())
    )


def unpack_columns(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns packed by ``pack_columns`` and append ``result_cols``, which win on a name collision."""
    passthrough_cols = exclude_column_names(
        packed_df.schema["row"].dataType.names, result_cols
    )
    return packed_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def pack_except_text(docs_df: DataFrame) -> DataFrame:
    """Pack the columns into ``row``, keeping ``text`` at the top level and blanking its copy in the struct."""
    return pack_columns(docs_df, text=col("text")).withColumn(
        "row", col("row").withField("text", lit(""))
    )


def unpack_with_text(packed_df: DataFrame, text: Column) -> DataFrame:
    """Restore the columns packed by ``pack_except_text`` in their original order, using the given ``text``."""
    return unpack_columns(
        packed_df.withColumn("row", col("row").withField("text", text))
    )
