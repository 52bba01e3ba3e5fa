"""Find dictionary keywords in titles.

Keywords match case-insensitively anywhere in a title. The ``%`` wildcard matches zero or more characters
and ``_`` matches exactly one; all other characters are literal.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    from_json,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    split,
    struct,
    substring,
    to_json,
    transform,
    translate,
    when,
)

from scholarspark.functions.text import empty_to_null
from scholarspark.operators.frames import pushdown_barrier
from scholarspark.schemas import KEY

# Dictionaries with up to this many keywords are inlined in the query plan; larger ones are joined.
MAX_INLINE_KEYWORDS = 2_000
_ANCHOR_LENGTH = 5


class Tagger:
    """Tag works by matching their titles against a topic dictionary.

    A dictionary within the size limit is inlined and evaluated against each title, so tagging needs no
    join or shuffle and a work's topics stay in its row. A larger dictionary is matched to titles with
    an equi-join on character n-grams. Both strategies return the same rows.
    """

    def __init__(
        self, dictionary: DataFrame, max_inline_keywords: int = MAX_INLINE_KEYWORDS
    ):
        self.dictionary = dictionary.select(
            *(empty_to_null(name).alias(name) for name in ("topic", "keyword"))
        )
        self._rules = _build_matching_rules(self.dictionary)
        collected_rules = self._rules.select(to_json(struct("*"))).take(
            max_inline_keywords + 1
        )
        can_inline = len(collected_rules) <= max_inline_keywords
        self._inline_rules = (
            f"[{','.join(rule for (rule,) in collected_rules)}]" if can_inline else None
        )

    def tag(self, works: DataFrame) -> DataFrame:
        """Add ``matches``, a topic and keyword per matching dictionary row, and the distinct non-null ``topics``."""
        lowercased = works.withColumn("_title", pushdown_barrier(lower("title")))
        matched = (
            self._match_by_join(lowercased)
            if self._inline_rules is None
            else self._match_inline(lowercased)
        )
        return matched.drop("_title").withColumn(
            "topics", array_distinct(array_compact("matches.topic"))
        )

    def _match_inline(self, works: DataFrame) -> DataFrame:
        rules = from_json(
            lit(self._inline_rules), f"array<{self._rules.schema.simpleString()}>"
        )
        return works.withColumn(
            "matches", pushdown_barrier(F.filter(rules, _matches_title)["entry"])
        )

    def _match_by_join(self, works: DataFrame) -> DataFrame:
        anchor = substring("literal", 1, _ANCHOR_LENGTH)
        rules = self._rules.select(anchor.alias("anchor"), struct("*").alias("rule"))
        [anchor_lengths] = rules.agg(collect_set(F.length("anchor"))).first()

        def extract_ngrams(length: int) -> Column:
            return regexp_extract_all("_title", lit(f"(?s)(?=(.{{{length}}}))"), 1)

        # Find candidate rules by n-gram without shuffling the full titles, then join them back once per work.
        candidates = (
            works.select(
                KEY,
                explode(
                    array_distinct(concat(*map(extract_ngrams, anchor_lengths)))
                ).alias("anchor"),
            )
            .join(rules, "anchor")
            .groupBy(KEY)
            .agg(collect_list("rule").alias("_candidates"))
        )
        matches = coalesce(F.filter("_candidates", _matches_title)["entry"], array())
        return (
            works.join(candidates, KEY, "left")
            .withColumn("matches", matches)
            .drop("_candidates")
        )


def _build_matching_rules(dictionary: DataFrame) -> DataFrame:
    """Return each keyword's ``entry``, longest ``literal`` part and, if it has wildcards, regex ``pattern``."""
    keyword = lower("keyword")
    literal_parts = transform(
        split(keyword, "[%_]"), lambda part: struct(F.length(part), part.alias("text"))
    )
    escaped = regexp_replace(keyword, r"[\p{Punct}&&[^%_]]", r"\\$0")
    # Wrap each segment between % wildcards in an atomic group to prevent catastrophic backtracking.
    pattern_body = replace(translate(escaped, "_", "."), lit("%"), lit(")(?>.*?"))
    return dictionary.filter(col("keyword").isNotNull()).select(
        struct("topic", "keyword").alias("entry"),
        array_max(literal_parts)["text"].alias("literal"),
        when(
            keyword.rlike("[%_]"), concat(lit(r"(?s)\A(?>.*?"), pattern_body, lit(")"))
        ).alias("pattern"),
    )


def _matches_title(rule: Column) -> Column:
    title = col("_title")
    return title.contains(rule["literal"]) & (
        rule["pattern"].isNull() | rlike(title, rule["pattern"])
    )
