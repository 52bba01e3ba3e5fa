"""Mix sources according to a curriculum whose weights change during training.

A source's schedule lists its weight at evenly spaced knots from the start of training (position 0) to the
end (position 1), with linear interpolation between them. The integral of the schedule is the source's
demand in words. Each source supplies its documents in the same pseudorandom order every epoch, and a
document is positioned where the cumulative demand reaches its midpoint. Sorting by position interleaves
the sources in proportion to their weights at each point in training.

Only DataFrame functions are used. Sources are split into hash slices, so none has to fit in a single task,
and the sources table is never collected to the driver.
"""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    concat,
    count_if,
    element_at,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    posexplode,
    sequence,
    shiftright,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from scholarspark.llm.columns import (
    named,
    pack_columns,
    unpack_with_text,
    pack_except_text,
    unpack_columns,
    word_count,
)
from scholarspark.llm.hot_groups import salt_duplicates
from scholarspark.operators.frames import broadcast_if_small
from scholarspark.operators.ordered import SlicedWindow, text_slice_id
from scholarspark.runtime.scratch import materialize

SLICE_BITS = 16

_MAX_BROADCAST_FILES = 1_000_000


def assign_schedules_round_robin(
    docs_df: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources, sorted by code point with nulls last."""
    sources_df = (
        docs_df.select(col("source").cast("string"))
        .distinct()
        .withColumn("unnamed", isnull("source"))
    )
    window = SlicedWindow(
        [],
        ["unnamed", "source"],
        struct("unnamed", text_slice_id(sources_df, "source")),
    )
    choices = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    ranked_df = window.with_total_before(sources_df, "rank", lit(1))
    return ranked_df.select(
        "source",
        get(choices, (col("rank") % len(schedules)).cast("int")).alias("weights"),
    )


def assign_training_positions(
    docs_df: DataFrame,
    schedules_df: DataFrame,
    size: Column | None = None,
    identity: Sequence[str] = ("doc_id", "text"),
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    slice_bits: int = SLICE_BITS,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and each document's training ``positions``.

    ``schedules_df`` has one row per ``source`` with its list of ``weights``; null is a valid source.
    ``size`` defaults to the word count of ``text``. The budget, ``budget_share`` times the total size, is allocated
    to sources by mean weight. A target is capped at ``max_epochs`` times its source's size, and the excess is
    redistributed to the others. Documents are never split, so a source misses its target by at most half a document.

    The order within a source depends only on ``seed`` and the ``identity`` columns; duplicate rows count as
    separate documents. Documents with a zero or null size, or whose source has no schedule, get no position.
    Null and negative weights count as 0. A task sorts one of a source's ``2 ** slice_bits`` slices at a time.
    """
    size = word_count("text") if size is None else greatest(size.cast("long"), lit(0))
    df = pack_columns(
        docs_df,
        source=_source_key(),
        size=size,
        draw=xxhash64(lit(seed), "source", *map(named, identity)),
    )
    df = salt_duplicates(df, col("row")[identity[0]], "draw")
    df = df.withColumn("slice", shiftright("draw", 64 - slice_bits))
    slices_df = materialize(
        df.groupBy("source", "slice").agg(F.sum("size").alias("size")), "mix-slices"
    )

    slice_window = SlicedWindow(
        ["source"], ["slice"], shiftright("slice", slice_bits // 2)
    )
    offsets_df = slice_window.with_total_before(
        slices_df, "slice_start", col("size")
    ).drop("size")
    offsets_df = offsets_df.join(
        _compute_source_targets(slices_df, schedules_df, budget_share, max_epochs),
        "source",
    )
    doc_offset = col("slice_start") + _preceding_size_sum(
        ["source", "slice"], ["draw", "size"]
    )
    df = df.join(offsets_df, ["source", "slice"]).withColumn(
        "middle", doc_offset + col("size") / 2
    )

    midpoints = array(
        *(col("middle") + epoch * col("source_size") for epoch in range(max_epochs))
    )
    selected_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < col("target")) & (col("size") > 0)
    )
    positions = transform(
        selected_midpoints,
        lambda midpoint: _position_at_demand_share(midpoint / col("target")),
    )
    return unpack_columns(
        df.withColumn("positions", positions),
        "size",
        "source_size",
        "target",
        "positions",
    )


def expand_in_training_order(positioned_df: DataFrame) -> DataFrame:
    """Explode ``positions`` into one row per occurrence, with ``epoch`` and ``position``, range-sorted by position."""
    exploded_df = pack_columns(positioned_df).select(
        "row", posexplode("row.positions").alias("epoch", "position")
    )
    return (
        unpack_columns(exploded_df, "epoch", "position")
        .drop("positions")
        .orderBy("position", "source", "doc_id")
    )


def mix_documents(docs_df: DataFrame, schedules_df: DataFrame) -> DataFrame:
    """Return the documents in training order, one row per sampled occurrence, with only their original columns."""
    df = pack_except_text(docs_df).withColumns(
        {name: col("row")[name] for name in ("doc_id", "source")}
    )
    return unpack_with_text(
        expand_in_training_order(assign_training_positions(df, schedules_df)),
        col("text"),
    )


def add_stored_row_numbers(mixed_df: DataFrame) -> DataFrame:
    """Add ``sequence``, each row's zero-based index in a sorted Parquet directory, or null for any other input.

    Spark reads a directory's files in no particular order, so this is needed to preserve a stored training order.
    """
    try:
        metadata = mixed_df.metadataColumn("_metadata")
        packed_df = pack_columns(
            mixed_df, file=metadata.file_path, in_file=metadata.row_index
        )
    except AnalysisException:
        return mixed_df.withColumn("sequence", lit(None).cast("long"))
    files_df = packed_df.groupBy("file").agg((F.max("in_file") + 1).alias("size"))
    # Part numbers are only padded to five digits, so sort by name length first.
    file_start = _preceding_size_sum([], [length("file"), "file"]).alias("file_start")
    offsets_df = materialize(files_df.select("file", file_start), "file-starts")
    joined_df = packed_df.join(
        broadcast_if_small(offsets_df, _MAX_BROADCAST_FILES), "file"
    )
    return unpack_columns(
        joined_df.withColumn("sequence", col("file_start") + col("in_file")), "sequence"
    )


def _source_key() -> Column:
    """Encode the source as a non-null string key so that the join and the window share one shuffle."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _preceding_size_sum(
    group_by: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*group_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("size").over(window) - col("size")


def _compute_source_targets(
    slices_df: DataFrame, schedules_df: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's size, target, weights and cumulative ``demand`` at each knot of its schedule."""
    clipped_weights = transform(
        col("weights").cast("array<double>"), lambda weight: greatest(weight, lit(0.0))
    )
    constant_weights = array_repeat(coalesce(get(clipped_weights, 0), lit(0.0)), 2)
    sources_df = (
        slices_df.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .join(
            schedules_df.groupBy(_source_key().alias("source")).agg(
                F.max("weights").alias("weights")
            ),
            "source",
            "left",
        )
        .withColumn(
            "weights",
            when(F.size(clipped_weights) > 1, clipped_weights).otherwise(
                constant_weights
            ),
        )
        .withColumn("demand", _cumulative_integral(col("weights")))
    )
    sources_df = materialize(sources_df, "mix-sources")
    weight = element_at("demand", -1) / (F.size("weights") - 1)
    max_target = (col("source_size") * max_epochs).cast("double")

    # Water-filling: raising the level (words per unit of weight) caps more sources, whose excess raises it again.
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * level >= max_target
        remaining = F.sum("source_size") * budget_share - F.sum(
            when(is_capped, max_target).otherwise(0)
        )
        n_capped, new_level = sources_df.agg(
            count_if(is_capped), try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if n_capped == prev_n_capped or new_level is None:
            return sources_df.withColumn("target", least(weight * level, max_target))
        level = max(level, new_level)
        prev_n_capped = n_capped


def _cumulative_integral(weights: Column) -> Column:
    """Integrate a schedule up to each knot using the trapezoidal rule with unit spacing."""

    def append_area(areas: Column, index: Column) -> Column:
        return array_append(
            areas, element_at(areas, -1) + (weights[index - 1] + weights[index]) / 2
        )

    return aggregate(
        sequence(lit(1), F.size(weights) - 1), array(lit(0.0)), append_area
    )


def _position_at_demand_share(share: Column) -> Column:
    """Return the position at which a source reaches ``share`` of its total demand, for ``0 < share < 1``."""
    weights = col("weights")
    demand = col("demand")
    area = share * element_at(demand, -1)
    segment = F.size(F.filter(demand, lambda knot_demand: knot_demand < area)) - 1
    remainder = area - demand[segment]
    intercept = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    # Solve intercept * x + slope * x^2 / 2 = remainder, using the form that also holds for a slope of 0.
    offset = (
        2
        * remainder
        / (
            intercept
            + sqrt(greatest(intercept * intercept + 2 * slope * remainder, lit(0.0)))
        )
    )
    return (segment + offset) / (F.size(weights) - 1)
