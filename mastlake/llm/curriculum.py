"""Curriculum-based source mixing, using only DataFrame functions.

Each source has a piecewise-linear weight schedule, defined at equally spaced knots from the start of
training (position 0) to the end (1). The integral of the schedule determines how many words the source
contributes. The integral up to a given position is the source's cumulative demand, and a document is
placed at the position where that demand reaches the document's midpoint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    forall,
    get,
    greatest,
    least,
    lit,
    raise_error,
    regexp_count,
    row_number,
    shiftrightunsigned,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from mastlake.llm.texts import null_to_empty
from mastlake.operators.joins import join_null_safe, materialize_lookup
from mastlake.sources.scratch import materialize

# One schedule decreases, one increases and one peaks midway. Their overall weights are 3, 1 and 2.
SCHEDULES = ((4.0, 3.0, 2.0), (0.5, 1.0, 1.5), (1.0, 3.0, 1.0))
BUDGET = 1.5
MAX_EPOCHS = 2.0


def word_count(text: Column | str = "text") -> Column:
    """Count the words delimited by ASCII whitespace."""
    return regexp_count(null_to_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]] = SCHEDULES
) -> DataFrame:
    """Return (source, schedule), assigning `schedules` round-robin to sources in code point order, nulls last."""
    schedule_array = array(
        *(array(*(lit(float(weight)) for weight in weights)) for weights in schedules)
    )
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return (
        documents.select("source")
        .distinct()
        .withColumn("schedule", get(schedule_array, source_index % len(schedules)))
    )


def mix_sources(
    doc_sizes: DataFrame,
    schedules: DataFrame,
    budget: float = BUDGET,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each (doc_id, source, size) row with its `carry` columns, source_size, target, taken and positions.

    A total of `budget` times the corpus word count is allocated to sources by weight. Each is capped at
    `max_epochs` times its own size, with the excess redistributed. Each source is cycled in an order fixed by
    `seed`, and a whole document is sampled each time its midpoint falls within the target. Documents with no
    words are never sampled. Null is treated as a regular source, and a source without a schedule has zero weight.
    """
    sliced_docs = _assign_random_slices(
        doc_sizes.select(
            "doc_id", "source", coalesce("size", lit(0)).alias("size"), *carry
        ),
        seed,
    )
    slice_sizes = materialize(
        sliced_docs.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    )
    source_sizes = slice_sizes.groupBy("source").agg(
        F.sum("words").alias("source_size")
    )
    source_targets = _with_targets(
        join_null_safe(
            source_sizes, _integrate_schedules(schedules), ["source"], "left"
        ),
        budget,
        max_epochs,
    )
    slice_start = F.sum("words").over(
        Window.partitionBy("source").orderBy("slice")
    ) - col("words")
    offsets = slice_sizes.select("source", "slice", slice_start.alias("slice_start"))

    slice_window = Window.partitionBy("source", "slice").orderBy(
        "draw", "doc_id", "size"
    )
    running_size = F.sum("size").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    lookup = materialize_lookup(
        join_null_safe(offsets, source_targets, ["source"], "inner")
    )
    num_copies = ceil((col("target") - col("middle")) / col("source_size"))

    def compute_position(_: Column, epoch: Column) -> Column:
        return _invert_demand(
            (col("middle") + epoch * col("source_size")) / col("target")
        )

    return (
        join_null_safe(sliced_docs, lookup, ["source", "slice"], "inner")
        .withColumn("middle", col("slice_start") + running_size - col("size") / 2)
        .withColumn(
            "copies", when(col("size") > 0, num_copies).otherwise(0).cast("int")
        )
        .select(
            *("doc_id", "source", "size", *carry, "source_size", "target"),
            (col("copies") * col("size")).alias("taken"),
            transform(array_repeat(lit(0), "copies"), compute_position).alias(
                "positions"
            ),
        )
    )


def build_training_order(
    documents: DataFrame,
    schedules: DataFrame,
    budget: float = BUDGET,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return one (position, document) row per sampled copy, range-partitioned and sorted by position.

    `document` is a struct of all input columns.
    """
    doc_sizes = documents.select(
        "doc_id", "source", word_count().alias("size"), struct("*").alias("document")
    )
    mixed_docs = mix_sources(
        doc_sizes, schedules, budget, max_epochs, seed, carry=["document"]
    )
    return (
        mixed_docs.select(explode("positions").alias("position"), "source", "document")
        .orderBy("position", "source")
        .drop("source")
    )


def _assign_random_slices(df: DataFrame, seed: int) -> DataFrame:
    """Add a random sort key `draw` and use it to split each source's n rows into about sqrt(n) slices.

    Running totals are then computed within each slice and across slice totals, so no task sorts more
    than about sqrt(n) rows, however skewed the sources are.
    """
    slice_counts = df.groupBy("source").agg(ceil(sqrt(count("*"))).alias("slices"))
    sort_key = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "size"), 11) / float(
        2**53
    )
    return (
        join_null_safe(df, materialize_lookup(slice_counts), ["source"], "inner")
        .withColumn("draw", sort_key)
        .withColumn("slice", floor(col("draw") * col("slices")))
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Add `demand`, the schedule's cumulative integral at each knot, and `weight`, its total integral."""
    schedule = col("schedule")
    is_valid = forall(schedule, lambda weight: coalesce(weight >= 0, lit(False))) & (
        size(schedule) > 0
    )
    knots = (
        when(
            ~is_valid,
            raise_error(
                lit("a schedule needs weights, and none may be negative or null")
            ),
        )
        .when(size(schedule) == 1, concat(schedule, schedule))
        .otherwise(schedule)
    )
    num_segments = size("schedule") - 1

    def integrate_to_knot(weight: Column, knot_index: Column) -> Column:
        total = aggregate(
            F.slice("schedule", 1, knot_index + 1), lit(0.0), lambda acc, x: acc + x
        )
        return (total - (get("schedule", 0) + weight) / 2) / num_segments

    return (
        schedules.select("source", knots.cast("array<double>").alias("schedule"))
        .withColumn("demand", transform("schedule", integrate_to_knot))
        .withColumn("weight", get("demand", num_segments))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Allocate the budget by weight, subject to per-source caps (water-filling). Expects one row per source.

    Sources reach their caps in order of cap-to-weight ratio. Treating each prefix of that order as capped
    gives the remaining sources a candidate level in words per unit weight; the true level is the maximum.
    """
    weight = coalesce("weight", lit(0.0))
    cap = max_epochs * col("source_size")
    cap_window = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "source")
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = coalesce(
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(cap_window) + weight
    )
    level = when(
        weight > 0,
        try_divide(
            budget * F.sum("source_size").over(full_window) - capped_words,
            remaining_weight,
        ),
    )
    allocation = coalesce(F.max("level").over(full_window) * weight, lit(0.0))
    return (
        sources.withColumn("level", level)
        .withColumn("target", least(cap, allocation))
        .drop("level")
    )


def _invert_demand(fraction: Column) -> Column:
    """Return the position at which a source's cumulative demand reaches `fraction` of its total."""
    num_segments = size("schedule") - 1
    target_demand = fraction * col("weight")
    segment = (
        least(
            size(F.filter("demand", lambda demand: demand < target_demand)),
            num_segments,
        )
        - 1
    )
    start_weight = get("schedule", segment)
    end_weight = get("schedule", segment + 1)
    area = (target_demand - get("demand", segment)) * num_segments
    # Solve `start_weight * x + (end_weight - start_weight) * x^2 / 2 = area` in a form that handles flat segments.
    weight_at_position = sqrt(
        greatest(
            start_weight * start_weight + 2 * (end_weight - start_weight) * area,
            lit(0.0),
        )
    )
    return (segment + 2 * area / (start_weight + weight_at_position)) / num_segments
