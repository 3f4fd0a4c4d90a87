"""Mix sources using weights that change over the course of training.

A source's schedule gives its weight at evenly spaced points from the start to the end of training,
with linear interpolation between them. The area under the schedule determines how many words the
source contributes. The normalized cumulative area is a CDF whose inverse gives each document's
position in training. Samples from all sources are then interleaved by position.
"""

from math import ceil, inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    regexp_count,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from rateatlas.llm.frames import (
    broadcast_if_small,
    doc_key,
    materialize,
    unique_column_name,
)
from rateatlas.llm.texts import WHITESPACE_CLASS
from rateatlas.operators.skew import join_skewed


def _with_prefix_sums(
    df: DataFrame, order_by: list[Column | str], **exprs: Column
) -> DataFrame:
    """Add an exclusive prefix sum for each named expression, ordered by ``order_by``.

    Each task sums one range partition. Only the partition totals, one row each, are combined globally.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    totals = partitioned.groupBy("range").agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    partition_offsets = totals.withColumns(
        {
            name: zeroifnull(F.sum(name).over(preceding.orderBy("range")))
            for name in exprs
        }
    )
    partition_window = preceding.partitionBy("range").orderBy(*order_by)
    prefix_sums = {
        name: col(name) + zeroifnull(F.sum(expr).over(partition_window))
        for name, expr in exprs.items()
    }
    return (
        partitioned.join(broadcast(partition_offsets), "range")
        .withColumns(prefix_sums)
        .drop("range")
    )


def _cumulative_areas(schedule: Column) -> Column:
    """Integrate the schedule up to each point, using the trapezoidal rule with unit spacing."""

    def area_up_to(weight: Column, index: Column) -> Column:
        weight_sum = aggregate(
            F.slice(schedule, 1, index + 1), lit(0.0), lambda acc, x: acc + x
        )
        return weight_sum - (schedule[0] + weight) / 2

    return transform(schedule, area_up_to)


def _inverse_cdf(quantile: Column, schedule: Column, areas: Column) -> Column:
    """Return the position in [0, 1] where the normalized cumulative area reaches ``quantile``."""
    target_area = quantile * element_at(areas, -1)
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    w0 = get(schedule, segment)
    w1 = get(schedule, segment + 1)
    remaining_area = target_area - get(areas, segment)
    weight_at_target = sqrt(
        greatest(w0 * w0 + 2 * (w1 - w0) * remaining_area, lit(0.0))
    )
    return (segment + 2 * remaining_area / (w0 + weight_at_target)) / (
        F.size(schedule) - 1
    )


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Compute words per unit weight, iteratively redistributing any excess over a source's ``limit``."""
    rate = 0.0
    while True:
        is_capped = col("limit") < rate * col("weight")
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            zeroifnull(F.sum(when(is_capped, col("limit")))),
            F.sum(when(~is_capped, col("weight").cast("decimal(28, 12)"))),
        ).first()
        if not uncapped_weight:
            return inf
        next_rate = (budget * total_words - capped_words) / float(uncapped_weight)
        if next_rate <= rate:
            return rate
        rate = next_rate


def _compute_source_targets(
    doc_sizes: DataFrame, schedule: Column, budget: float, max_epochs: float
) -> DataFrame:
    source_sizes = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    ranked = _with_prefix_sums(
        source_sizes,
        [asc_nulls_last("source")],
        source_rank=lit(1),
        source_start=col("source_size"),
    )
    schedule_col = col("schedule")
    is_valid = (F.size(schedule_col) >= 2) & forall(
        schedule_col, lambda weight: weight >= 0
    )
    validation_error = raise_error(
        "A schedule needs two or more weights, none of them null or negative."
    )
    sources = materialize(
        ranked.withColumn("schedule", schedule.cast("array<double>"))
        .withColumn(
            "areas",
            when(is_valid, _cumulative_areas(schedule_col)).otherwise(validation_error),
        )
        .withColumn("weight", element_at("areas", -1) / (F.size(schedule_col) - 1))
        .withColumn("limit", col("source_size") * float(max_epochs))
    )
    target_words = least("limit", col("weight") * _words_per_weight(sources, budget))
    return sources.withColumn(
        "target", when(col("weight") > 0, target_words).otherwise(0.0)
    )


def _allocate_samples(
    doc_sizes: DataFrame, schedule: Column, budget: float, max_epochs: float
) -> DataFrame:
    """Add source statistics and sample ``positions`` to each document.

    ``doc_sizes`` must be materialized and have ``source``, ``size`` and the sampling key ``lot``.
    """
    doc_offsets = _with_prefix_sums(
        doc_sizes, [asc_nulls_last("source"), "lot"], before=col("size")
    )
    size, target = col("size"), col("target")
    midpoint = col("before") - col("source_start") + size / 2
    midpoints = array(
        *(midpoint + epoch * col("source_size") for epoch in range(ceil(max_epochs)))
    )
    positions = transform(
        F.filter(midpoints, lambda offset: (size > 0) & (offset < target)),
        lambda offset: _inverse_cdf(offset / target, col("schedule"), col("areas")),
    )
    sources = _compute_source_targets(doc_sizes, schedule, budget, max_epochs)
    return join_skewed(doc_offsets, sources, ["source"]).withColumn(
        "positions", positions
    )


def _interleave_samples(allocations: DataFrame) -> DataFrame:
    """Return each sampled document's global training ``steps`` and word ``offsets``, keyed by ``lot``."""
    samples = allocations.select("lot", "size", explode("positions").alias("position"))
    interleaved = _with_prefix_sums(
        samples, ["position", "lot"], step=lit(1), offset=col("size")
    )
    return interleaved.groupBy("lot").agg(
        sort_array(collect_list("step")).alias("steps"),
        sort_array(collect_list("offset")).alias("offsets"),
    )


def _sampling_columns(seed: int) -> list[Column]:
    word_count = zeroifnull(regexp_count("text", lit(f"[^{WHITESPACE_CLASS}]+"))).cast(
        "long"
    )
    # The row ID only breaks ties between rows with the same ID and text, so results are reproducible.
    sampling_key = struct(
        xxhash64(lit(seed), doc_key()).alias("draw"),
        monotonically_increasing_id().alias("row"),
    )
    return [col("source"), word_count.alias("size"), sampling_key.alias("lot")]


def apply_curriculum(
    docs: DataFrame,
    schedule: Column,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how often and when each document is sampled, returning one row per input row.

    ``schedule`` is an array of weights computed from ``source`` and ``source_rank``, the source's
    zero-based rank in code point order. A total of ``budget`` times the corpus word count is
    allocated to sources by mean weight. Each source is capped at ``max_epochs`` times its own word
    count, and the excess is redistributed to the others.

    Returns ``doc_id``, ``source``, the document's ``size`` in words, the ``source_size``, the
    source's ``target`` in words, the words ``taken`` from the document, and the ``positions`` of
    its samples in [0, 1]. Documents are sampled whole, in an order determined by ``seed``, while
    their midpoint is within the target, so a source misses its target by at most half a document.

    Samples from all sources are interleaved by position into one training order. For each sample,
    ``steps`` holds its zero-based index in that order and ``offsets`` the number of preceding words.

    A null source is treated as a separate source and ranked last. Null or empty text has size 0
    and is never sampled. Duplicate rows count as separate documents.
    """
    doc_sizes = materialize(docs.select("doc_id", *_sampling_columns(seed)))
    sampled_words = (col("size") * F.size("positions")).alias("taken")
    allocations = materialize(
        _allocate_samples(doc_sizes, schedule, budget, max_epochs).select(
            "lot",
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            sampled_words,
            "positions",
        )
    )
    array_columns = {name: coalesce(name, array()) for name in ("steps", "offsets")}
    return (
        allocations.join(_interleave_samples(allocations), "lot", "left")
        .withColumns(array_columns)
        .drop("lot")
    )


def in_training_order(
    docs: DataFrame,
    schedule: Column,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return one row of ``docs`` per sample in ``apply_curriculum``, globally sorted by position.

    Adds ``position`` and a zero-based ``epoch``. If ``docs`` already has a column with either name,
    it is preserved and the new column gets a trailing underscore.
    """
    rows = materialize(
        docs.select(struct("*").alias("fields"), *_sampling_columns(seed))
    )
    allocations = _allocate_samples(rows.drop("fields"), schedule, budget, max_epochs)
    epoch_col = unique_column_name(docs, "epoch")
    position_col = unique_column_name(docs, "position")
    samples = materialize(
        allocations.select(
            "lot", posexplode("positions").alias(epoch_col, position_col)
        )
    )
    ordered = rows.join(broadcast_if_small(samples), "lot").orderBy(position_col, "lot")
    return ordered.select("fields.*", position_col, epoch_col)
