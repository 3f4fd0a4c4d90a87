"""Compact summaries of large datasets: sketches, histograms and a Bloom filter."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    call_function,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    pmod,
    shiftright,
    stack,
    struct,
    when,
    xxhash64,
)

from rateatlas.functions.objects import (
    PLAN_NAMES,
    URLS,
    file_count,
    length,
    link_count,
    plan_count,
)
from rateatlas.functions.urls import file_name
from rateatlas.operators.links import filter_dated
from rateatlas.operators.reports import (
    expand_grains,
    get_linked_values,
    total,
    with_grand_total_row,
)
from rateatlas.schemas import INSURER_MONTH

# 2**15 registers: at most 32 KiB per sketch and a standard error of about 0.6%.
SKETCH_PRECISION = 15
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# 6 hashes and 24 bits per URL give a false positive rate of about 0.15%.
BLOOM_BITS_PER_URL = 24
BLOOM_NUM_HASHES = 6


def build_hll_sketches(objects: DataFrame) -> DataFrame:
    """Count links and build HyperLogLog sketches of URLs and plan ids per insurer and month."""

    def sketch_where(condition: Column) -> Column:
        # Hash the value first because the sketch would otherwise ignore empty strings.
        return hll_sketch_agg(when(condition, xxhash64("value")), SKETCH_PRECISION)

    is_file = col("is_file")
    sketches = (
        get_linked_values(objects)
        .groupBy(*INSURER_MONTH)
        .agg(
            sketch_where(is_file).alias("file_sketch"),
            sketch_where(~is_file).alias("plan_id_sketch"),
        )
    )
    counts = (
        filter_dated(objects)
        .groupBy(*INSURER_MONTH)
        .agg(F.sum(link_count()).alias("links"))
    )
    return counts.where(col("links") > 0).join(sketches, list(INSURER_MONTH), "left")


def estimate_distinct_totals(sketches: DataFrame) -> DataFrame:
    """Estimate distinct file and plan id counts at every grain by merging the sketches."""

    def estimate(sketch_col: str) -> Column:
        return hll_sketch_estimate(
            hll_union_agg(sketch_col, allowDifferentLgConfigK=True)
        )

    return (
        with_grand_total_row(expand_grains(sketches))
        .groupBy("grain", *INSURER_MONTH)
        .agg(
            total("links"),
            estimate("file_sketch").alias("approx_files"),
            estimate("plan_id_sketch").alias("approx_plan_ids"),
        )
    )


def compute_fanout_quantiles(objects: DataFrame) -> DataFrame:
    """Compute each insurer's quantiles of plan, file and link counts per object.

    The counts have low cardinality, so their histogram is both small and exact.
    """
    measures = stack(
        lit(3),
        *(
            lit("plans"),
            plan_count(),
            lit("files"),
            file_count(),
            lit("links"),
            link_count(),
        ),
    )
    window = Window.partitionBy("insurer", "measure")
    return (
        objects.select("insurer", measures.alias("measure", "value"))
        .groupBy("insurer", "measure", "value")
        .count()
        .withColumn("objects", F.sum("count").over(window))
        .withColumn(
            "rank", F.sum("count").over(window.orderBy("value")) / col("objects")
        )
        .groupBy("insurer", "measure", "objects")
        .agg(
            *(
                F.min(when(col("rank") >= q, col("value"))).alias(name)
                for name, q in QUANTILES.items()
            ),
            F.max("value").alias("max_value"),
        )
    )


def find_heavy_hitters(objects: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find plan names and file names that account for at least ``min_share`` of all links.

    To avoid exploding links, each plan is weighted by its object's file count, and vice versa.
    """

    def build_weighted_keys(key_kind: str, values_col: str, linked_col: str) -> Column:
        return struct(
            lit(key_kind).alias("key_kind"),
            col(values_col).alias("values"),
            length(linked_col).alias("weight"),
        )

    weighted_keys = array(
        build_weighted_keys("plan_name", PLAN_NAMES, URLS),
        build_weighted_keys("network_file_name", URLS, PLAN_NAMES),
    )
    value = col("value")
    key_value = when(col("key_kind") == "plan_name", value).otherwise(file_name(value))
    total_links = objects.agg(F.sum(length(PLAN_NAMES) * file_count())).scalar()
    return (
        objects.select(weighted_keys.alias("sides"))
        .select(inline("sides"))
        .where(col("weight") > 0)
        .withColumn("value", explode("values"))
        .where(value.isNotNull())
        .groupBy("key_kind", key_value.alias("key_value"))
        .agg(F.sum("weight").alias("approx_links"))
        .withColumn("total_links", total_links)
        .where(col("approx_links") / col("total_links") >= min_share)
    )


def _bloom_word_index(num_words: Column) -> Column:
    return pmod(xxhash64("insurer", "url"), num_words)


def _bloom_bit_mask() -> Column:
    key_hash = xxhash64(lit("bits"), "insurer", "url")
    positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BLOOM_NUM_HASHES)
    )
    one = lit(1).cast("bigint")
    return reduce(
        Column.bitwiseOR, (call_function("shiftleft", one, pos) for pos in positions)
    )


def url_filter(stored_index: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter keyed on insurer and URL, as a table of 64-bit words.

    All bits for a URL fall in a single word, so probing is an ordinary equi-join and the filter
    can scale with the index without having to fit on one machine.
    """
    urls = stored_index.where(col("url").isNotNull())
    distinct_count = urls.agg(
        approx_count_distinct(xxhash64("insurer", "url"))
    ).first()[0]
    num_words = lit(distinct_count * BLOOM_BITS_PER_URL // 64 + 1).cast("bigint")
    return urls.groupBy(_bloom_word_index(num_words).alias("word")).agg(
        bit_or(_bloom_bit_mask()).alias("bits"), num_words.alias("words")
    )


def probe_bloom_filter(objects: DataFrame, bloom: DataFrame) -> DataFrame:
    """Flag each distinct insurer and URL with ``maybe_stored``. False means definitely new."""
    probes = (
        objects.select("insurer", explode(URLS).alias("url"))
        .where(col("url").isNotNull())
        .distinct()
        .withColumn("word", _bloom_word_index(bloom.agg(F.max("words")).scalar()))
        .withColumn("wanted", _bloom_bit_mask())
    )
    all_bits_set = col("bits").bitwiseAND(col("wanted")).eqNullSafe(col("wanted"))
    probed = probes.join(bloom, "word", "left")
    return probed.select("insurer", "url", all_bits_set.alias("maybe_stored"))
