"""Exact aggregate reports on the data that insurers publish."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rateatlas.functions.objects import (
    PLAN_IDS,
    URLS,
    evaluate_once,
    link_count,
    select_plan_fields,
)
from rateatlas.functions.plan_fields import id_key, name_key
from rateatlas.functions.urls import bare_file_name
from rateatlas.operators.links import (
    filter_dated,
    get_id_and_url_sets,
    get_file_listings,
    get_plan_url_pairs,
    explode_objects,
)
from rateatlas.operators.skew import join_skewed, union_all
from rateatlas.schemas import DOCUMENT_KEY, INSURER_MONTH


def count_rows_by_key(tables: Mapping[str, DataFrame], key: Sequence[str]) -> DataFrame:
    """Count rows for each key found in any table, with one count column named after each table."""
    labeled_dfs = [
        df.select(*key, lit(name).alias("table")) for name, df in tables.items()
    ]
    counts = (count_if(col("table") == name).alias(name) for name in tables)
    return union_all(labeled_dfs).groupBy(*key).agg(*counts)


def expand_grains(df: DataFrame) -> DataFrame:
    """Replicate each row at the ``insurer_month``, ``insurer``, ``month`` and ``all`` grains."""
    insurer = col("insurer")
    month = col("reporting_month")
    null_string = lit(None).cast("string")
    grains = {
        "insurer_month": (insurer, month),
        "insurer": (insurer, null_string),
        "month": (null_string, month),
        "all": (null_string, null_string),
    }
    grain_keys = array(
        *(
            struct(lit(grain).alias("grain"), *map(Column.alias, values, INSURER_MONTH))
            for grain, values in grains.items()
        )
    )
    return df.select(
        inline(grain_keys), *(c for c in df.columns if c not in INSURER_MONTH)
    )


def with_grand_total_row(df: DataFrame) -> DataFrame:
    """Add a row of nulls at grain ``all`` so that empty input still produces a grand total."""
    return union_all(
        [df, df.sparkSession.range(0, 1, 1, 1).selectExpr("'all' AS grain")]
    )


def total(name: str) -> Column:
    return coalesce(F.sum(name), lit(0)).alias(name)


def get_linked_values(objects: DataFrame) -> DataFrame:
    """Return the non-null URLs (``is_file``) and plan ids of dated objects that have links."""
    objects_with_links = filter_dated(objects).where(link_count() > 0)
    value_arrays = objects_with_links.select(
        *INSURER_MONTH, array(URLS, PLAN_IDS).alias("lists")
    )
    is_file = (col("side") == 0).alias("is_file")
    return (
        explode_objects(value_arrays, posexplode("lists").alias("side", "values"))
        .select(*INSURER_MONTH, is_file, explode("values").alias("value"))
        .where(col("value").isNotNull())
    )


def _count_distinct_values(objects: DataFrame) -> DataFrame:
    """Return partial ``files`` and ``plan_ids`` counts that sum to each grain's distinct counts.

    Values with the same set of insurer-months are pre-aggregated to avoid replicating each URL
    per grain.
    """
    partial_counts = (
        get_linked_values(objects)
        .distinct()
        .groupBy(xxhash64("value"), "value", "is_file")
        .agg(sort_array(collect_list(struct(*INSURER_MONTH))).alias("places"))
        .groupBy("places")
        .agg(
            count_if("is_file").alias("files"),
            count_if(~col("is_file")).alias("plan_ids"),
        )
    )

    def build_grain_key(
        grain: str, insurer: Column | None = None, month: Column | None = None
    ) -> Column:
        values = (lit(value).cast("string") for value in (grain, insurer, month))
        return struct(*map(Column.alias, values, ["grain", *INSURER_MONTH]))

    insurers, months = (array_distinct(f"places.{name}") for name in INSURER_MONTH)
    grain_keys = concat(
        transform(
            "places",
            lambda key: build_grain_key(
                "insurer_month", key.insurer, key.reporting_month
            ),
        ),
        transform(insurers, lambda insurer: build_grain_key("insurer", insurer)),
        transform(months, lambda month: build_grain_key("month", month=month)),
        array(build_grain_key("all")),
    )
    return partial_counts.select(inline(grain_keys), "files", "plan_ids")


def compute_publication_totals(objects: DataFrame) -> DataFrame:
    """Count documents, objects, links, distinct files and plan ids, with subtotals and a total."""
    document_counts = (
        objects.select("object_id", *DOCUMENT_KEY, link_count().alias("links"))
        .distinct()
        .groupBy(*DOCUMENT_KEY)
        .agg(lit(1).alias("documents"), count("*").alias("objects"), total("links"))
    )
    return (
        with_grand_total_row(
            union_all(
                [
                    expand_grains(filter_dated(document_counts)),
                    _count_distinct_values(objects),
                ]
            )
        )
        .groupBy("grain", *INSURER_MONTH)
        .agg(*map(total, ["documents", "objects", "links", "files", "plan_ids"]))
        .withColumn("links_per_file", try_divide("links", "files"))
    )


def rank_shared_files(objects: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` files by distinct plan ids per insurer and month, with plan shares."""
    rank_window = Window.partitionBy(*INSURER_MONTH).orderBy(desc("plan_ids"), "url")
    top_files = (
        get_plan_url_pairs(objects)
        .groupBy(*INSURER_MONTH, "url")
        .agg(count("*").alias("plan_ids"))
        .withColumn("file_rank", row_number().over(rank_window))
        .where(col("file_rank") <= top_n)
    )
    plan_totals = (
        explode_objects(
            get_id_and_url_sets(objects), explode("plan_ids").alias("plan_id")
        )
        .groupBy(*INSURER_MONTH)
        .agg(count_distinct("plan_id").alias("all_plan_ids"))
    )
    plan_share = col("plan_ids") / col("all_plan_ids")
    return top_files.join(plan_totals, list(INSURER_MONTH)).select(
        *INSURER_MONTH, "file_rank", "url", "plan_ids", plan_share.alias("plan_share")
    )


def compute_file_overlap(objects: DataFrame) -> DataFrame:
    """Compute the shared file name count and Jaccard similarity per month and insurer pair.

    Names with the same set of insurers are pre-aggregated, so pair generation runs once per
    distinct insurer set and does not grow with the number of files.
    """
    month_col = "reporting_month"
    insurer_sets = (
        get_file_listings(filter_dated(objects))
        .select(
            month_col, evaluate_once(bare_file_name("url")).alias("name"), "insurer"
        )
        .where(col("name") != "")
        .distinct()
        .groupBy(month_col, "name")
        .agg(sort_array(collect_list("insurer")).alias("insurers"))
        .groupBy(month_col, "insurers")
        .agg(count("*").alias("names"))
        .select("*", posexplode("insurers").alias("at", "insurer"))
    )
    name_counts = insurer_sets.groupBy(month_col, "insurer").agg(F.sum("names"))
    remaining_insurers = F.slice("insurers", col("at") + 2, array_size("insurers"))
    overlap = (
        insurer_sets.withColumn("insurer_b", explode(remaining_insurers))
        .groupBy(month_col, col("insurer").alias("insurer_a"), "insurer_b")
        .agg(F.sum("names").alias("shared_names"))
    )
    for side in "ab":
        side_counts = name_counts.toDF(month_col, f"insurer_{side}", f"names_{side}")
        overlap = join_skewed(overlap, side_counts, [month_col, f"insurer_{side}"])
    jaccard = expr("shared_names / (names_a + names_b - shared_names)")
    return overlap.select(
        month_col, "insurer_a", "insurer_b", "shared_names", jaccard.alias("jaccard")
    )


def build_plan_directory(objects: DataFrame) -> DataFrame:
    """Merge spelling variants into one row per plan with its most frequent name and market type."""
    plan_key = ["insurer", "id_key", "name_key"]
    plan_fields = ["plan_id", "plan_name", "plan_market_type"]
    time_range_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]
    variants = (
        objects.select(
            "object_id",
            "insurer",
            "landed_at",
            select_plan_fields(*plan_fields).alias("plans"),
        )
        .distinct()
        .select("insurer", "landed_at", inline("plans"))
        .groupBy("insurer", *plan_fields)
        .agg(
            count("*").alias("votes"),
            F.min("landed_at").alias("first"),
            F.max("landed_at").alias("last"),
        )
        .withColumn("id_key", id_key("plan_id"))
        .withColumn("name_key", evaluate_once(name_key("plan_name")))
        .where((col("id_key") != "") & (col("name_key") != ""))
    )
    # Unpivot name and market type (`ballot` 0 and 1) so the same two aggregations find both modes.
    unpivoted_fields = posexplode(array("plan_name", "plan_market_type")).alias(
        "ballot", "value"
    )
    is_name = col("ballot") == 0
    is_market_type = (col("ballot") == 1) & col("value").isNotNull()

    def get_most_frequent_value(condition: Column) -> Column:
        return F.min(when(condition, struct(-col("votes"), "value")))["value"]

    return (
        variants.select("*", unpivoted_fields)
        .groupBy(*plan_key, "ballot", "value")
        .agg(F.sum("votes").alias("votes"), *time_range_aggs)
        .groupBy(*plan_key)
        .agg(
            get_most_frequent_value(is_name).alias("plan_name"),
            get_most_frequent_value(is_market_type).alias("plan_market_type"),
            F.sum(when(is_name, col("votes"))).alias("mentions"),
            count_if(is_name).alias("spellings"),
            F.min("first").alias("first_landed_at"),
            F.max("last").alias("last_landed_at"),
        )
    )
