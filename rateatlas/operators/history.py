"""Change detection between months and between fetches of the same document."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    col,
    collect_set,
    count_if,
    exists,
    explode,
    get,
    inline,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    when,
)

from rateatlas.functions.months import format_month
from rateatlas.functions.objects import (
    PLAN_IDS,
    URLS,
    evaluate_once,
    distinct_non_null,
    select_plan_fields,
)
from rateatlas.functions.plan_fields import (
    employer_id,
    id_key,
    is_non_placeholder_id,
    name_key,
)
from rateatlas.functions.urls import file_stem
from rateatlas.operators.links import (
    filter_valid_months,
    links,
    get_file_listings,
    explode_objects,
)
from rateatlas.operators.skew import join_skewed, with_group_row_number, union_all
from rateatlas.runtime import materialize
from rateatlas.schemas import DOCUMENT_KEY
from rateatlas.sources.documents import read_documents, with_name_and_month


def _compare_periods(
    df: DataFrame, key_cols: list[str], period: Column, next_period: Column
) -> DataFrame:
    """Flag whether each key occurs in a ``period`` (``now``) and in the previous one (``before``).

    Each row is also emitted for ``next_period``, so a single aggregation replaces a full outer
    self-join.
    """
    periods = array(
        struct(period.alias("period"), lit(True).alias("own")),
        struct(next_period.alias("period"), lit(False).alias("own")),
    )
    return (
        df.select(*key_cols, inline(periods))
        .where(col("period").isNotNull())
        .groupBy(*key_cols, "period")
        .agg(F.max("own").alias("now"), F.max(~col("own")).alias("before"))
    )


def _consecutive_month_ranges(months: Column) -> Column:
    """Return the ``first`` and ``last`` month of each consecutive range in a sorted month array."""
    starts = F.filter(
        months, lambda month, i: ~get(months, i - 1).eqNullSafe(month - 1)
    )
    ends = F.filter(months, lambda month, i: ~get(months, i + 1).eqNullSafe(month + 1))
    return arrays_zip(starts.alias("first"), ends.alias("last"))


def compute_usage_periods(objects: DataFrame) -> DataFrame:
    """Return the ranges of consecutive months in which each plan used each file stem.

    The set collected per plan and stem is bounded by the number of months, not of links.
    """
    objects_with_plans = (
        filter_valid_months(objects)
        .select(
            "insurer",
            "month",
            distinct_non_null(PLAN_IDS).alias("ids"),
            col(URLS).alias("urls"),
        )
        .where(array_size("ids") > 0)
    )
    month_with_stem = when(
        exists("urls", lambda url: file_stem(url) != ""), col("month")
    )
    latest_months = materialize(
        objects_with_plans.groupBy("insurer").agg(
            F.max(month_with_stem).alias("latest")
        )
    )
    usage_key = ["insurer", "plan_id", "file_stem"]
    usage_periods = (
        explode_objects(objects_with_plans, explode("urls").alias("url"))
        .withColumn("file_stem", evaluate_once(file_stem("url")))
        .where(col("file_stem") != "")
        .withColumn("plan_id", explode("ids"))
        .groupBy("plan_id", "file_stem", "insurer")
        .agg(sort_array(collect_set("month")).alias("months"))
        .select(*usage_key, inline(_consecutive_month_ranges(col("months"))))
    )
    first_month = col("first")
    last_month = col("last")
    return usage_periods.join(latest_months, "insurer").select(
        *usage_key,
        format_month(first_month).alias("first_month"),
        format_month(last_month).alias("last_month"),
        (last_month - first_month + 1).alias("months"),
        (last_month == col("latest")).alias("is_current"),
    )


def compute_file_churn(objects: DataFrame) -> DataFrame:
    """Return the file stems each insurer added or removed since its previous published month."""
    stems = materialize(
        get_file_listings(filter_valid_months(objects))
        .select("insurer", "month", file_stem("url").alias("file_stem"))
        .distinct()
    ).where(col("file_stem") != "")
    window = Window.partitionBy("insurer").orderBy("month")
    month = col("month")

    def build_transition(earlier: Column, later: Column) -> Column:
        return when(
            earlier < later, struct(earlier.alias("earlier"), later.alias("later"))
        )

    transitions = (
        stems.select("insurer", "month")
        .distinct()
        .withColumn("step_in", build_transition(lag(month).over(window), month))
        .withColumn("step_out", build_transition(month, lead(month).over(window)))
    )
    with_transitions = join_skewed(stems, transitions, ["insurer", "month"])
    return (
        _compare_periods(
            with_transitions, ["insurer", "file_stem"], col("step_in"), col("step_out")
        )
        .where(col("now") != col("before"))
        .select(
            "insurer",
            format_month(col("period.later")).alias("reporting_month"),
            "file_stem",
            format_month(col("period.earlier")).alias("previous_month"),
            when(col("now"), "added").otherwise("removed").alias("change"),
        )
    )


def find_insurer_switches(objects: DataFrame) -> DataFrame:
    """Find employers that left one insurer and joined another in consecutive calendar months."""
    plans = select_plan_fields("plan_id", "plan_id_type").alias("plans")
    employers = (
        explode_objects(
            filter_valid_months(objects).select("insurer", "month", plans),
            inline("plans"),
        )
        .withColumn(
            "employer_id", evaluate_once(employer_id("plan_id", "plan_id_type"))
        )
        .where(col("employer_id").isNotNull())
    )
    month = col("month")
    changes = _compare_periods(
        employers, ["employer_id", "insurer"], month, month + 1
    ).where(col("now") != col("before"))
    join_key = ["employer_id", "period"]
    removed = changes.where("before").select(
        *join_key, col("insurer").alias("from_insurer")
    )
    added = changes.where("now").select(*join_key, col("insurer").alias("to_insurer"))
    return removed.join(added, join_key).select(
        "employer_id",
        format_month(col("period")).alias("reporting_month"),
        "from_insurer",
        "to_insurer",
    )


def find_plan_renames(objects: DataFrame) -> DataFrame:
    """Find plan ids with exactly one name removed and one added since the previous month.

    An employer's plans share an id, so with more changes the old-to-new mapping is ambiguous.
    Ids and names are compared by their normalised keys, so formatting differences are ignored.
    """
    plans = select_plan_fields("plan_id", "plan_name").alias("plans")
    names = (
        explode_objects(
            filter_valid_months(objects).select("insurer", "month", plans),
            inline("plans"),
        )
        .where(is_non_placeholder_id("plan_id"))
        .withColumn("name_key", evaluate_once(name_key("plan_name")))
        .where(col("name_key") != "")
        .withColumn("id_key", id_key("plan_id"))
    )
    month = col("month")
    in_current = col("now")
    in_previous = col("before")
    return (
        _compare_periods(names, ["insurer", "id_key", "name_key"], month, month + 1)
        .where(in_current != in_previous)
        .groupBy(
            "insurer", "id_key", format_month(col("period")).alias("reporting_month")
        )
        .agg(
            F.min(when(in_previous, col("name_key"))).alias("old_name_key"),
            F.min(when(in_current, col("name_key"))).alias("new_name_key"),
            ((count_if(in_previous) == 1) & (count_if(in_current) == 1)).alias(
                "one_for_one"
            ),
        )
        .where("one_for_one")
        .drop("one_for_one")
    )


def diff_refetches(documents: DataFrame) -> DataFrame:
    """Count the plan-to-file mappings that each readable refetch added, removed and kept.

    Documents that were fetched only once are not parsed.
    """
    named_documents = with_name_and_month(documents)
    refetched = materialize(
        named_documents.groupBy(*DOCUMENT_KEY).count().where("count > 1")
    )
    parsed = read_documents(
        named_documents.join(refetched, list(DOCUMENT_KEY), "left_semi"),
        ["fetch_id", *DOCUMENT_KEY, "fetched_at"],
    )
    fetches = with_group_row_number(
        parsed.readable(), DOCUMENT_KEY, ["fetched_at", "fetch_id"]
    )
    fetch_number = col("number")

    mapping_key = [*DOCUMENT_KEY, "plan_id", "plan_name", "url"]
    numbered_objects = parsed.objects().join(
        fetches.select("fetch_id", "number"), "fetch_id"
    )
    changes = _compare_periods(
        links(numbered_objects, "plan_id", "plan_name"),
        mapping_key,
        fetch_number,
        fetch_number + 1,
    )
    fetch_id_dfs = [
        fetches.select(*DOCUMENT_KEY, fetch_number.alias("period"), "fetch_id"),
        fetches.selectExpr(
            *DOCUMENT_KEY, "number + 1 AS period", "fetch_id AS previous"
        ),
    ]
    in_current = col("now")
    in_previous = col("before")
    return (
        union_all([changes, *fetch_id_dfs])
        .groupBy(*DOCUMENT_KEY, "period")
        .agg(
            F.max("fetch_id").alias("fetch_id"),
            F.max("previous").alias("previous_fetch_id"),
            count_if(in_current & ~in_previous).alias("added"),
            count_if(in_previous & ~in_current).alias("removed"),
            count_if(in_current & in_previous).alias("kept"),
        )
        .dropna(subset=["fetch_id", "previous_fetch_id"])
        .select(
            "fetch_id", *DOCUMENT_KEY, "previous_fetch_id", "added", "removed", "kept"
        )
    )
