"""Test query plan scalability: skew handling, column pruning and shuffle counts."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, md5, repeat, row_number, when, xxhash64

from rateatlas.operators import sponsors
from rateatlas.operators.index import index_rows
from rateatlas.operators.reports import compute_publication_totals
from rateatlas.operators.skew import first_per_key, join_skewed, with_group_row_number
from rateatlas.plans import (
    audits,
    catalogs,
    datasets,
    documents,
    lookups,
    networks,
    reports,
)
from rateatlas.sources.tables import read_objects
from tests.builders import FEBRUARY, BASE_TIMESTAMP, landed, create_objects_df
from tests.support import assert_same_rows


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def create_skewed_df(spark) -> DataFrame:
    key = when(col("id") % 3 > 0, col("id") % 997)
    return spark.range(0, 30_000, 1, 8).select(
        key.alias("key"), xxhash64("id").alias("value")
    )


def test_join_with_own_aggregate_splits_skewed_partition(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = create_skewed_df(session)
    joined_df = join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    count_checks_df = joined_df.groupBy("key").agg(
        count("value") == F.max("count"), F.max("value")
    )

    assert [row[1] for row in count_checks_df.collect()] == [True] * 998
    assert "skew=true" in get_query_plan(count_checks_df)


def test_distributed_row_number_matches_window_function(spark):
    skewed_df = create_skewed_df(spark)
    key_window = Window.partitionBy("key")
    expected_df = skewed_df.select(
        "*", row_number().over(key_window.orderBy("value")), count("*").over(key_window)
    )
    assert_same_rows(with_group_row_number(skewed_df, ["key"], ["value"]), expected_df)


def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir):
    for ranked_df in (
        first_per_key(create_skewed_df(spark), ["key"], ["value"]),
        reports.top_shared_files(spark, sample_dir),
    ):
        assert re.search(r"row_number\(\), \d+, Partial", get_query_plan(ranked_df))


def test_flattening_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in get_query_plan(
        datasets.flatten_plan_files(spark, sample_dir)
    )


def test_index_build_shuffles_once_without_exploding_plan_file_links(spark, sample_dir):
    query_plan = get_query_plan(
        index_rows(read_objects(spark, sample_dir), BASE_TIMESTAMP)
    )
    operators = re.findall(r"^\(\d+\) (\w+)", query_plan, re.MULTILINE)
    # Exploding a single-element array adds no rows: see ``evaluate_once``.
    explode_count = operators.count("Generate") - len(
        re.findall(r"explode\(array\(\w+#\d+\)\)", query_plan)
    )
    assert (explode_count, operators.count("Exchange")) == (1, 1)


@pytest.mark.parametrize(
    "query",
    [
        audits.dropped_object_audit,
        audits.file_name_collisions,
        audits.plans_without_files,
        audits.stored_index_reconciliation,
        catalogs.canonical_file_index,
        catalogs.plan_file_history,
        catalogs.plan_insurer_switches,
        catalogs.plan_renames,
        catalogs.signed_url_deadlines,
        documents.route_documents,
        lookups.answer_lookup_requests,
        lookups.download_manifest,
        lookups.literal_lookup_mistakes,
        lookups.resolve_file_states,
        lookups.state_plan_type_coverage,
        networks.network_bundles,
        reports.approx_fanout_quantiles,
        reports.approx_heavy_keys,
        reports.insurer_file_overlap,
        reports.insurer_month_rollup,
        reports.top_shared_files,
    ],
)
def test_queries_prune_nested_columns_and_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, query
):
    query_plan = get_query_plan(query(spark, sample_dir))
    read_schemas = " ".join(re.findall("ReadSchema: .*", query_plan))
    assert read_schemas and not re.search(
        "description|plan_market_type|payload", read_schemas
    )
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", query_plan)


def test_fuzzy_match_partitions_scale_with_sponsor_name_count(spark):
    def get_partition_count(num_names: int) -> int:
        name_col = repeat(md5(col("id").cast("string")), 100).alias("stated")
        plans_df = spark.range(num_names).select(name_col, col("id").alias("own_id"))
        query_plan = get_query_plan(sponsors._resolve_canonical_names(plans_df, 8, 5))
        return int(
            re.search(
                r"hashpartitioning\(key#\w+, (\d+)\), REPARTITION_BY_NUM", query_plan
            )[1]
        )

    assert get_partition_count(20_000) >= 128 and get_partition_count(40_000) >= 256


def test_rollup_aggregates_values_before_expanding_grains(spark):
    rows = [landed(["1"], ["a", "b"]), landed(["1", "a"], ["a"], FEBRUARY)]
    rows += [landed(["2"], ["a", "c"], insurer="other")]
    totals_df = compute_publication_totals(create_objects_df(spark, rows))
    assert not re.search(r"Keys .*grain#.*value#", get_query_plan(totals_df))
    assert_same_rows(
        totals_df.where("grain != 'insurer_month'").select(
            "grain", "files", "plan_ids"
        ),
        [
            ("insurer", 2, 2),
            ("insurer", 2, 1),
            ("month", 3, 2),
            ("month", 1, 2),
            ("all", 3, 3),
        ],
    )
