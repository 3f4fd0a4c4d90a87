"""Test that aggregation input per task stays bounded regardless of how much an input file expands."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from rateatlas.jobs.datasets import Delivery
from rateatlas.jobs.upserts import current_objects, upsert_objects
from rateatlas.operators import skew
from rateatlas.sources.dataset import Dataset
from rateatlas.sources.warehouse import Warehouse
from tests.builders import BASE_TIMESTAMP, landed, create_objects_df
from tests.support import assert_same_rows
from tests.test_skew import get_query_plan

TARGET_PARTITION_ROWS = 200
URLS = [f"host/NY_{n}" for n in range(30 * TARGET_PARTITION_ROWS)]


@pytest.fixture(autouse=True)
def small_shares(monkeypatch) -> None:
    monkeypatch.setattr(
        skew, "SORTED_ROWS_PER_TASK", TARGET_PARTITION_ROWS, raising=False
    )


def max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_index_aggregation_bounds_partition_size(spark):
    index_df = Delivery.of(create_objects_df(spark, [landed(["1"], URLS)])).index_rows(
        BASE_TIMESTAMP
    )
    assert_same_rows(index_df.select("url"), zip(URLS))
    assert max_partition_rows(index_df) <= 1.5 * TARGET_PARTITION_ROWS


def test_hot_key_is_spread_across_partitions_for_partial_aggregation(spark):
    skewed_df = spark.range(0, 40 * TARGET_PARTITION_ROWS, 1, 40).select(
        (col("id") < 0).alias("key")
    )
    repartitioned_df = skew.repartition_by_weight(skewed_df, ["key"])
    assert max_partition_rows(repartitioned_df) <= 5 * TARGET_PARTITION_ROWS
    assert_same_rows(
        repartitioned_df.groupBy("key").count(), [(False, 40 * TARGET_PARTITION_ROWS)]
    )


def test_state_index_aggregation_bounds_partition_size(spark):
    objects_df = create_objects_df(
        spark, [landed(["1"], URLS), landed(["1"], [URLS[0], "host/CA_1"])]
    )
    index_df = Delivery.of(objects_df).index_rows(BASE_TIMESTAMP, "NY")
    assert_same_rows(index_df.select("url"), zip(URLS))
    assert max_partition_rows(index_df) <= 1.5 * TARGET_PARTITION_ROWS


def test_upsert_sizes_partitions_by_element_count(spark, warehouse, monkeypatch):
    original_replace = Dataset.replace
    max_row_counts = []

    def measure_and_replace(dataset, df, partitions):
        max_row_counts.append(max_partition_rows(df))
        original_replace(dataset, df, partitions)

    monkeypatch.setattr(Dataset, "replace", measure_and_replace)
    initial_rows = [landed(["1"], URLS[:8], object_no=n) for n in range(600)]
    correction = landed(["2"], None, minute=1, object_no=0)
    upsert_objects(
        create_objects_df(spark, [correction, *initial_rows, initial_rows[1]]),
        warehouse,
    )

    assert_same_rows(
        current_objects(warehouse).read().select("object_id", "versions"),
        [
            (correction["object_id"], 2),
            *((row["object_id"], 1) for row in initial_rows[1:]),
        ],
    )
    assert 10 * max(max_row_counts) <= 2 * TARGET_PARTITION_ROWS


def test_upsert_deduplicates_and_counts_objects_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    session, query_plans = spark.newSession(), []
    session.conf.set(
        "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism + 4
    )
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(
        Dataset,
        "replace",
        lambda _, df, partitions: query_plans.append(get_query_plan(df)),
    )
    objects_df = create_objects_df(
        session, [landed(["1"], URLS[:8]) for _ in range(40)]
    )
    upsert_objects(objects_df, Warehouse(session, str(tmp_path)))

    # Partition pruning subqueries duplicate the plan but only execute with a broadcast join.
    main_plan = query_plans[0].partition("===== Subqueries")[0]
    operators = re.findall(
        r"^\(\d+\) (\w+)\nInput .*in_network_files", main_plan, re.MULTILINE
    )
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)
