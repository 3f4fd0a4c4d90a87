"""Tests for the error bounds and persistence of distinct-count sketches and Bloom filters."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from rateatlas.jobs.summaries import (
    monthly_sketches,
    store_sketches,
    url_filter_dataset,
)
from rateatlas.operators.summaries import (
    probe_bloom_filter,
    estimate_distinct_totals,
    url_filter,
)
from rateatlas.plans import reports
from tests import brute_force as slow
from tests.builders import FEBRUARY, JANUARY, create_df, landed, create_objects_df
from tests.support import assert_same_rows, read_table_rows


def test_approx_distinct_counts_are_within_tolerance_at_every_grain(spark, data_dir):
    links = defaultdict(list)
    for (insurer, month), rows in slow.group_by_insurer_month(
        read_table_rows(data_dir, "toc_objects")
    ).items():
        if group_links := slow.get_links(rows):
            links["insurer_month", insurer, month] += group_links
            links["insurer", insurer, None] += group_links
            links["month", None, month] += group_links
            links["all", None, None] += group_links

    estimates = reports.approx_distinct_rollup(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in estimates], [(*k, len(v)) for k, v in links.items()]
    )
    for row in estimates:
        urls = {url for _, url in links[row[:3]]} - {None}
        plan_ids = {plan["plan_id"] for plan, _ in links[row[:3]]} - {None}
        assert row.approx_files == pytest.approx(len(urls), rel=0.03)
        assert row.approx_plan_ids == pytest.approx(len(plan_ids), rel=0.03)


def test_sketches_have_bounded_size_and_merge_across_runs(spark, warehouse):
    for name, file_ids in [
        (JANUARY, range(9)),
        (FEBRUARY, range(60_000)),
        (JANUARY, range(80_000)),
    ]:
        store_sketches(
            create_objects_df(spark, [landed(["1"], map(str, file_ids), name)]),
            warehouse,
        )

    sketches_df = monthly_sketches(warehouse).read()
    grand_total = estimate_distinct_totals(sketches_df).where("grain = 'all'").first()
    assert grand_total.links == 140_000
    assert grand_total.approx_files == pytest.approx(80_000, rel=0.03)
    assert sketches_df.agg(F.max(length("file_sketch"))).first()[0] < 33_000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir, warehouse
):
    stored_urls = {
        (row["insurer"], row["url"])
        for row in read_table_rows(data_dir, "stored_index")
    }
    listed_urls = {
        (row["insurer"], url)
        for row in read_table_rows(data_dir, "toc_objects")
        for url in set(slow.get_urls(row)) - {None}
    }
    probe_results = reports.approx_stored_url_screen(
        spark, data_dir, warehouse.root
    ).collect()

    assert_same_rows([row[:2] for row in probe_results], listed_urls)
    assert {row.maybe_stored for row in probe_results} == {True, False}
    flagged_urls = {row[:2] for row in probe_results if row.maybe_stored}
    assert flagged_urls >= listed_urls & stored_urls
    assert len(flagged_urls - stored_urls) <= 0.005 * len(listed_urls - stored_urls) + 2
    assert {dtype for _, dtype in url_filter_dataset(warehouse).read().dtypes} == {
        "bigint"
    }


def test_empty_bloom_filter_matches_no_urls(spark):
    bloom_filter = url_filter(create_df(spark, "stored_index", []))
    result_df = probe_bloom_filter(
        create_objects_df(spark, [landed([], ["a"])]), bloom_filter
    )
    assert_same_rows(result_df, [("acme", "a", False)])
