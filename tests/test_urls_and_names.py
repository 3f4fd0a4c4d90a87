"""Tests for parsing and matching URLs and names. All URL signatures are synthetic."""

import pytest
from pyspark.sql.functions import explode, lit

from rateatlas.functions import months, urls
from rateatlas.operators.history import find_plan_renames
from rateatlas.operators.index import compute_download_deadlines, index_rows
from rateatlas.operators.links import flatten, plan_rows
from rateatlas.operators.lookup import find_lookup_mismatches, match_files_to_plans
from tests.builders import FEBRUARY, BASE_TIMESTAMP, at, landed, create_objects_df, plan
from tests.support import assert_same_rows

PARSER_CASES = {
    urls.file_name: {
        "https://x/a.gz": "a.gz",
        "x/a.gz?sig=1/2": "2",
        "https://x/": "",
        "a": "a",
    },
    urls.document_name: {"https://x.y/a.b.json.gz": "a", "a": "a"},
    urls.is_gzip: {"a.json.gz": True, "a.json.gz?sig=1": False, "a.GZ": False},
    urls.first_piece: {"NY_a": "NY", "NY": "NY", "_NY": ""},
    urls.third_piece: {
        "a__NY_b": "NY",
        "a_b_NY.json": "NY.json",
        "a_b_": "",
        "a_b": None,
    },
    urls.file_stem: {"x/2025-01-31_a_2025-02.json?b/c": "_a_.json"},
    urls.canonical_url: {" HTTPS://X.Y/A#b?c ": "https://x.y/A", "X/A": "X/A"},
    urls.expires_at: {
        "a?Expires=1735693200&Signature=x": at(60),
        "a?X-Amz-Expires=120&X-Amz-Date=20250101T000100Z": at(3),
        "a?X-Goog-Date=20250101T000000Z&X-Goog-Expires=60": at(1),
        "a?sp=r&se=2025-01-01T02%3A00%3A00Z&sig=x": at(120),
        "a?se=2025-13-01T00:00:00Z": None,
        "a?X-Amz-Expires=120": None,
        "a?Expires=99999999999999999999": None,
    },
    months.reporting_month: {
        "a_2024-13-99_2025-01-01": "13-2024",
        "2024-01_index": None,
    },
}


@pytest.mark.parametrize("function", PARSER_CASES, ids=lambda parser: parser.__name__)
def test_parser_returns_expected_values(spark, function):
    cases = PARSER_CASES[function] | {None: None}
    input_df = spark.range(1).select(explode(lit(list(cases))).alias("text"))
    assert_same_rows(input_df.select("text", function("text")), cases.items())


def test_duplicate_and_mirror_urls_fan_out_plan_and_result_rows_but_not_index(spark):
    mirror_urls = [
        "x/NY_a_b.json",
        "y/NY_a_b.json",
        "x/NY_a_b.json",
        "short",
        None,
        "x/",
    ]
    objects_df = create_objects_df(
        spark,
        [
            landed(
                [plan("1"), plan("2", "B HMO")],
                ["x/NY_a_b.json?sig=1/2", "x/aa_b_NY.json"],
            ),
            landed([plan("3")], []),
            landed([plan("4")], None),
            landed([plan("1")], mirror_urls),
            landed(None, ["x/zz_q_NY_1.json"]),
        ],
    )
    index_df = index_rows(objects_df, BASE_TIMESTAMP)
    result_df = match_files_to_plans(index_df, plan_rows(objects_df), "NY", "PPO")
    assert (flatten(objects_df).count(), index_df.count()) == (10, 7)
    assert_same_rows(
        result_df.select("file_url"), [["x/NY_a_b.json"], ["y/NY_a_b.json"]] * 3
    )


def test_download_deadline_uses_latest_url_expiry(spark):
    one_hour = "?Expires=1735693200"
    two_hours = "?Expires=1735696800"
    rows = [
        landed(["1"], [f"a{two_hours}", f"open{one_hour}", "open"], minute=30),
        landed(
            ["1"], [f"a{one_hour}", f"a{two_hours}", f"dead{one_hour}", None], minute=90
        ),
    ]
    assert_same_rows(
        compute_download_deadlines(create_objects_df(spark, rows)).select(
            "download_url", "hours_left"
        ),
        [(f"a{two_hours}", 1.5), (f"dead{one_hour}", -0.5)],
    )


def test_literal_lookup_mismatches_identify_failing_rule(spark):
    names = ["Acme PPO", "Acme P.P.O.", "SUPPORT HMO", None]
    rows = [
        landed(
            [plan(name=name) for name in names], ["NY_a", "a-ny.json", "SUNY_a", None]
        )
    ]
    assert_same_rows(
        find_lookup_mismatches(create_objects_df(spark, rows), "NY", "PPO").drop(
            "insurer", "reporting_month"
        ),
        [
            ("NY_a", "Acme P.P.O.", 1, "missed", False, True),
            ("NY_a", "SUPPORT HMO", 1, "wrongly_taken", False, True),
            ("a-ny.json", "Acme PPO", 1, "missed", True, False),
            ("a-ny.json", "Acme P.P.O.", 1, "missed", True, True),
        ],
    )


def test_plan_rename_requires_exactly_one_removed_and_one_added_name(spark):
    before = [
        ("1-1", "Old"),
        ("1-1", "Kept"),
        ("2", "A"),
        ("2", "B"),
        ("3", "Same"),
        ("0", "X"),
    ]
    after = [("11", "New"), ("11", "Kept"), ("2", "C"), ("3", " SAME"), ("0", "Y")]
    rows = [
        landed([plan(*plan_args) for plan_args in before]),
        landed([None, *(plan(*plan_args) for plan_args in after)], name=FEBRUARY),
    ]
    assert_same_rows(
        find_plan_renames(create_objects_df(spark, rows)),
        [("acme", "11", "02-2025", "old", "new")],
    )
