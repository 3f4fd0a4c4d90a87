"""Tests for mixing data sources according to weight schedules."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, element_at, lit

from rateatlas.llm.curriculum import in_training_order, apply_curriculum
from tests.llm.corpora import create_docs_df
from tests.support import assert_same_rows

DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def make_schedule_column(**weights_by_source):
    map_args = (lit(part) for entry in weights_by_source.items() for part in entry)
    return element_at(create_map(*map_args), col("source"))


def test_source_mix_follows_schedules_throughout_training(spark):
    sources = ["rising", "falling", "pausing"]
    docs_df = create_docs_df(
        spark,
        [(n, "one two three", sources[n % 3]) for n in range(2_400)],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    schedule = make_schedule_column(
        rising=[0, 2], falling=[2, 0], pausing=[4, 0, 0, 0, 4]
    )
    ordered_rows = in_training_order(docs_df, schedule).collect()

    assert sorted(row.doc_id for row in ordered_rows) == list(range(2_400))
    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    quarter_counts = {source: [0] * 4 for source in sources}
    for row in ordered_rows:
        quarter_counts[row.source][int(4 * row.position)] += 1
    rising_counts = [50, 150, 250, 350]
    assert quarter_counts == {
        "rising": rising_counts,
        "falling": rising_counts[::-1],
        "pausing": [400, 0, 0, 400],
    }


def test_budget_above_epoch_cap_is_redistributed_iteratively(spark):
    sources = ["tiny"] * 10 + ["small"] * 200 + ["large"] * 790 + ["unwanted"] * 200
    docs_df = create_docs_df(
        spark,
        [(n, "word", source) for n, source in enumerate(sources)],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    schedule = make_schedule_column(
        tiny=[1, 1], small=[1, 1], large=[1, 1], unwanted=[0, 0]
    )
    plan_df, repartitioned_plan_df = (
        apply_curriculum(df, schedule, 0.9, 2)
        for df in (docs_df, docs_df.repartition(7))
    )
    assert_same_rows(
        plan_df.groupBy("source", "target").agg(F.sum("taken"), F.max("taken")),
        [("tiny", 20, 20, 2), ("small", 400, 400, 2)]
        + [("large", 660, 660, 1), ("unwanted", 0, 0, 0)],
    )
    assert_same_rows(plan_df, repartitioned_plan_df)


def test_handles_null_empty_duplicate_and_very_long_rows(spark):
    rows = [(1, "a b", "s")] * 2 + [
        (None, "w " * 200_000, None),
        (2, None, "t"),
        (3, "", "s"),
    ]
    plan_df = apply_curriculum(
        create_docs_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA),
        lit([1, 1]),
        budget=3,
        max_epochs=2,
    )
    assert_same_rows(
        plan_df.select("doc_id", "size", "source_size", "target", "taken"),
        [
            *[(1, 2, 4, 8, 4)] * 2,
            (None, 2e5, 2e5, 4e5, 4e5),
            (2, 0, 0, 0, 0),
            (3, 0, 4, 8, 0),
        ],
    )


def test_source_without_schedule_raises(spark):
    with pytest.raises(SparkRuntimeException, match="schedule needs"):
        apply_curriculum(
            create_docs_df(spark, [(1, "a", "new")], DOCS_WITH_SOURCE_SCHEMA),
            make_schedule_column(old=[1, 1]),
        )


def test_plan_steps_and_offsets_match_global_training_order(spark):
    rows = [(n, "word " * (n % 7), ["rising", "falling"][n % 2]) for n in range(200)]
    curriculum_args = (
        create_docs_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA),
        make_schedule_column(rising=[1, 5], falling=[2, 0]),
        1.3,
        2,
    )
    plan_rows = apply_curriculum(*curriculum_args).collect()
    actual = [
        (*step_and_offset, row.doc_id)
        for row in plan_rows
        for step_and_offset in zip(row.steps, row.offsets)
    ]

    expected, word_offset = [], 0
    for step, row in enumerate(in_training_order(*curriculum_args).collect()):
        expected.append((step, word_offset, row.doc_id))
        word_offset += len(row.text.split())
    assert sorted(actual) == expected
    assert len(plan_rows) == 200 and {len(row.steps) for row in plan_rows} == {0, 1, 2}
