"""Model predictions are accurate on held-out rows and do not leak a row's own label."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import every, rlike

from rateatlas.operators.bayes import predict_held_out
from rateatlas.operators.sponsors import resolve_plan_sponsors
from rateatlas.operators.templates import infer_name_templates
from rateatlas.plans import models
from tests import brute_force as slow
from tests.builders import FEBRUARY, landed, create_objects_df, plan, create_states_df
from tests.support import assert_same_rows, read_table_rows

ITEMS_SCHEMA = (
    "id int, tokens array<string>, votes array<struct<label: string, count: bigint>>"
)


def test_predictions_match_leave_one_out_reference(spark):
    rng = random.Random(2)
    items = []
    for n in range(60):
        tokens = rng.sample("abcdef", rng.randint(0, 3))
        items.append((n, tokens, list(Counter(rng.choices("XYZ", k=n % 4)).items())))
    items.append((60, ["a", "own"], [("only mine", 9)]))
    result = predict_held_out(spark.createDataFrame(items, ITEMS_SCHEMA))
    predictions = {row.id: row for row in result.predictions.collect()}

    for item_id, tokens, _ in items:
        label_counts, token_label_counts = Counter(), Counter()
        for _, train_tokens, votes in items[:item_id] + items[item_id + 1 :]:
            label_counts.update(dict(votes))
            token_label_counts.update(
                {(token, label): n for token in train_tokens for label, n in votes}
            )
        priors = {label: n / label_counts.total() for label, n in label_counts.items()}
        scores = {
            label: prior
            * math.prod(
                1 + token_label_counts[token, label] / prior for token in tokens
            )
            for label, prior in priors.items()
        }
        assert scores[predictions[item_id].prediction] == pytest.approx(
            max(scores.values())
        )
        confidence = max(scores.values()) / sum(scores.values())
        assert predictions[item_id].confidence == pytest.approx(confidence, abs=1e-4)

    held_out, correct = Counter(), Counter()
    for item_id, _, votes in items:
        for label, n in votes:
            held_out.update({label: n, None: n})
            if label == predictions[item_id].prediction:
                correct.update({label: n, None: n})
    expected = [
        (label, n, correct[label], correct[label] / n) for label, n in held_out.items()
    ]
    assert_same_rows(result.accuracy, expected)


def test_prediction_is_null_only_without_training_data(spark):
    items_df = spark.createDataFrame(
        [(1, ["a"], [("X", 1)]), (2, None, None)], ITEMS_SCHEMA
    )
    assert_same_rows(
        predict_held_out(items_df).predictions, [(1, None, None), (2, "X", 1.0)]
    )


def assert_all_predicted(rows, allowed_labels):
    assert all(row[-2] in allowed_labels and 0 < row.confidence <= 1 for row in rows)


def test_predicts_type_for_every_plan_name(spark, data_dir):
    labels = read_table_rows(data_dir, "plan_labels")
    plans = [
        plan
        for row in read_table_rows(data_dir, "toc_objects")
        for plan in slow.get_plans(row)
    ]
    names = {row["plan_name"] for row in labels + plans} - {None}
    labelled = {row["plan_name"] for row in labels if row["plan_type"]}

    rows = models.classify_plan_type(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(name, name in labelled) for name in names]
    )
    assert_all_predicted(rows, {row["plan_type"] for row in labels} - {None})


def test_imputes_market_type_for_every_plan(spark, data_dir):
    markets_by_plan = defaultdict(set)
    for row in read_table_rows(data_dir, "toc_objects"):
        for plan_record in filter(None, row["reporting_plans"] or []):
            markets = {(plan_record["plan_market_type"] or "").lower()} & {
                "group",
                "individual",
            }
            markets_by_plan[
                plan_record["plan_id"],
                plan_record["plan_id_type"],
                plan_record["plan_name"],
            ] |= markets

    rows = models.impute_market_type(spark, data_dir).collect()
    expected = [
        (*key, min(markets) if len(markets) == 1 else None)
        for key, markets in markets_by_plan.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert_all_predicted(rows, {"group", "individual"})


def test_predicts_state_for_every_file(spark, data_dir):
    codes = {row["state_code"] for row in read_table_rows(data_dir, "state_codes")}
    objects = read_table_rows(data_dir, "toc_objects")
    urls = {url for row in objects for url in slow.get_urls(row)} - {None}

    rows = models.predict_file_state(spark, data_dir).collect()
    expected = [
        (url, next(filter(codes.__contains__, slow.state_pieces(url)), None))
        for url in urls
    ]
    assert_same_rows([row[:2] for row in rows], expected)
    assert_all_predicted(rows, codes)


@pytest.mark.parametrize(
    "report, floors",
    [
        (models.plan_type_accuracy, {None: 0.9}),
        (models.market_type_accuracy, {"group": 0.9, "individual": 0.9}),
        (models.file_state_accuracy, {None: 0.8}),
    ],
)
def test_held_out_accuracy(spark, sample_dir, report, floors):
    accuracies = {
        row.label: row.accuracy for row in report(spark, sample_dir).collect()
    }
    assert all(
        accuracies[label] >= threshold for label, threshold in floors.items()
    ), accuracies


def test_templates_distinguish_states_codes_and_literals(spark):
    state_code_pairs = list(zip(["NY", "CA", "IN", "OR"], ["A1B", "C2D", "EFG", "H3J"]))
    names = [
        f"2025-01_{code}_rates_{state}.json?sig=a/b" for state, code in state_code_pairs
    ]
    names += [f"a+b-{state.lower()}-{code}.zip" for state, code in state_code_pairs]
    names += [f"2025-01-01_in-network_{code}_7.json" for _, code in state_code_pairs]
    names += [
        f"guest.{n}-{word}.json"
        for n, word in enumerate(["alder", "birch", "cedar", "elm"])
    ]
    objects_df = create_objects_df(
        spark, [landed([], [f"https://x/{n}" for n in names], insurer="a+b")]
    )

    templates_df = infer_name_templates(
        objects_df, create_states_df(spark, "NY", "CA", "IN", "OR")
    )
    assert_same_rows(
        templates_df.drop("insurer", "pattern", "example"),
        [
            ("{month}_{code}_rates_{STATE}.json", 4, 0.25, 3, 1, 2, False),
            ("{insurer}-{state}-{code}.zip", 4, 0.25, 2, None, 3, False),
            ("{date}_in-network_{code}_{number}.json", 4, 0.25, None, 1, 2, None),
            ("guest.{number}-{code}.json", 4, 0.25, None, None, 2, None),
        ],
    )


def test_templates_cover_all_file_names_and_match_their_examples(spark, data_dir):
    names = {
        (row["insurer"], slow.url_file_name(re.split("[?#]", url.strip(" "))[0]))
        for row in read_table_rows(data_dir, "toc_objects")
        for url in filter(None, slow.get_urls(row))
    }
    templates_df = models.learn_file_name_templates(spark, data_dir)
    assert_same_rows(
        templates_df.groupBy("insurer").agg(
            F.sum("files"), every(rlike("example", "pattern"))
        ),
        [
            (*insurer_total, True)
            for insurer_total in Counter(
                insurer for insurer, name in names if name
            ).items()
        ],
    )


def test_sponsors_are_resolved_by_id_name_and_fuzzy_match(spark):
    employers = [
        "Alder Farms",
        "Birch Mills",
        "Cedar Labs",
        "Delta Docks",
        "Elm Tools",
        "Fir Boats",
    ]
    known_plans = [
        plan(str(n) * 9, name)
        for n, employer in enumerate(employers, 1)
        for name in (
            f"{employer} Choice PPO 500",
            f"{employer} Select HMO 900",
            "Standard PPO",
        )
    ]
    # Synthetic examples of how another insurer might report the same employers.
    expected_sponsors = {
        ("11-1111111", "Standard PPO"): "111111111",
        (None, "ALDER  FARMS Select P.P.O."): "111111111",
        ("000000000", "Brich Mills Choice EPO"): "222222222",
        ("33333333", "CedarLabs Select"): "333333333",
        ("777777777", "Delta Docks Choice PPO"): "444444444",
        ("888888888", "Elk Tools Choice PPO"): "888888888",
        ("555555555", "Standdard PPO"): "555555555",
        ("666666666", "Standdard PPO"): "666666666",
        (None, "Standard PPO"): None,
        (None, "Gorse Games HMO"): "gorse games",
    }
    rows = [
        landed(known_plans),
        landed([plan(*plan_key) for plan_key in expected_sponsors], insurer="other"),
    ]
    matched = (
        resolve_plan_sponsors(create_objects_df(spark, rows))
        .where("insurer = 'other'")
        .collect()
    )
    assert {
        (row.plan_id, row.plan_name): row.sponsor_id for row in matched
    } == expected_sponsors


def test_merges_changed_ids_but_not_distinct_employers_with_same_name(spark):
    employers = [
        f"{first} {second}"
        for first in ("Alder", "Birch")
        for second in ("Farms", "Mills")
    ]
    ids = [str(111111111 + n) for n in range(2 * len(employers))]
    same_name_plans = [
        plan(plan_id, f"{employer} PPO")
        for plan_id, employer in zip(ids, employers * 2)
    ]
    long_name = "Association of " + "Very " * 30 + "Large Orchards"
    rows = [
        landed(
            [
                *same_name_plans,
                plan("222222222", "Cedar Labs PPO"),
                plan("333333333", long_name),
            ]
        ),
        landed(
            [plan("444444444", "Cedar Labs PPO"), plan(None, long_name[:-1])],
            name=FEBRUARY,
        ),
    ]
    sponsors_df = resolve_plan_sponsors(create_objects_df(spark, rows)).select(
        "plan_id", "sponsor_id"
    )
    unmerged = [(plan_id, plan_id) for plan_id in [*ids, "222222222", "333333333"]]
    assert_same_rows(
        sponsors_df, [*unmerged, ("444444444", "222222222"), (None, "333333333")]
    )


def test_plans_with_withheld_ids_resolve_to_sponsor_by_name(spark, sample_dir):
    objects = read_table_rows(sample_dir, "toc_objects")
    eligible_plans = {
        (plan_record["plan_id"], plan_record["plan_name"])
        for row in objects
        for plan_record in slow.get_plans(row)
        if re.fullmatch(r"[1-9]\d{8}", plan_record["plan_id"] or "")
        and len(plan_record["plan_name"] or "") > 20
    }
    plan_counts = Counter(plan_id for plan_id, _ in eligible_plans)
    withheld = {
        plan_id: name
        for plan_id, name in sorted(eligible_plans)
        if plan_counts[plan_id] > 2
    }
    for plan_record in (
        plan_record for row in objects for plan_record in slow.get_plans(row)
    ):
        if withheld.get(plan_record["plan_id"]) == plan_record["plan_name"]:
            plan_record["plan_id"] = "withheld"

    rows = resolve_plan_sponsors(create_objects_df(spark, objects)).collect()
    sponsor_by_id = {row.plan_id: row.sponsor_id for row in rows}
    sponsor_by_name = {
        row.plan_name: row.sponsor_id for row in rows if row.plan_id == "withheld"
    }
    match_count = sum(
        sponsor_by_name[name] == sponsor_by_id[plan_id]
        for plan_id, name in withheld.items()
    )
    assert match_count >= 0.9 * len(withheld) > 100
    assert len({sponsor_by_id[plan_id] for plan_id in withheld}) >= 0.9 * len(withheld)
