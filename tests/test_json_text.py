"""Parsing JSON into the fixed schema. All inputs, including the malformed ones, are synthetic."""

import json
import random

from rateatlas.schemas import FILE_FIELDS, OBJECT_FIELDS, PLAN_FIELDS
from rateatlas.sources.chunks import count_chunk_elements, parse_chunks
from tests import brute_force as slow
from tests.builders import file, item, plan
from tests.support import assert_same_rows

INVALID_JSON_ARRAYS = [
    *(
        b"",
        b" ",
        b"{}",
        b"null",
        b'"[]"',
        b"[{}] x",
        b"[{}][{}]",
        b"[{}],[{}]",
        b"[{}]]",
    ),
    *(b"[{},]", b"[NaN]", b"['a']", b"[01]", b'["\xff"]', b'["\t"]', b"[{}] // end"),
    *(b"[{}]]}", b"[" * 100_000),
    *(
        b'[],[]],"more":[[]',
        b'[{"reporting_plans": [{"plan_id": 01}]}]',
        b"\xef\xbb\xbf[]",
    ),
]


def create_chunks_df(spark, contents):
    df = spark.createDataFrame(list(enumerate(contents)), "id int, content binary")
    return df.selectExpr(
        "id", "string(id) AS chunk_name", "string(content) AS json_text"
    )


def test_rejects_chunks_that_are_not_a_single_json_array(spark):
    chunks_df = create_chunks_df(spark, INVALID_JSON_ARRAYS)
    expected = [(n, None, content) for n, content in enumerate(INVALID_JSON_ARRAYS)]
    assert_same_rows(parse_chunks(chunks_df, ["id"]), expected)
    assert count_chunk_elements(chunks_df, ["id"]).dropna().isEmpty()


def test_numeric_literals_are_preserved_and_mismatched_types_become_null(spark):
    content = rb"""[{"reporting_plans": [
        {"plan_id": 1.50, "plan_id_type" :1e3, "plan_name": "\ud800"},
        {"plan_id": true, "plan_name": {}, "plan_id_type": "a", "plan_id_type": -0}, "plan",
        {"plan_name": "say \"plan_id\": 1.50", "plan_id": 7}]}]"""
    plans = [
        ("1.50", "1e3", None, "?"),
        (None, "-0", None, None),
        None,
        ("7", None, None, 'say "plan_id": 1.50'),
    ]
    assert_same_rows(
        parse_chunks(create_chunks_df(spark, [content]), []),
        [([(None, None, plans)], None)],
    )


def test_unicode_escapes_in_keys_do_not_affect_parsing(spark):
    content = b'[{"reporting_plans": [{"plan_id": 1.50, "plan_name": ["PPO"]}]}]'
    chunks_df = create_chunks_df(
        spark, [content, content.replace(b"_", b"\\u%04X" % ord("_"))]
    )
    objects = [(None, None, [("1.50", None, None, None)])]
    assert_same_rows(parse_chunks(chunks_df, []), [(objects, None)] * 2)


def test_schema_mismatch_does_not_affect_other_values(spark):
    rng = random.Random(4)
    keys = [*OBJECT_FIELDS, *FILE_FIELDS, *PLAN_FIELDS, "unknown", "misfit", "end"]
    fuzz_values = [
        None,
        "",
        "text",
        "{}",
        5,
        True,
        [],
        {},
        [[]],
        ["text"],
        file("x"),
        [plan()],
    ]

    def mutate(value):
        if rng.random() < 0.03:
            return rng.choice(fuzz_values)
        if isinstance(value, dict):
            extra = (
                {rng.choice(keys): rng.choice(fuzz_values)}
                if rng.random() < 0.03
                else {}
            )
            return {
                key: mutate(value[key]) for key in rng.sample(list(value), len(value))
            } | extra
        return list(map(mutate, value)) if isinstance(value, list) else value

    arrays = [
        [mutate(item(["1", "2"], ["a"], file("b"))) for _ in range(2)]
        for _ in range(3000)
    ]
    chunks_df = create_chunks_df(
        spark, [json.dumps(array).encode() for array in arrays]
    )
    expected = [
        (n, slow.conform_objects(array), None) for n, array in enumerate(arrays)
    ]
    assert_same_rows(parse_chunks(chunks_df, ["id"]), expected)


def test_corrupted_chunk_is_accepted_iff_it_is_a_valid_json_array(spark):
    valid_json = json.dumps([item([plan(-15)], ["a"]), None, {"n": "x\ty"}]).encode()
    corrupted = [
        text[:offset] + replacement + text[offset + 1 :]
        for text in (valid_json, valid_json.replace(b"-15", b'"1"'))
        for offset in range(len(text))
        for replacement in [b"", *map(str.encode, '{}[],:"\\0 ')]
    ]

    def is_json_array(content):
        try:
            return isinstance(json.loads(content), list)
        except ValueError:
            return False

    chunks_df = create_chunks_df(spark, corrupted)
    expected = list(enumerate(map(is_json_array, corrupted)))
    assert_same_rows(
        parse_chunks(chunks_df, ["id"]).selectExpr("id", "objects IS NOT NULL"),
        expected,
    )
    counts_df = count_chunk_elements(chunks_df, ["id"])
    assert_same_rows(counts_df.selectExpr("id", "elements IS NOT NULL"), expected)
