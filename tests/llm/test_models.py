"""Test language identification and prediction by partial matching (PPM) scoring."""

import random
from math import log10

import pytest

from rateatlas.llm.language import fit_language_model, identify_languages
from rateatlas.llm.logistic import Ftrl
from rateatlas.llm.ppm import fit_ppm
from rateatlas.llm.scoring import fit_unigram, score_documents
from tests.llm import brute_force as brute
from tests.llm.corpora import (
    index_by_doc_id,
    create_docs_df,
    assign_doc_ids,
    generate_text,
    make_edge_case_texts,
)
from tests.support import assert_same_rows

LABELLED_SCHEMA = "text string, lang string"


def generate_language_text(lang, seed, n_words):
    """Generate text in one of two synthetic languages, each the reverse of the other."""
    return generate_text(seed, n_words)[:: 1 if lang == "fore" else -1]


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_language_text(lang, n, 40), lang)
        for n, lang in enumerate(["fore"] * 300 + ["back"] * 30)
    ]
    return create_docs_df(
        spark,
        [*rows, *rows[:1] * 200, (None, "mute"), ("unlabelled", None)],
        LABELLED_SCHEMA,
    )


def test_identifies_language_from_full_text(spark, labelled):
    expected = {
        generate_language_text(lang, -n, 6): lang
        for n in range(1, 20)
        for lang in ("fore", "back")
    }
    expected[
        f"{generate_language_text('fore', 0, 3) * 500} {generate_language_text('back', 0, 200_000)}"
    ] = "back"
    expected |= dict.fromkeys([None, "", "12 + 3 😀"], "und")
    docs_df = create_docs_df(spark, list(enumerate(expected)))
    predictions = index_by_doc_id(
        identify_languages(docs_df, fit_language_model(labelled)), "lang_pred", "score"
    )
    for n, lang in enumerate(expected.values()):
        assert predictions[n][0] == lang
        assert predictions[n][1] == 0 if lang == "und" else 0.5 < predictions[n][1] <= 1


def test_training_sample_is_bounded_balanced_and_deterministic(labelled):
    labels_per_fit = []

    class RecordingFtrl(Ftrl):
        def fit(self, examples, *shape):
            labels_per_fit.append([example.label for example in examples])
            return super().fit(examples, *shape)

    model = fit_language_model(labelled, 40, RecordingFtrl())
    refit_model = fit_language_model(labelled.repartition(5), 40, RecordingFtrl())
    assert (
        len(labels_per_fit[0]) <= 40 and min(map(labels_per_fit[0].count, (0, 1))) >= 5
    )
    assert (
        model.weights == refit_model.weights
    ).all() and model.temperature == refit_model.temperature


def test_language_is_undetermined_without_training_labels(spark):
    model = fit_language_model(create_docs_df(spark, [("text", None)], LABELLED_SCHEMA))
    predictions_df = identify_languages(
        create_docs_df(spark, [(None, "text")] * 2), model
    )
    assert_same_rows(predictions_df, [(None, "und", 0.0)] * 2)


@pytest.mark.parametrize("order, frequent_events", [(2, 0), (3, 10**6), (4, 200)])
def test_ppm_scores_match_reference_model(spark, order, frequent_events):
    docs = assign_doc_ids(make_edge_case_texts())
    train_docs = docs[::2]
    model = fit_ppm(create_docs_df(spark, train_docs), order)
    reference = brute.PpmModel(dict(train_docs).values(), order)
    scores_df = score_documents(
        create_docs_df(spark, docs), {"ppm": model}, frequent_events
    )
    assert index_by_doc_id(scores_df, "ppm.n_events", "ppm.log_prob") == {
        doc_id: (
            len((text or "").encode()) + 1,
            pytest.approx(reference.log_prob(text)),
        )
        for doc_id, text in docs
    }


def test_byte_probabilities_sum_to_one_for_each_context(spark):
    rng = random.Random(6)
    model = fit_ppm(
        create_docs_df(
            spark, assign_doc_ids(["".join(rng.choices("abc", k=30)) for _ in range(5)])
        )
    )
    contexts = b"abca", b"zzab", b"zzza", b"zzzz", b"\xff" * 4
    keys = [
        (int.from_bytes(c + bytes([byte]), "little"),)
        for c in contexts
        for byte in range(256)
    ]
    estimates_df = model.estimate(spark.createDataFrame(keys, "key long"))
    probabilities_df = estimates_df.selectExpr(
        "key % 4294967296 AS context", "pow(10, log_prob) AS p"
    )
    totals = probabilities_df.groupBy("context").sum("p").collect()
    assert [total for _, total in totals] == pytest.approx([1] * len(contexts))


def test_scores_edge_case_rows_with_empty_training_set(spark):
    empty_df = create_docs_df(spark, [])
    docs_df = create_docs_df(
        spark, [(1, "a b"), (1, "a b"), (None, None), (2, "ab " * 100_000)]
    )
    scores_df = score_documents(
        docs_df, {"ppm": fit_ppm(empty_df), "unigram": fit_unigram(empty_df)}
    )
    sizes = [(1, 4, 3), (1, 4, 3), (None, 1, 1), (2, 300_001, 100_001)]
    assert_same_rows(
        scores_df.selectExpr("doc_id", "round(ppm.log_prob, 2)", "unigram"),
        [
            (doc_id, round(-n_events * log10(256), 2), (n_tokens, 0, 0.0))
            for doc_id, n_events, n_tokens in sizes
        ],
    )
