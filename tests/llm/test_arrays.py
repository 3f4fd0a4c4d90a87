"""Tests of the NumPy primitives against pure-Python reference implementations."""

from fractions import Fraction
from itertools import combinations, cycle

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rateatlas.llm.arrays import Ragged, merge_spans
from rateatlas.llm.count_tree import CountTree, build_count_vectors
from rateatlas.llm.logistic import Example, Ftrl, fit_temperature
from rateatlas.llm.repeats import Anchors
from rateatlas.llm.shingles import DIGEST_BITS, partition_signatures, shingle_sets
from rateatlas.llm.suffix_array import suffix_array
from rateatlas.llm.texts import Words, to_ragged_bytes
from tests.llm import brute_force as brute
from tests.llm.corpora import apply_random_edits, generate_text

hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
texts = st.lists(st.none() | st.text("ab\x00é \n", max_size=40), min_size=1)


def make_ragged_column(values) -> Ragged:
    return to_ragged_bytes(pa.array(["before", *values], pa.string())[1:])


@hypothesis_settings
@given(st.lists(st.integers(1, 3), max_size=80))
def test_suffix_array_sorts_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_suffix_array_handles_large_alphabet():
    symbols = np.tile(np.random.default_rng(0).integers(1, 2**20, 200), 3).tolist()
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols)).tolist() == expected


@hypothesis_settings
@given(texts)
def test_words_are_tokenized_joined_and_hashed_without_collisions(values):
    words = Words.of(make_ragged_column(values))
    expected = [brute.words(text) for text in values]
    flat_words = [word for doc_words in expected for word in doc_words]
    assert words.spelled().cast(pa.string()).to_pylist() == flat_words
    joined = words.joined(Ragged(np.arange(len(flat_words)), words.offsets))
    assert joined.cast(pa.string()).to_pylist() == list(map(" ".join, expected))
    hashes = words.hashes().values.tolist()
    assert len(set(zip(flat_words, hashes))) == len(set(flat_words)) == len(set(hashes))


@hypothesis_settings
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 5))))
def test_merge_spans_combines_overlapping_and_adjacent_spans(spans):
    row_ids, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    covered = [set(), set(), set()]
    for row_id, start, length in spans:
        covered[row_id].update(range(start, start + length))
    expected = [
        (row_id, *span)
        for row_id in range(3)
        for span in brute.positions_to_spans(covered[row_id])
    ]
    assert list(zip(*merge_spans(row_ids, starts, starts + lengths))) == expected


@hypothesis_settings
@given(
    st.lists(st.text("ab", max_size=40), min_size=1),
    st.integers(1, 9),
    st.integers(0, 5),
)
def test_repeated_windows_have_duplicate_anchor_keys(values, seed_width, extra_width):
    anchors = Anchors.of(
        make_ragged_column(values), seed_width + extra_width, seed_width
    )
    windows = [
        window
        for text in values
        for window in brute.sliding_windows(text, seed_width + extra_width)
    ]
    keys = anchors.keys().values.tolist()
    for window, anchor in zip(windows, anchors.of_windows.values.tolist(), strict=True):
        assert windows.count(window) == 1 or keys.count(anchor) > 1


@pytest.fixture(scope="module")
def near_copies():
    originals = [
        generate_text(size, size) for size in (3, 8, 13, 21, 34, 55, 89, 144, 233, 377)
    ]
    return [
        apply_random_edits(text, n, n % 8 * len(text) // 300)
        for text in originals
        for n in range(30)
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(tenths, 10) for tenths in (3, 8, 9, 10)]
)
def test_signatures_and_count_tree_have_no_false_negatives(near_copies, threshold):
    sets = shingle_sets(make_ragged_column(near_copies), 3)
    signatures = partition_signatures(sets, threshold)
    vectors = build_count_vectors(sets)
    tree = CountTree(vectors, np.arange(len(vectors)), threshold)
    candidates = [set(tree.candidates(vector)) for vector in vectors]
    for left, right in brute.find_similar_pairs(enumerate(near_copies), 3, threshold):
        assert right in candidates[left] and left in candidates[right]
        scales = (
            np.intersect1d(signatures.row(left), signatures.row(right)) >> DIGEST_BITS
        ).tolist()
        assert any(scales.count(scale) > 2**scale // 4 for scale in scales)


def test_count_tree_prunes_nearly_all_dissimilar_sets_of_equal_size():
    vectors = build_count_vectors(
        shingle_sets(
            make_ragged_column([generate_text(seed, 100) for seed in range(300)]), 3
        )
    )
    tree = CountTree(vectors, np.arange(300), Fraction(4, 5))
    false_positives = sum(len(tree.candidates(vector)) - 1 for vector in vectors)
    assert false_positives < 300 * 299 / 1_000


def make_training_examples(labels):
    """Build examples in which feature 0 or 1 predicts the class and the rest are weak noise."""
    cases = zip(cycle([0, 1]), combinations(range(2, 30), 2), labels)
    values = np.array([1, 0.05, 0.05], np.float32)
    return [
        Example(np.array([signal, *noise]), values, label)
        for signal, noise, label in cases
    ]


def test_l1_penalty_zeroes_noise_feature_weights():
    dense, sparse = (
        Ftrl(l1=l1).fit(make_training_examples([0, 1] * 50), 30, 2) for l1 in (0.0, 0.5)
    )
    assert dense.any(axis=1).all()
    assert np.flatnonzero(sparse.any(axis=1)).tolist() == [0, 1]
    assert sparse[:2].argmax(axis=1).tolist() == [0, 1]


def test_calibrated_confidence_matches_accuracy():
    weights = Ftrl().fit(make_training_examples([0, 1] * 50), 30, 2)
    temperature = fit_temperature(
        weights, make_training_examples([0, 1] * 80 + [1, 0] * 20)
    )
    margin = (weights[0, 0] - weights[0, 1]) / temperature
    assert 1 / (1 + np.exp(-margin)) == pytest.approx(0.8, abs=0.03)
