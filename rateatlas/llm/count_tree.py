"""An R-tree over token sets, each represented as a vector of token counts per hash bucket.

In each bucket, two sets share at most the smaller of their counts, so the sum of the element-wise
minima is an upper bound on their overlap. Using the upper corner of a bounding box gives a bound
for every set inside that box.
"""

from fractions import Fraction

import numpy as np

from rateatlas.llm.arrays import Ragged, concat_ranges

FANOUT = 16
# The bound is tight only when buckets hold few tokens, so larger sets use more buckets.
TOKENS_PER_GROUP = 4
GROUPS = (16, 2_048)


def build_count_vectors(token_sets: Ragged) -> np.ndarray:
    """Build a vector of per-bucket counts for each set of token hashes."""
    n_buckets = int(np.clip(token_sets.lengths.max() // TOKENS_PER_GROUP, *GROUPS))
    flat_indices = token_sets.rows() * n_buckets + (
        token_sets.values % n_buckets
    ).astype(np.int64)
    counts = np.bincount(flat_indices, minlength=len(token_sets.lengths) * n_buckets)
    return counts.astype(np.int32).reshape(-1, n_buckets)


def _packing_order(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order indices into full leaves by recursively splitting on the highest-variance dimension."""
    if len(indices) <= FANOUT:
        return indices
    split_dim = vectors[indices].var(axis=0).argmax()
    indices = indices[np.argsort(vectors[indices, split_dim])]
    mid = FANOUT * -(-len(indices) // (2 * FANOUT))
    return np.append(
        _packing_order(vectors, indices[:mid]), _packing_order(vectors, indices[mid:])
    )


class CountTree:
    """A packed R-tree over ``vectors[indices]`` for similarity search at a Jaccard ``threshold``.

    Each node stores the upper corner of its bounding box and its minimum set size. The children
    of node ``i`` start at ``i * FANOUT`` in the next level. The lowest level holds the vectors.
    """

    def __init__(self, vectors: np.ndarray, indices: np.ndarray, threshold: Fraction):
        # Sets of sizes a and b are similar when their overlap is at least this fraction of a + b.
        self._share = threshold / (1 + threshold)
        self._members = _packing_order(vectors, indices)
        upper_bounds = vectors[self._members]
        min_sizes = upper_bounds.sum(axis=1)
        self._levels = [(upper_bounds, min_sizes)]
        while len(upper_bounds) > FANOUT:
            child_offsets = np.arange(0, len(upper_bounds), FANOUT)
            upper_bounds = np.maximum.reduceat(upper_bounds, child_offsets)
            min_sizes = np.minimum.reduceat(min_sizes, child_offsets)
            self._levels.insert(0, (upper_bounds, min_sizes))

    def candidates(self, query_vector: np.ndarray) -> np.ndarray:
        """Return the indices of sets whose overlap bound with ``query_vector`` meets the threshold."""
        nodes = np.zeros(1, np.int64)
        query_size = query_vector.sum()
        for upper_bounds, min_sizes in self._levels:
            nodes = concat_ranges(
                nodes * FANOUT, np.minimum(len(upper_bounds) - nodes * FANOUT, FANOUT)
            )
            max_overlap = np.minimum(upper_bounds[nodes], query_vector).sum(axis=1)
            scaled_min_overlap = self._share.numerator * (query_size + min_sizes[nodes])
            nodes = nodes[max_overlap * self._share.denominator >= scaled_min_overlap]
        return self._members[nodes]
