"""Suffix array construction with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, 2006)."""

import numpy as np

from rateatlas.llm.arrays import change_mask

# Three symbols or ranks must fit into one 64-bit sort key.
INDEX_BITS = 21
MAX_INPUT_LENGTH = 2**INDEX_BITS - 3


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort via the several times faster ``np.sort`` if the keys have spare bits for an index."""
    if keys.max() >> (63 - INDEX_BITS):
        return np.argsort(keys)
    return np.sort(keys << INDEX_BITS | np.arange(len(keys))) & (2**INDEX_BITS - 1)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix offsets in lexicographic order. Symbols must be 1 to ``MAX_INPUT_LENGTH``."""
    n = len(symbols)
    if n > MAX_INPUT_LENGTH:
        raise ValueError(f"At most {MAX_INPUT_LENGTH} symbols can be sorted at once.")
    if n < 2:
        return np.arange(n)
    text = np.append(symbols, [0, 0, 0])
    base = int(symbols.max()) + 1
    pairs = text[:-1] * base + text[1:]

    # Sort the triples at the sampled positions. If there are ties, recurse on their ranks. The
    # first half of the sample must end in a padded triple, so that no comparison runs past it.
    sample = np.concatenate((np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)))
    triples = pairs[sample] * base + text[sample + 2]
    order = _fast_argsort(triples)
    is_new = change_mask(triples[order])
    if not is_new.all():
        triple_ranks = np.empty(len(sample), np.int64)
        triple_ranks[order] = np.cumsum(is_new)
        order = suffix_array(triple_ranks)
    sample = sample[order][int(n % 3 == 1) :]
    ranks = np.zeros(n + 2, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)

    # Merge step: shifted by one or two symbols, a mod-0 suffix and a sampled one both have ranks.
    shift1_keys = text[:n] * n + ranks[1:-1]
    shift2_keys = pairs[:n] * n + ranks[2:]
    mod0 = 3 * _fast_argsort(shift1_keys[::3])
    is_mod1 = sample % 3 == 1
    insert_positions = np.searchsorted(shift1_keys[sample[is_mod1]], shift1_keys[mod0])
    insert_positions += np.searchsorted(
        shift2_keys[sample[~is_mod1]], shift2_keys[mod0]
    )
    return np.insert(sample, insert_positions, mod0)
