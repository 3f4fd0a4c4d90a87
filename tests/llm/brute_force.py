"""Brute-force reference implementations of the corpus operators, over lists of (id, text)."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from hashlib import sha256
from itertools import combinations, groupby
from math import log2, log10

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
TERM_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD_PATTERN.findall(text or "")


def lower(text):
    return (text or "").encode().lower().decode()


def digest(content):
    return sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def sliding_windows(items, width):
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def positions_to_spans(positions):
    """Merge consecutive integer positions into half-open (start, end) spans."""
    runs = (
        list(run)
        for _, run in groupby(enumerate(sorted(positions)), lambda p: p[1] - p[0])
    )
    return [(run[0][1], run[-1][1] + 1) for run in runs]


def jaccard(left, right):
    return Fraction(len(left & right), len(left | right))


def without_repeated_bytes(docs, width):
    """Deduplicate byte windows, returning the removed spans and remaining bytes per document ID."""
    seen, result = set(), {}
    for doc_id, text in sorted(docs):
        data, removed = (text or "").encode(), set()
        for start, window in enumerate(sliding_windows(data, width)):
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        deduped_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in removed
        )
        result[doc_id] = positions_to_spans(removed), deduped_bytes
    return result


def repeated_words(tokens, width, ngram_counts):
    starts = (
        pos
        for pos, ngram in enumerate(sliding_windows(tokens, width))
        if ngram_counts[ngram] > 1
    )
    return {pos for start in starts for pos in range(start, start + width)}


def without_repeated_passages(docs, width):
    """Remove repeated passages, returning the removed spans and remaining text per document ID."""
    tokens_by_doc = {doc_id: tuple(words(text)) for doc_id, text in docs}
    ngram_counts = Counter(
        ngram
        for tokens in tokens_by_doc.values()
        for ngram in sliding_windows(tokens, width)
    )
    result = {}
    for doc_id, tokens in tokens_by_doc.items():
        removed = repeated_words(tokens, width, ngram_counts)
        deduped_text = " ".join(
            word for pos, word in enumerate(tokens) if pos not in removed
        )
        result[doc_id] = positions_to_spans(removed), deduped_text
    return result


def without_similar_lines(docs, threshold):
    """Remove near-duplicate lines, returning their indices and remaining text per document ID."""
    seen_by_size = defaultdict(set)
    result = {}
    min_similarity = Fraction(str(threshold))
    p = min_similarity.numerator
    q = min_similarity.denominator
    for doc_id, text in sorted(docs):
        removed, lines = [], (text or "").split("\n")
        for line_no, tokens in enumerate(frozenset(words(line)) for line in lines):
            sizes = (
                range(len(tokens) * p // q, len(tokens) * q // p + 1) if tokens else []
            )
            candidates = (other for size in sizes for other in seen_by_size[size])
            if any(
                (p + q) * len(tokens & other) >= p * (len(tokens) + len(other))
                for other in candidates
            ):
                removed.append(line_no)
            seen_by_size[len(tokens)].add(tokens)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        result[doc_id] = removed, text and deduped_text
    return result


def shingles(text, width):
    tokens = tuple(words(lower(text)))
    return set(sliding_windows(tokens, width)) or {tokens} - {()}


def find_similar_pairs(docs, width, threshold):
    sets = {doc_id: shingles(text, width) for doc_id, text in docs}
    min_similarity = Fraction(str(threshold))
    return {
        (left, right)
        for left, right in combinations(sorted(sets), 2)
        if not sets[left].isdisjoint(sets[right])
        and jaccard(sets[left], sets[right]) >= min_similarity
    }


def cluster_by_similarity(docs, width, threshold):
    """Map each document ID to its shingle count and the smallest ID in its cluster."""
    clusters = {doc_id: {doc_id} for doc_id, _ in docs}
    for left, right in find_similar_pairs(docs, width, threshold):
        if clusters[left] is not clusters[right]:
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (len(shingles(text, width)), min(clusters[doc_id]))
        for doc_id, text in docs
    }


def find_contamination(docs, benchmark_items, width):
    """Map each document ID to its token count, contaminated positions and matching item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        tokens = tuple(TERM_PATTERN.findall(lower(text)))
        for ngram in sliding_windows(tokens, width) or {tokens} - {()}:
            item_ids_by_ngram[ngram].add(str(item_id))
    result = {}
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        tokens = tuple(TERM_PATTERN.findall(lower(text)))
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(sliding_windows(tokens, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        result[doc_id] = len(tokens), matched_positions, matched_ids
    return result


def find_secrets_by_pattern(text):
    """Return secret matches as (kind, start, end), sorted by start and then by pattern order."""
    keyword = "(password|passwd|secret|token|api_?key)"
    assignment_pattern = keyword + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.I | re.A), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    matches = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(matches, key=lambda secret: secret[1])


def entropy(text):
    return -sum(n / len(text) * log2(n / len(text)) for n in Counter(text).values())


def compute_base_quality(text):
    tokens = tuple(words(text))
    lines = [line for line in (text or "").split("\n") if words(line)]
    n_repeated = len(repeated_words(tokens, 5, Counter(sliding_windows(tokens, 5))))
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def allocate_capped_budget(sizes, weights, budget, max_epochs):
    """Return each source's target size, redistributing any budget above a source's epoch cap."""
    targets, remaining = {}, budget * sum(sizes.values())
    while uncapped := [source for source in sizes if source not in targets]:
        budget_per_weight = remaining / sum(weights[source] for source in uncapped)
        capped = [
            name
            for name in uncapped
            if budget_per_weight * weights[name] > max_epochs * sizes[name]
        ]
        targets |= {source: max_epochs * sizes[source] for source in capped}
        remaining -= sum(max_epochs * sizes[source] for source in capped)
        if not capped:
            targets |= {
                source: budget_per_weight * weights[source] for source in uncapped
            }
    return targets


class PpmModel:
    """PPM with escape method C and exclusion, scored per symbol. Byte 255 marks text boundaries."""

    def __init__(self, texts, order):
        self.order = order
        self.seen = defaultdict(Counter)
        for text in texts:
            for ngram in self.grams(text):
                for length in range(order + 1):
                    self.seen[ngram[order - length : order]][ngram[order]] += 1

    def grams(self, text):
        return sliding_windows(
            b"\xff" * self.order + lower(text).encode() + b"\xff", self.order + 1
        )

    def probability(self, context, symbol):
        probability, excluded = 1.0, set()
        for start in range(self.order + 1):
            counts = {
                s: n for s, n in self.seen[context[start:]].items() if s not in excluded
            }
            if symbol in counts:
                return (
                    probability * counts[symbol] / (sum(counts.values()) + len(counts))
                )
            if counts:
                probability *= len(counts) / (sum(counts.values()) + len(counts))
            excluded |= set(counts)
        return probability / (256 - len(excluded))

    def log_prob(self, text):
        return sum(
            log10(self.probability(ngram[:-1], ngram[-1])) for ngram in self.grams(text)
        )
