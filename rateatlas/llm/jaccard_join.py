"""Jaccard similarity self-join on word shingle sets, using R-trees of count vectors.

Candidate documents are grouped into blocks, and large blocks are split into tiles. Each task
indexes one tile in a ``CountTree``, probes it, and verifies the candidate pairs that pass the
tree's bound against the full shingle sets.

Clustering only needs enough edges to connect each component, so already connected pairs are not
verified. The tiles of a large group of near-duplicates are searched independently, under two
different tilings, which connects nearly the whole group. Only documents outside a block's largest
component then probe all of its tiles, so no edge between two components is missed.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rateatlas.llm.arrays import Ragged, lengths_to_offsets, concat_ranges
from rateatlas.llm.count_tree import CountTree, build_count_vectors
from rateatlas.llm.frames import (
    DOC_FIELD,
    DOC_TYPE,
    find_exact_duplicates,
    exact_threshold,
    doc_id_from_key,
    keyed,
    map_columns,
    deduplicate_by_doc_key,
    semi_join_documents,
    rank_documents,
    materialize,
    stored_for_now,
    anti_join_documents,
)
from rateatlas.llm.shingles import build_candidate_blocks, shingle_sets
from rateatlas.llm.texts import WHITESPACE_CLASS, to_ragged_bytes, slice_batches
from rateatlas.operators.graph import min_label_components
from rateatlas.operators.skew import join_skewed
from rateatlas.settings import SMALL_PYTHON_BATCHES, filled_in

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Target number of documents per tile. Tiles hold fewer if their text would exceed TILE_BYTES.
TILE_DOCUMENTS = 256
TILE_BYTES = 2**22


class _TileSearch(NamedTuple):
    """Similarity search over a tile's ``shingles``. Rows are ``indexed``, ``probes`` or both."""

    threshold: Fraction

    def _links(self, tile: pa.Table, labels: np.ndarray) -> Iterator[tuple]:
        """Yield each probe, its matches with a different label, and their Jaccard similarities.

        The caller may update ``labels`` between probes.
        """
        packed = to_ragged_bytes(tile["shingles"].combine_chunks())
        sets = Ragged(packed.values.view(np.uint64), packed.offsets // 8)
        vectors = build_count_vectors(sets)
        sizes = sets.lengths
        tree = CountTree(
            vectors, np.flatnonzero(tile["indexed"].to_numpy()), self.threshold
        )
        encoded = Ragged(
            pa.array(sets.values).dictionary_encode().indices.to_numpy(), sets.offsets
        )
        in_probe = np.zeros(len(encoded.values), bool)
        for probe in np.flatnonzero(tile["probes"].to_numpy()):
            candidates = tree.candidates(vectors[probe])
            candidates = candidates[labels[candidates] != labels[probe]]
            if not len(candidates):
                continue
            in_probe[encoded.row(probe)] = True
            shared = in_probe[
                encoded.values[
                    concat_ranges(encoded.offsets[candidates], sizes[candidates])
                ]
            ]
            in_probe[encoded.row(probe)] = False
            overlap = Ragged(shared, lengths_to_offsets(sizes[candidates])).sums(shared)
            union = sizes[probe] + sizes[candidates] - overlap
            is_similar = (
                overlap * self.threshold.denominator >= union * self.threshold.numerator
            )
            yield probe, candidates[is_similar], (overlap / union)[is_similar]

    def merges(self, tile: pa.Table) -> pa.Table:
        """Return an edge from each ``component`` to the smallest one it reaches in this tile."""
        initial_labels, components = rank_documents(tile["component"].combine_chunks())
        labels = initial_labels.copy()
        for probe, matches, _ in self._links(tile, labels):
            merged = np.append(labels[matches], labels[probe])
            labels[np.isin(labels, merged)] = merged.min()
        sources, first_indices = np.unique(
            initial_labels[labels < initial_labels], return_index=True
        )
        targets = labels[labels < initial_labels][first_indices]
        return pa.table(
            {"source": components.take(sources), "target": components.take(targets)}
        )

    def pairs(self, tile: pa.Table) -> pa.Table:
        """Return all similar pairs whose ``source`` is a probe and sorts before its ``target``."""
        ranks, docs = rank_documents(tile["doc"].combine_chunks())
        results = [(ranks[:0], ranks[:0], np.empty(0))]
        for probe, matches, similarity in self._links(tile, ranks):
            is_later = ranks[matches] > ranks[probe]
            targets = ranks[matches[is_later]]
            results.append(
                (np.full_like(targets, ranks[probe]), targets, similarity[is_later])
            )
        sources, targets, jaccard = map(np.concatenate, zip(*results))
        columns = [docs.take(sources), docs.take(targets), jaccard]
        return pa.table(columns, ["source", "target", "jaccard"])


def _compute_shingles(
    texts: DataFrame, members: DataFrame, shingle_words: int
) -> DataFrame:
    def pack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            yield batch["doc"], shingle_sets(
                to_ragged_bytes(batch["text"]), shingle_words
            ).to_binary()

    member_texts = semi_join_documents(texts, members).select("doc", "text")
    return map_columns(member_texts, pack_shingles, f"{DOC_FIELD}, shingles binary")


def _with_shingles(members: DataFrame, shingles: DataFrame) -> DataFrame:
    return members.join(shingles.dropDuplicates(["doc"]), "doc")


def _tile_count(condition: Column) -> Column:
    """Return the number of tiles needed for the rows of a block that match ``condition``."""
    by_bytes = F.sum(when(condition, col("n_bytes"))) / TILE_BYTES
    return ceil(greatest(count_if(condition) / TILE_DOCUMENTS, by_bytes))


def _tile_id(n_tiles_col: str, *salt_cols: str) -> Column:
    return pmod(xxhash64("doc", "block", *salt_cols), col(n_tiles_col))


def _group_by_tile(members: DataFrame, shingles: DataFrame) -> GroupedData:
    """Group members by tile. Multi-tile blocks are partitioned twice, with different salts."""
    tilings = sequence(lit(1), least("n_tiles", lit(2)))
    search_cols = {"indexed": lit(True), "probes": lit(True), "component": col("doc")}
    return (
        _with_shingles(members, shingles)
        .withColumn("tiling", explode(tilings))
        .withColumns(search_cols | {"tile": _tile_id("n_tiles", "tiling")})
        .groupBy("block", "tiling", "tile")
    )


def _group_tiles_with_probes(members: DataFrame, shingles: DataFrame) -> GroupedData:
    """Pair each indexed tile of a block with each tile of the block's ``probing`` members."""
    tile_counts = members.groupBy("block").agg(
        _tile_count(col("probing")).alias("n_probe_tiles")
    )
    joined = _with_shingles(
        join_skewed(members, tile_counts.where("n_probe_tiles > 0"), ["block"]),
        shingles,
    )
    is_probe = col("probes")
    paired_tile = col("turn")
    probe_flags = array_distinct(array(lit(False), "probing"))
    n_replicas = when(is_probe, col("n_tiles")).otherwise(col("n_probe_tiles"))
    return (
        joined.withColumn("probes", explode(probe_flags))
        .withColumn("turn", explode(sequence(lit(0), n_replicas - 1)))
        .withColumn("indexed", ~is_probe)
        .withColumn("tile", when(is_probe, paired_tile).otherwise(_tile_id("n_tiles")))
        .withColumn(
            "probe_tile",
            when(is_probe, _tile_id("n_probe_tiles")).otherwise(paired_tile),
        )
        .groupBy("block", "tile", "probe_tile")
    )


def _members(
    texts: DataFrame, duplicates: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return ``build_candidate_blocks`` rows with ``n_tiles``, excluding singleton blocks."""
    with filled_in(texts.sparkSession, SMALL_PYTHON_BATCHES):
        members = build_candidate_blocks(texts, duplicates, shingle_words, threshold)
    block_sizes = members.groupBy("block").agg(
        count("*").alias("n"), _tile_count(lit(True)).alias("n_tiles")
    )
    return materialize(
        join_skewed(members, block_sizes.where("n > 1").drop("n"), ["block"])
    )


def _merge_components(tiles: GroupedData, threshold: Fraction) -> DataFrame:
    """Map each component connected by the tile search (``node``) to its new ``component``."""

    def search_tile(tile: pa.Table) -> pa.Table:
        return _TileSearch(threshold).merges(tile)

    edges = materialize(
        tiles.applyInArrow(search_tile, f"source {DOC_TYPE}, target {DOC_TYPE}")
    )
    if edges.isEmpty():
        return edges.toDF("node", "component")
    return materialize(min_label_components(edges))


def _relabel_components(df: DataFrame, mapping: DataFrame) -> DataFrame:
    joined = df.join(mapping.toDF("component", "merged"), "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _filter_multi_component_blocks(members: DataFrame) -> DataFrame:
    """Keep multi-component blocks, flagging members outside the largest one as ``probing``."""
    largest = F.max(struct("count", "component"))["component"].alias("largest")
    sizes = members.groupBy("block", "component").count()
    blocks = (
        sizes.groupBy("block")
        .agg(largest, count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    is_probe = col("component") != col("largest")
    return (
        join_skewed(members, blocks, ["block"])
        .withColumn("probing", is_probe)
        .drop("largest")
    )


def _assign_components(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return ``find_exact_duplicates`` rows with each cluster's first document as ``component``."""
    duplicates = find_exact_duplicates(texts)
    members = _members(texts, duplicates, shingle_words, threshold)
    with (
        filled_in(texts.sparkSession, SMALL_PYTHON_BATCHES),
        stored_for_now(_compute_shingles(texts, members, shingle_words)) as shingles,
    ):
        tile_components = _merge_components(
            _group_by_tile(members, shingles), threshold
        )
        clusters = _relabel_components(
            duplicates.withColumn("component", col("first")), tile_components
        )
        multi_tile = members.where("n_tiles > 1").withColumn("component", col("doc"))
        unresolved = materialize(
            _filter_multi_component_blocks(
                _relabel_components(multi_tile, tile_components)
            )
        )
        if unresolved.isEmpty():
            return clusters
        return _relabel_components(
            clusters,
            _merge_components(
                _group_tiles_with_probes(unresolved, shingles), threshold
            ),
        )


def similarity_classes(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Cluster ``docs``, returning ``doc_id``, ``n_shingles`` and ``component_id`` for each row.

    A document's shingles are its distinct sequences of ``shingle_words`` consecutive words, with
    ASCII letters lowercased; a shorter text is a single shingle. Two documents share an edge if the
    Jaccard similarity of their shingle sets is at least ``threshold``. ``component_id`` is the
    smallest id in the connected component.

    Null texts and texts without words have no shingles or edges. Rows that share an id are each
    evaluated on their own text. ``component_id`` is null if all ids in the cluster are null.
    """
    texts = keyed(docs)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in slice_batches(batches):
            shingles = shingle_sets(to_ragged_bytes(batch["text"]), shingle_words)
            yield batch["doc_id"], batch["doc"], shingles.lengths

    clusters = _assign_components(texts, shingle_words, exact_threshold(threshold))
    linked = (
        clusters.where("component.id < doc.id").select("doc", "component").distinct()
    )
    shingle_counts = map_columns(
        texts, count_shingles, f"doc_id long, {DOC_FIELD}, n_shingles long"
    )
    component_id = coalesce(when(col("n_shingles") > 0, col("component.id")), "doc_id")
    return join_skewed(shingle_counts, linked, ["doc"], "left").select(
        "doc_id", "n_shingles", component_id.alias("component_id")
    )


def similar_pairs(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Find all pairs of distinct texts that are similar as defined in ``similarity_classes``.

    Returns ``doc_id``, the later ``other_id`` and their ``jaccard``, identifying each text by its
    first id. Unlike the clusters, this output is quadratic in the size of a near-duplicate group.
    """
    texts = keyed(docs)
    threshold_fraction = exact_threshold(threshold)

    def search_tile(tile: pa.Table) -> pa.Table:
        return _TileSearch(threshold_fraction).pairs(tile)

    members = _members(
        texts, find_exact_duplicates(texts), shingle_words, threshold_fraction
    )
    shingles = materialize(_compute_shingles(texts, members, shingle_words))
    tiles = _group_tiles_with_probes(members.withColumn("probing", lit(True)), shingles)
    schema = f"source {DOC_TYPE}, target {DOC_TYPE}, jaccard double"
    return (
        tiles.applyInArrow(search_tile, schema)
        .distinct()
        .select(
            doc_id_from_key("source").alias("doc_id"),
            doc_id_from_key("target").alias("other_id"),
            "jaccard",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest id in each ``similarity_classes`` cluster.

    Texts without words never match and are all kept. Other rows with the same id and text are
    deduplicated to one row.
    """
    clusters = materialize(
        _assign_components(keyed(docs), shingle_words, exact_threshold(threshold))
    )
    has_words = coalesce(col("text").rlike(f"[^{WHITESPACE_CLASS}]"), lit(False))
    representatives = anti_join_documents(
        docs.where(has_words), clusters.where("doc != component")
    )
    duplicate_keys = (
        clusters.where("doc = component").groupBy("doc").count().where("count > 1")
    )
    return deduplicate_by_doc_key(representatives, duplicate_keys).union(
        docs.where(~has_words)
    )
