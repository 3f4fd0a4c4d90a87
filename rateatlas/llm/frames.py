"""DataFrame steps that the corpus operators have in common."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    min_by,
    nullif,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rateatlas.llm.arrays import change_mask
from rateatlas.operators.skew import join_skewed
from rateatlas.runtime import scratch_folder, scratch_path
from rateatlas.settings import filled_in
from rateatlas.tasks import map_partitions

# A document is identified by its id and the hash of its text, and documents are ordered by both.
# So rows that share an id are told apart, and rows that repeat id and text are one document.
DOC_TYPE = "struct<id: long, hash: long>"
DOC_FIELD = f"doc {DOC_TYPE}"
# The id that stands in for null, which makes such documents the last.
NULL_ID_SENTINEL = 2**63 - 1

# Up to this many rows of a few numbers each are broadcast, which is some 50 MB in memory.
MAX_BROADCAST_ROWS = 500_000

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def doc_key() -> Column:
    doc_id = coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))
    return struct(doc_id.alias("id"), xxhash64("text").alias("hash"))


def doc_id_from_key(key: str) -> Column:
    return nullif(col(key)["id"], lit(NULL_ID_SENTINEL))


def keyed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and the key ``doc``, which is never null."""
    return docs.select(col("doc_id").cast("long"), "text", doc_key().alias("doc"))


def rank_documents(keys: pa.StructArray) -> tuple[np.ndarray, pa.StructArray]:
    """Each key's number in the order of documents, and the distinct keys in that order."""
    ids, hashes = (field.to_numpy() for field in keys.flatten())
    order = np.lexsort((hashes, ids))
    is_new = change_mask(ids[order], hashes[order])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(is_new) - 1
    return ranks, keys.take(order[is_new])


def unique_column_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` has it."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``rows`` to a new folder, by default in shared scratch space, and read them back.

    The copy outlives any executor. The shuffle files that led to it are given up at once, so a
    job needs the local disk of its largest step and not that of all its steps.
    """
    spark = rows.sparkSession
    path = path or scratch_path(spark, "step")
    with filled_in(spark, SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def stored_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """``stored`` rows that take up space only until the end of the block."""
    with scratch_folder(rows.sparkSession, "step") as folder:
        yield materialize(rows, f"{folder}/rows")


def _join_on_doc_key(docs: DataFrame, listed: DataFrame, how: str) -> DataFrame:
    key = unique_column_name(docs, "doc")
    keys = listed.select(col("doc").alias(key))
    keys = broadcast(keys) if keys.count() <= MAX_BROADCAST_ROWS else keys.distinct()
    return docs.join(keys, doc_key() == col(key), how)


def semi_join_documents(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is a ``doc`` of the stored rows ``listed``."""
    return _join_on_doc_key(docs, listed, "left_semi")


def anti_join_documents(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is no ``doc`` of the stored rows ``listed``."""
    return _join_on_doc_key(docs, listed, "left_anti")


def deduplicate_by_doc_key(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``docs`` with a single row for each ``doc`` of ``repeated``, the same one on every run."""
    repeated = materialize(repeated)
    if repeated.isEmpty():
        return docs
    chosen = min_by(struct("*"), xxhash64(to_json(struct("*")))).alias("row")
    single = (
        semi_join_documents(docs, repeated)
        .groupBy(doc_key())
        .agg(chosen)
        .select("row.*")
    )
    return anti_join_documents(docs, repeated).union(single)


def exact_threshold(threshold: float) -> Fraction:
    """A similarity as the fraction that its digits mean, so that ties are decided exactly."""
    if not 0 < threshold <= 1:
        raise ValueError("A threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(10_000)


def broadcast_if_small(rows: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Stored rows of a fixed width, to be broadcast if they number at most ``limit``."""
    return broadcast(rows) if rows.count() <= limit else rows


def find_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Per row of ``keyed`` texts: ``doc_id``, ``doc``, ``n_bytes``, and of the rows with an equal
    text their number ``copies`` and the key of the ``first``."""
    digest = unhex(sha2(coalesce("text", lit("")), 256))
    n_bytes = coalesce(octet_length("text"), lit(0))
    rows = materialize(
        texts.select("doc_id", "doc", n_bytes.alias("n_bytes"), digest.alias("digest"))
    )
    groups = rows.groupBy("digest").agg(
        F.min("doc").alias("first"), count("*").alias("copies")
    )
    return materialize(join_skewed(rows, groups, ["digest"]).drop("digest"))


def total(rows: DataFrame, amount: Column | str) -> int:
    return rows.agg(F.sum(amount)).first()[0] or 0


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """A batch of lists, numpy arrays or Arrow arrays, each cast to its field's type."""
    arrays = (
        column if isinstance(column, pa.Array) else pa.array(column)
        for column in columns
    )
    cast = [array.cast(field.type) for array, field in zip(arrays, schema, strict=True)]
    return pa.record_batch(cast, schema=schema)


def map_columns(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``transform`` on each partition's batches. It yields the columns of ``schema``."""
    target = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_batch(columns, target)
            for columns in transform(batches)
            if len(columns[0])
        )

    run.__name__ = transform.__name__
    return map_partitions(rows, run, schema)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even if it is used inside another lambda."""
    return F.transform(F.array(value), lambda bound: use(bound))[0]
