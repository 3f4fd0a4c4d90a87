"""Run a corpus query on a folder of tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rateatlas.llm import queries

QUERIES = {
    query.__name__: query
    for query in (
        queries.quality_rules,
        queries.secret_scan,
        queries.language_id,
        queries.lm_scoring,
        queries.line_dedup,
        queries.substring_dedup,
        queries.suffix_array_dedup,
        queries.ngram_jaccard_join,
        queries.benchmark_decontamination,
        queries.source_mixing,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m rateatlas.llm", description=__doc__
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    QUERIES[args.name](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
