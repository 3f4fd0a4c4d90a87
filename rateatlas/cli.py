"""The command line. Cluster, memory and shuffle settings are left to ``spark-submit``."""

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from rateatlas import plans
from rateatlas.functions.chunks import CHUNK_SIZE
from rateatlas.jobs.datasets import Delivery, run_lookup, rebuild_datasets
from rateatlas.jobs.ingest import dataset_sizes, ingest
from rateatlas.jobs.insurers import load_insurers, plans_with_lineage
from rateatlas.jobs.landing import land_documents, landing_log
from rateatlas.jobs.sync import sync_documents, build_sync_report, get_urls_to_retry
from rateatlas.operators.lookup import DEFAULT_PLAN_TEXT, DEFAULT_STATE
from rateatlas.settings import apply_session_defaults
from rateatlas.sources.chunks import (
    add_to_manifest,
    find_chunk_files,
    stream_chunk_files,
)
from rateatlas.sources.dataset import Dataset
from rateatlas.sources.documents import list_document_files, download_documents
from rateatlas.sources.warehouse import Warehouse
from rateatlas.streaming.datasets import stream_datasets
from rateatlas.streaming.runner import MICRO_BATCH_INTERVAL, AVAILABLE_NOW

Options = argparse.Namespace
# How often the watch command polls an external landing directory for new chunk files.
LISTING_INTERVAL_SECONDS = 30


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``rateatlas.plans`` functions that accept ``data_dir``, keyed by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(
            import_module(module.name), inspect.isfunction
        )
        if function.__module__ == module.name
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _get_source_urls(spark: SparkSession, options: Options) -> DataFrame:
    if options.insurer is None:
        return spark.read.csv(options.documents, header=True).select(
            "insurer", "source_url"
        )
    return spark.createDataFrame(
        [(options.insurer, options.documents)], ["insurer", "source_url"]
    )


def _read_documents(spark: SparkSession, options: Options) -> DataFrame:
    source = options.documents
    if options.insurer is not None or source.endswith(".csv"):
        return download_documents(_get_source_urls(spark, options))
    if source.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(source)
    return list_document_files(spark, source)


def _ingest(spark: SparkSession, options: Options) -> DataFrame:
    """Land documents and load the index, plan and result datasets."""
    warehouse = Warehouse(spark, options.root)
    lookup = (options.state, options.plan_text)
    ingest(
        _read_documents(spark, options),
        warehouse,
        *lookup,
        chunk_size=options.chunk_size,
    )
    return dataset_sizes(warehouse, *lookup)


def _land(spark: SparkSession, options: Options) -> DataFrame:
    """Only cut documents into chunk files, for a running watch to pick up."""
    warehouse = Warehouse(spark, options.root)
    land_documents(_read_documents(spark, options), warehouse, options.chunk_size)
    return landing_log(warehouse).read()


def _backfill(spark: SparkSession, options: Options) -> None:
    """Rebuild the index and plan datasets of the months that a table of objects covers."""
    delivery = Delivery.of(spark.read.parquet(options.objects))
    rebuild_datasets(delivery, Warehouse(spark, options.root), datetime.now(UTC))


def _load_insurers(spark: SparkSession, options: Options) -> DataFrame:
    """Load the newest readable fetch of each document of the active insurers."""
    warehouse = Warehouse(spark, options.root)
    insurers_df = spark.read.parquet(options.insurers)
    load_insurers(
        _read_documents(spark, options), insurers_df, warehouse, datetime.now(UTC)
    )
    return plans_with_lineage(warehouse).read()


def _sync(spark: SparkSession, options: Options) -> DataFrame:
    """Download documents, and those that failed last time, and load the ones that changed."""
    warehouse = Warehouse(spark, options.root)
    urls_df = _get_source_urls(spark, options).union(
        get_urls_to_retry(warehouse).select("insurer", "source_url")
    )
    sync_documents(download_documents(urls_df), warehouse, datetime.now(UTC))
    return build_sync_report(warehouse)


def _watch(spark: SparkSession, options: Options) -> None:
    """Load the datasets from chunk files as they land, looking every 5 seconds."""
    warehouse = Warehouse(spark, options.root)
    lookup = (options.state, options.plan_text)

    def poll_landing_dir() -> None:
        if options.landing:
            add_to_manifest(
                find_chunk_files(warehouse, options.landing, options.only), warehouse
            )

    poll_landing_dir()
    chunks_df = stream_chunk_files(warehouse)
    trigger = AVAILABLE_NOW if options.once else MICRO_BATCH_INTERVAL
    query = stream_datasets(chunks_df, warehouse, datetime.now(UTC), [lookup], trigger)
    while not query.awaitTermination(LISTING_INTERVAL_SECONDS):
        poll_landing_dir()


def _lookup(spark: SparkSession, options: Options) -> DataFrame:
    """Answer from the stored datasets which files hold a plan type in a state."""
    warehouse = Warehouse(spark, options.root)
    partitions = options.only and set(map(tuple, options.only))
    return run_lookup(warehouse, options.state, options.plan_text, partitions).read(
        partitions
    )


def _get_main_datasets(spark: SparkSession, options: Options) -> list[Dataset]:
    warehouse = Warehouse(spark, options.root)
    return [
        warehouse.index(),
        warehouse.plan(),
        warehouse.result(options.state, options.plan_text),
    ]


def _paths(spark: SparkSession, options: Options) -> None:
    """Print the folders in which any Parquet reader finds the index, plan and result datasets."""
    for dataset in _get_main_datasets(spark, options):
        print(dataset.path)


def _compact(spark: SparkSession, options: Options) -> None:
    """Merge the datasets' small files, and print the folders that may now be removed."""
    for dataset in _get_main_datasets(spark, options):
        dataset.compact()
        for path in dataset.retired_paths():
            print(path)


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a ready-made query on a folder of input tables."""
    query = get_available_queries()[options.name]
    params = inspect.signature(query).parameters
    return query(
        spark, **{key: value for key, value in vars(options).items() if key in params}
    )


def _make_option_parser(name: str, **kwargs) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(name, **kwargs)
    return parser


def parse_args(argv: Sequence[str] | None = None) -> Options:
    root = _make_option_parser(
        "--root", required=True, help="folder for datasets and checkpoints"
    )
    state = _make_option_parser(
        "--state", default=DEFAULT_STATE, help="default: %(default)s"
    )
    plan_text = _make_option_parser(
        "--plan-text", default=DEFAULT_PLAN_TEXT, help="default: %(default)s"
    )
    output = _make_option_parser(
        "--output", help="write the outcome to this new Parquet folder"
    )
    documents = _make_option_parser(
        "documents",
        help="""a folder of <insurer>/<document> files, a .parquet table of fetches,
        a .csv list of the insurer and source_url of documents to download, or one such URL""",
    )
    documents.add_argument(
        "--insurer", help="whose document it is, if a single URL is given"
    )
    chunk_size = _make_option_parser(
        "--chunk-size",
        type=int,
        default=CHUNK_SIZE,
        help="objects per file; default: %(default)s",
    )

    parser = argparse.ArgumentParser(prog="rateatlas", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action: Callable, *parents) -> argparse.ArgumentParser:
        help_text = action.__doc__
        cmd = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        cmd.set_defaults(action=action)
        return cmd

    add_command(
        "ingest", _ingest, documents, root, state, plan_text, chunk_size, output
    )
    add_command("land", _land, documents, root, chunk_size, output)
    add_command("sync", _sync, documents, root, output)
    watch_cmd = add_command("watch", _watch, root, state, plan_text)
    watch_cmd.add_argument(
        "--landing", help="a folder in which another tool lands chunks"
    )
    watch_cmd.add_argument(
        "--only", default="*", help="the part of it to list, such as */01-2025"
    )
    watch_cmd.add_argument(
        "--once", action="store_true", help="end when all present files are loaded"
    )
    backfill_cmd = add_command("backfill", _backfill, root)
    backfill_cmd.add_argument("objects", help="a Parquet table of landed objects")
    load_insurers_cmd = add_command(
        "load-insurers", _load_insurers, documents, root, output
    )
    load_insurers_cmd.add_argument(
        "insurers", help="a Parquet table with insurer and is_active"
    )
    lookup_cmd = add_command("lookup", _lookup, root, state, plan_text, output)
    lookup_cmd.add_argument(
        "--only",
        nargs=2,
        action="append",
        metavar=("INSURER", "MM-YYYY"),
        help="may be repeated",
    )
    add_command("paths", _paths, root, state, plan_text)
    add_command("compact", _compact, root, state, plan_text)
    query_cmd = add_command("query", _query, state, plan_text, output)
    query_names = sorted(get_available_queries())
    query_cmd.add_argument(
        "name", choices=query_names, metavar="name", help=", ".join(query_names)
    )
    query_cmd.add_argument("data_dir", help="the folder of input tables")
    query_cmd.add_argument("--root", help="keep what the query writes in this folder")
    query_cmd.add_argument(
        "--processed-at",
        type=datetime.fromisoformat,
        help="the time to stamp on new index rows",
    )
    return parser.parse_args(argv)


def run(spark: SparkSession, options: Options) -> None:
    result_df = options.action(spark, options)
    if result_df is not None and options.output:
        result_df.write.parquet(options.output)
    elif result_df is not None:
        result_df.show(truncate=60)


def main() -> None:
    options = parse_args()
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rateatlas").setLevel(logging.INFO)
    with SparkSession.builder.appName("rateatlas").getOrCreate() as spark:
        run(apply_session_defaults(spark), options)
