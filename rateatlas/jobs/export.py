"""Export index documents filtered to one state and plan type."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, struct

from rateatlas.operators.lookup import prune_objects
from rateatlas.schemas import DOCUMENT_KEY
from rateatlas.sources.dataset import next_version
from rateatlas.sources.documents import write_documents
from rateatlas.sources.files import path_segment
from rateatlas.sources.hadoop import Folder

ARRAY_COLUMNS = ["in_network_files", "reporting_plans"]
SUCCESS_MARKER = "_SUCCESS"


def find_latest_export(spark: SparkSession, export_dir: str) -> str | None:
    """Return the URI of the latest completed export under ``export_dir``, if any."""
    exports = Folder(spark, export_dir)
    marker = exports.last(f"v*/{SUCCESS_MARKER}")
    return marker and f"{exports.uri}/{marker.removesuffix(f'/{SUCCESS_MARKER}')}"


def export_documents(
    objects: DataFrame, export_dir: str, state: str, plan_text: str
) -> DataFrame:
    """Write ``<insurer>/<document>.json`` with only the matching files and plans.

    Each run creates a versioned directory under ``export_dir`` and adds ``_SUCCESS`` on completion.
    Returns the exported objects.
    """
    exports = Folder(objects.sparkSession, export_dir)
    version = next_version(exports.last("v*"))
    export_df = prune_objects(objects, state, plan_text)
    path = format_string("%s/%s.json", *map(path_segment, DOCUMENT_KEY))
    version_dir = exports.make(version)
    object_struct = struct(*ARRAY_COLUMNS)
    write_documents(export_df, version_dir, path, object_struct, col("number"))
    exports.create_text(f"{version}/{SUCCESS_MARKER}", "")
    return export_df.select(
        "object_id", *DOCUMENT_KEY, col("number").alias("export_no"), *ARRAY_COLUMNS
    )
