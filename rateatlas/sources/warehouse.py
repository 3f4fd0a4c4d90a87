"""Job output datasets stored under a common root directory."""

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import SparkSession

from rateatlas.runtime import scratch_path
from rateatlas.schemas import INSURER_MONTH
from rateatlas.sources.dataset import Dataset
from rateatlas.sources.hadoop import Folder

INDEX_SCHEMA = """insurer string, reporting_month string, index_file_name string,
    date_index_processed timestamp, url string, network_file_name string,
    state1 string, state2 string"""
PLAN_SCHEMA = """insurer string, reporting_month string, plan_id string, plan_id_type string,
    plan_name string, network_file_name string"""
RESULT_SCHEMA = """insurer string, reporting_month string, file_name string, file_url string,
    plan_name string, plan_id string"""
# Maximum number of chunk file paths per manifest file.
MANIFEST_PATHS = 10_000


def variant(name: str, *parameters: str) -> str:
    """A folder name that keeps the outputs of different parameters apart: ``result+NY+PPO``."""
    return "+".join([name, *(quote(parameter, safe="") for parameter in parameters)])


class Warehouse:
    """An output root. Defaults to a scratch directory that lasts until the application exits."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, root or scratch_path(spark, "warehouse")).uri

    @property
    def landing(self) -> str:
        """The landing directory for chunk files."""
        return f"{self.root}/landing"

    def manifest(self) -> Dataset:
        """Return the dataset of distinct chunk file paths for streams to read."""
        return Dataset(
            self.spark, f"{self.root}/manifest", "path string", (), (), MANIFEST_PATHS
        )

    def section(self, name: str) -> "Warehouse":
        """Return a nested warehouse that isolates a job's datasets from those of other jobs."""
        return Warehouse(self.spark, f"{self.root}/{name}")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream. Each stream has its own."""
        return f"{self.root}/_checkpoints/{stream_name}"

    def index(self, state: str | None = None) -> Dataset:
        """Return the unique rate files per insurer and month, optionally for one state."""
        name = "index" if state is None else variant("index", state)
        return self.dataset(name, INDEX_SCHEMA, INSURER_MONTH, ["network_file_name"])

    def plan(self, plan_text: str | None = None) -> Dataset:
        """Return the dataset with one row per plan-to-file link, optionally for one plan type."""
        name = "plan" if plan_text is None else variant("plan", plan_text)
        return self.dataset(name, PLAN_SCHEMA, INSURER_MONTH, ["plan_name"])

    def result(self, state: str, plan_text: str) -> Dataset:
        """Return the dataset of one state's files joined to their plans of one type."""
        return self.dataset(
            variant("result", state, plan_text), RESULT_SCHEMA, INSURER_MONTH
        )

    def dataset(
        self,
        name: str,
        schema: str,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> Dataset:
        return Dataset(
            self.spark, f"{self.root}/{name}", schema, partition_by, cluster_by
        )
