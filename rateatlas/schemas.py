"""The fixed schema of an index document's objects."""

from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Keys of the published table-of-contents format. Every leaf field is a nullable string.
STRUCTURE_KEY = "reporting_structure"
OBJECT_FIELDS = ("allowed_amount_file", "in_network_files", "reporting_plans")
FILE_FIELDS = ("description", "location")
PLAN_FIELDS = ("plan_id", "plan_id_type", "plan_market_type", "plan_name")

FILE_SCHEMA = StructType([StructField(name, StringType()) for name in FILE_FIELDS])
REPORTING_PLAN_SCHEMA = StructType(
    [StructField(name, StringType()) for name in PLAN_FIELDS]
)
TOC_OBJECT_SCHEMA = (
    StructType()
    .add("allowed_amount_file", FILE_SCHEMA)
    .add("in_network_files", ArrayType(FILE_SCHEMA))
    .add("reporting_plans", ArrayType(REPORTING_PLAN_SCHEMA))
)

# Datasets are partitioned, and most queries grouped, by insurer and month.
INSURER_MONTH = ("insurer", "reporting_month")
DOCUMENT_KEY = ("insurer", "index_file_name")
