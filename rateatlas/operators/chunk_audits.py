"""Data quality checks on landed chunks: missing chunks and schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    expr,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StringType, VariantType

from rateatlas.functions.chunks import (
    CHUNK_SIZE,
    extract_chunk_label,
    is_final_chunk,
    parse_label_number,
)
from rateatlas.functions.text import lookup_value
from rateatlas.schemas import DOCUMENT_KEY, FILE_FIELDS, PLAN_FIELDS
from rateatlas.sources.chunks import count_chunk_elements
from rateatlas.sources.json_text import cast_json, json_type

RECORD_TYPE = MapType(StringType(), VariantType())
# Expected JSON type for each key path in the fixed schema.
EXPECTED_TYPES = {
    "allowed_amount_file": "object",
    "in_network_files": "array",
    "reporting_plans": "array",
    **{f"allowed_amount_file.{field}": "string" for field in FILE_FIELDS},
    **{f"in_network_files.{field}": "string" for field in FILE_FIELDS},
    **{f"reporting_plans.{field}": "string" for field in PLAN_FIELDS},
}


def chunk_gaps(chunks: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Report each document's missing numbered chunks and whether its final chunk arrived.

    A chunk is missing unless it has a complete write. Missing labels are never enumerated, so an
    18-digit outlier adds no cost: the first gap is either the first label or follows a present one.
    """
    label = col("label")
    is_complete_write = col("elements").isNotNull()
    writes = count_chunk_elements(
        chunks, [*DOCUMENT_KEY, extract_chunk_label("chunk_name").alias("label")]
    ).select(
        *DOCUMENT_KEY,
        parse_label_number(label, chunk_size).alias("number"),
        is_complete_write.alias("whole"),
        (is_complete_write & is_final_chunk(label)).alias("closes"),
    )
    number, slot = col("number"), col("slot")
    candidate_slots = array(lit(chunk_size), number, number + chunk_size)
    slots = (
        writes.withColumn("slot", explode(candidate_slots))
        .where(slot.isNotNull())
        .groupBy(*DOCUMENT_KEY, "slot")
        .agg(
            F.max(col("whole") & number.eqNullSafe(slot)).alias("present"),
            F.max("number").alias("number"),
            F.max("closes").alias("closes"),
        )
    )
    document_stats = slots.groupBy(*DOCUMENT_KEY).agg(
        coalesce(F.max("number"), lit(0)).alias("highest_label"),
        count_if("present").alias("present_chunks"),
        F.min(when(~col("present"), slot)).alias("first_absent"),
        F.max("closes").alias("has_closing"),
    )
    missing_count = expr(f"highest_label div {chunk_size:d} - present_chunks")
    return document_stats.select(
        *DOCUMENT_KEY,
        "highest_label",
        missing_count.alias("missing_chunks"),
        when(missing_count > 0, col("first_absent")).alias("first_missing"),
        "has_closing",
        (col("has_closing") & (missing_count == 0)).alias("is_complete"),
    )


def _key_occurrences(chunks: DataFrame) -> DataFrame:
    """Return one row per top-level key of an object and per key nested in its three known fields."""
    field, value = col("field"), col("value")
    nested_records = when(
        field == "allowed_amount_file", array(value.try_cast(RECORD_TYPE))
    ).when(
        field.isin("in_network_files", "reporting_plans"),
        value.try_cast(ArrayType(RECORD_TYPE)),
    )
    # Prepend the top-level field as its own record, whose key path needs no prefix.
    all_records = array_prepend(
        coalesce(nested_records, array()), create_map(field, value)
    )
    key_path = when(col("at") == 0, field).otherwise(concat_ws(".", field, "key"))
    chunk_cols = ["write_id", "insurer"]
    return (
        cast_json(chunks, col("json_text"), ArrayType(RECORD_TYPE), "chunk_name")
        .select(*chunk_cols, explode("value").alias("item"))
        .select(*chunk_cols, explode("item").alias("field", "value"))
        .select(*chunk_cols, field, posexplode(all_records).alias("at", "record"))
        .select(*chunk_cols, field, "at", explode("record").alias("key", "value"))
        .select(
            *chunk_cols,
            key_path.alias("key_path"),
            json_type("value").alias("json_type"),
        )
    )


def schema_drift(chunks: DataFrame) -> DataFrame:
    """Check every key path and JSON type that each insurer sends against the fixed schema."""
    expected_type = lookup_value(EXPECTED_TYPES, "key_path")
    status = (
        when(expected_type.isNull(), "unknown")
        .when(col("json_type").isin("null", expected_type), "ok")
        .otherwise("wrong_type")
    )
    return (
        _key_occurrences(chunks)
        .groupBy("insurer", "key_path", "json_type")
        .agg(
            count("*").alias("occurrences"), count_distinct("write_id").alias("chunks")
        )
        .withColumn("verdict", status)
    )
