"""JSON parsing with Spark's built-in parser: strict on syntax, lenient on schema mismatches.

A file is loaded only if all of it is valid JSON. Spark's parser stops after the first value and
ignores trailing content, so each text is wrapped in an envelope whose end marker is reached only
if the text is exactly one value.

Values are parsed as variants, which support lenient casts. Arrays are parsed element by element,
so their size does not matter. An element that exceeds the variant size limit is parsed directly
with the target schema. If it does not match, the job fails with an error naming the source, so
valid JSON is never misclassified as corrupt.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    is_valid_utf8,
    lit,
    raise_error,
    regexp_replace,
    schema_of_variant,
    substring,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType, VariantType

from rateatlas.functions.text import lookup_value
from rateatlas.schemas import FILE_FIELDS, OBJECT_FIELDS, PLAN_FIELDS
from rateatlas.settings import allow_duplicate_json_keys

# Captures only an array's length and which elements are objects (the others are null).
OUTLINE_SCHEMA = ArrayType(StructType())
# Maps schema_of_variant prefixes to JSON types. Any other prefix is a numeric type.
JSON_TYPES = {
    "OBJ": "object",
    "ARR": "array",
    "STR": "string",
    "BOO": "boolean",
    "VOI": "null",
}
NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


def json_type(value: Column | str) -> Column:
    """Return the JSON type name of a variant."""
    prefix = substring(schema_of_variant(value), 1, 3)
    return coalesce(lookup_value(JSON_TYPES, prefix), lit("number"))


def any_spelling(key: str) -> str:
    """Build a regex matching ``key`` with each character either literal or Unicode-escaped."""
    return "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in key)


def _text_field_prefix_pattern(value_pattern: str) -> str:
    """Build a regex from a text field key's closing quote up to a value matching ``value_pattern``.

    The cheap assertions run first, so the key itself is checked only for unusual values.
    """
    nested_keys = "|".join(f'{key}"' for key in OBJECT_FIELDS)
    text_keys = "|".join(map(any_spelling, FILE_FIELDS + PLAN_FIELDS))
    return rf'"(?=\s*+:\s*+{value_pattern})(?<!{nested_keys})(?<="(?:{text_keys})")\s*+:\s*+'


def quote_numbers(text: Column) -> Column:
    """Quote numeric values in JSON text fields, so that ``1.50`` stays ``1.50``."""
    return regexp_replace(
        text, f"({_text_field_prefix_pattern('[-0-9]')})({NUMBER_PATTERN})", '$1"$2"'
    )


def _nullify_invalid_text_fields(text: Column) -> Column:
    """Null out text fields holding an object, array or boolean by moving it to an unused key."""
    return regexp_replace(text, _text_field_prefix_pattern(r"[\[{tf]"), '$0null,"":')


def _parse_envelope(envelope: Column, schema: DataType | None) -> Column:
    """Parse the envelope with ``values`` as ``schema`` (skipped if None); null on any mismatch."""
    envelope_schema = (
        StructType()
        if schema is None
        else StructType().add("values", ArrayType(schema))
    )
    parsed = from_json(
        envelope,
        envelope_schema.add("end", "string").add("unparsed", "string"),
        STRICT_JSON_OPTIONS,
    )
    valid = F.filter(
        array(parsed), lambda x: x["end"].isNotNull() & x["unparsed"].isNull()
    )
    return get(valid, 0)


def _parse(
    df: DataFrame, text: Column, is_utf8: Column, schema: DataType, name_col: str
) -> DataFrame:
    allow_duplicate_json_keys(df.sparkSession)
    envelope = concat(lit('{"values":['), text, lit(',null],"end":""}'))
    is_array = isinstance(schema, ArrayType)
    variants = _parse_envelope(
        envelope, ArrayType(VariantType()) if is_array else VariantType()
    )

    has_valid_prefix = text.rlike(r"\A\s*\[") if is_array else lit(True)
    is_too_large = has_valid_prefix & _parse_envelope(envelope, None).isNotNull()
    size_error = raise_error(
        concat(lit("A misshapen value is too large for Spark in "), name_col)
    )
    strict_values = coalesce(_parse_envelope(envelope, schema)["values"], size_error)
    lenient_values = variants["values"].try_cast(ArrayType(schema))
    values = coalesce(lenient_values, when(is_too_large, strict_values))

    is_single_value = (array_size("values") == 2) & get("values", 1).isNull()
    return (
        # A generator evaluates the parse once. A plain column would be inlined into later filters.
        df.withColumn("values", explode(array(values)))
        .withColumn("is_json", coalesce(is_single_value & is_utf8, lit(False)))
        .withColumn("value", when(col("is_json"), get("values", 0)))
        .drop("values")
    )


def cast_json(
    df: DataFrame, text: Column, schema: DataType, name_col: str
) -> DataFrame:
    """Add ``is_json`` (``text`` is exactly one valid JSON value) and ``value``, cast to ``schema``.

    Values that cannot be cast become null without affecting other fields. ``name_col`` is the
    column that identifies the source in error messages.
    """
    return _parse(df, text, is_valid_utf8(text), schema, name_col)


def conform_json(
    df: DataFrame, text: Column, schema: DataType, name_col: str
) -> DataFrame:
    """Like ``cast_json``, for the fixed schema whose text fields accept only strings and numbers.

    A plain cast would reformat numbers and convert objects and arrays to strings.
    """
    needs_repair = text.rlike(_text_field_prefix_pattern('[^"n]'))
    repaired = when(
        needs_repair, _nullify_invalid_text_fields(quote_numbers(text))
    ).otherwise(text)
    repaired_df = df.withColumn("repaired", repaired)
    parsed_df = _parse(
        repaired_df, col("repaired"), is_valid_utf8(text), schema, name_col
    )
    return parsed_df.drop("repaired")
