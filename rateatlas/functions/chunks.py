"""Column expressions for building and parsing a document's chunk file names.

A full chunk is labelled with the number of its last object. A final chunk holds the remainder and
is written even when empty, so its presence marks that landing reached the end of the document.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, regexp_replace, when

from rateatlas.functions.text import is_full_match

CHUNK_SIZE = 10
# Labels for the final chunk: when it is the only chunk, and when it follows full chunks.
SINGLE_CHUNK_LABEL = "0"
LEFTOVER_LABEL = "leftover"
# Subdirectory for chunk files under each insurer and month.
LANDING_FOLDER = "report_objs"


def build_chunk_label(
    last_object_no: Column, object_count: Column, chunk_size: int = CHUNK_SIZE
) -> Column:
    """Build the label for a chunk of ``object_count`` objects ending at ``last_object_no``."""
    return (
        when(object_count == chunk_size, last_object_no.cast("string"))
        .when(object_count == last_object_no, SINGLE_CHUNK_LABEL)
        .otherwise(LEFTOVER_LABEL)
    )


def chunk_name(document_name: Column | str, label: Column) -> Column:
    return concat(document_name, lit("-"), label, lit(".json"))


def extract_chunk_label(file_name: Column | str) -> Column:
    """Extract the text between the last ``-`` and the ``.json`` suffix; empty if no match."""
    return regexp_extract(file_name, r"-([^-]*)\.json\z", 1)


def extract_document_name(file_name: Column | str) -> Column:
    """Extract the source document name from a chunk file name."""
    return regexp_replace(file_name, r"-[^-]*\z", "")


def is_final_chunk(label: Column) -> Column:
    return label.isin(SINGLE_CHUNK_LABEL, LEFTOVER_LABEL)


def parse_label_number(label: Column, chunk_size: int = CHUNK_SIZE) -> Column:
    """Parse the label as a number, or return null if it is not a valid full-chunk label."""
    number = label.try_cast("bigint")
    return when(
        is_full_match(label, r"[1-9]\d{0,17}") & (number % chunk_size == 0), number
    )


def landing_folder(insurer: Column | str, month: Column | str) -> Column:
    return concat(insurer, lit("/"), month, lit(f"/{LANDING_FOLDER}"))
