"""Column expressions that derive the reporting month from the first date in a document name."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    floor,
    lit,
    lpad,
    regexp_extract,
    rlike,
    split,
    substring,
    when,
)

# Matches the YYYY-MM-DD format without validating the date.
DATE_PATTERN = r"(\d{4})-(\d{2})-\d{2}"
UNDATED = "undated"


def is_dated(name: Column | str) -> Column:
    return rlike(name, lit(DATE_PATTERN))


def reporting_month(name: Column | str) -> Column:
    """Return the reporting month as ``MM-YYYY``, or null if the name has no date."""
    # Avoid regexp_substr: Spark puts it in a separate projection, blocking nested schema pruning.
    date = regexp_extract(name, DATE_PATTERN, 0)
    return when(date != "", concat(substring(date, 6, 3), substring(date, 1, 4)))


def month_folder(name: Column | str) -> Column:
    """Return the reporting month or ``undated``, for tables that include undated documents."""
    return coalesce(reporting_month(name), lit(UNDATED))


def has_valid_month(name: Column | str) -> Column:
    """Check whether the first date in the name has a month from 01 to 12."""
    return rlike(regexp_extract(name, DATE_PATTERN, 2), lit("0[1-9]|1[0-2]"))


def month_number(name: Column | str) -> Column:
    """Return months since year 0, which, unlike ``MM-YYYY``, can be sorted and subtracted."""
    year, month = (
        regexp_extract(name, DATE_PATTERN, group).try_cast("int") for group in (1, 2)
    )
    return year * 12 + month - 1


def format_month(month_no: Column) -> Column:
    """Format a ``month_number`` value as ``MM-YYYY``."""
    month = month_no % 12 + 1
    year = floor(month_no / 12)
    return concat(
        lpad(month.cast("string"), 2, "0"), lit("-"), lpad(year.cast("string"), 4, "0")
    )


def series_name(name: Column | str) -> Column:
    """Strip the first date to get the name shared by all monthly versions of a document."""
    return array_join(split(name, DATE_PATTERN, 2), "")
