"""Column expressions for an object's ``in_network_files`` and ``reporting_plans`` arrays.

They reference individual leaf fields so that Parquet scans can prune unused nested columns.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    arrays_zip,
    coalesce,
    col,
    explode,
    lit,
)

URLS = "in_network_files.location"
PLAN_IDS = "reporting_plans.plan_id"
PLAN_NAMES = "reporting_plans.plan_name"


def length(array_col: Column | str) -> Column:
    """Return the array size including null elements, or 0 for a null array."""
    return coalesce(array_size(array_col), lit(0)).cast("bigint")


def file_count() -> Column:
    return length(URLS)


def plan_count() -> Column:
    return length(PLAN_IDS)


def link_count() -> Column:
    """Count plan-file pairs without exploding the arrays."""
    return plan_count() * file_count()


def select_plan_fields(*fields: str) -> Column:
    """Project ``reporting_plans`` to ``fields``. Null elements become structs of null fields."""
    return arrays_zip(
        *(col(f"reporting_plans.{field}").alias(field) for field in fields)
    )


def distinct_non_null(array_col: Column | str) -> Column:
    """Return the distinct non-null values of a string array."""
    return array_except(array_col, array(lit(None).cast("string")))


def evaluate_once(expr: Column) -> Column:
    """Force an expensive ``expr`` to be evaluated once per row, at this point in the query plan.

    Spark inlines ordinary expressions into the filters that use them and recomputes them for every
    element after an explode. Wrapping the expression in a generator prevents both.
    """
    return explode(array(expr))
