"""Validation rules and normalized keys for plan IDs, names and types."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_replace,
    replace,
    rlike,
    trim,
    when,
)

from rateatlas.functions.text import ascii_lower, is_not_blank, is_full_match

PLAN_TYPES = ("PPO", "HMO", "EPO", "POS")
# Allowed values of plan_id_type and plan_market_type, in lower case.
ID_TYPES = ("ein", "hios")
MARKETS = ("group", "individual")


def id_key(plan_id: Column | str) -> Column:
    """Normalize a plan ID by removing hyphens and spaces."""
    return replace(replace(plan_id, lit("-")), lit(" "))


def is_non_placeholder_id(plan_id: Column | str) -> Column:
    """Return false for placeholder IDs, which contain only zeros, hyphens and spaces."""
    return rlike(plan_id, lit("[^0 -]"))


def name_key(plan_name: Column | str) -> Column:
    """Normalize a plan name by lowercasing, collapsing whitespace and trimming."""
    return trim(regexp_replace(ascii_lower(plan_name), r"[ \t\r\n\xa0]+", " "))


def employer_id(plan_id: Column | str, id_type: Column | str) -> Column:
    """Return the nine digits of a well-formed employer ID (EIN), otherwise null."""
    normalized_id = id_key(plan_id)
    return when(
        (ascii_lower(id_type) == "ein")
        & is_full_match(normalized_id, r"(?!0{9})\d{9}"),
        normalized_id,
    )


def rule_violations(plan: Column) -> Column:
    """Return an array with one element per validation rule: its name if violated, else null."""
    plan_id = coalesce(plan["plan_id"], lit(""))
    id_type = ascii_lower(coalesce(plan["plan_id_type"], lit("")))
    market = ascii_lower(coalesce(plan["plan_market_type"], lit("")))
    violation_conditions = {
        "no_name": ~is_not_blank(plan["plan_name"]),
        "bad_id_type": ~id_type.isin(*ID_TYPES),
        "bad_id": (
            when(id_type == "ein", ~is_full_match(plan_id, r"\d{2}-?\d{7}"))
            .when(id_type == "hios", ~plan_id.rlike(r"\A\d{5}"))
            .otherwise(plan_id == "")
        ),
        "bad_market_type": ~market.isin(*MARKETS),
    }
    return when(plan.isNull(), array(lit("null_plan"))).otherwise(
        array(
            *(when(condition, rule) for rule, condition in violation_conditions.items())
        )
    )
