"""Stateful stream deduplication that stays parallel under heavy key skew.

No watermarks are used: a duplicate may arrive weeks late and must still be detected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def aggregate_first_seen(
    df: DataFrame, key_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Emit each key once, in the first batch containing it, with ``agg_exprs`` over that batch.

    Using an aggregation lets Spark combine a key's rows map-side, before the shuffle. It requires
    update output mode and cannot be followed by another stateful operator.
    """
    return (
        df.withColumn("batch_time", current_timestamp())
        .groupBy(*key_cols)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_first"), *agg_exprs)
        .where("is_first")
        .drop("is_first")
    )
