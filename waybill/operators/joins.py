"""Null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join on ``join_keys`` using null-safe equality, keeping the left side's key columns.

    No broadcast hint is used: Spark broadcasts automatically when a side is small enough. Otherwise each
    side gets its own shuffle, which lets adaptive query execution (AQE) split skewed partitions.
    """
    aliases = {name: f"_right_{name}" for name in join_keys}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    if where is not None:
        conditions.append(where)
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def filter_to_batch_orders(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the existing rows whose ``order_id`` appears in ``batch_df``."""
    return null_safe_join(
        existing_df, batch_df.select("order_id").distinct(), ["order_id"], "left_semi"
    )
