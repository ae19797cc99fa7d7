"""Deterministic deduplication that keeps one complete row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.lines import named, unused_column_name


def deduplicate_keep_first(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row per key according to ``order_by``. Null keys are treated as equal.

    Each task deduplicates locally before the shuffle, so even a heavily duplicated key shuffles
    at most one row per task.
    """
    row_num_col = unused_column_name(df, "_position")
    ranked_df = df.withColumn(
        row_num_col,
        F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by)),
    )
    return ranked_df.where(F.col(row_num_col) == 1).drop(row_num_col)


def deduplicate_keep_min(
    df: DataFrame, key_cols: Sequence[str], priority_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the minimum row per key, ordering by ``priority_cols`` and then all non-key columns, nulls last."""
    order_by = [F.asc_nulls_last(name) for name in priority_cols]
    for name, data_type in df.dtypes:
        if name not in key_cols:
            sortable_col = (
                F.to_json(named(name)) if "map<" in data_type else named(name)
            )
            order_by.append(sortable_col.asc_nulls_last())
    return deduplicate_keep_first(df, key_cols, order_by)
