"""Row numbering, top-N selection and running totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.operators.joins import null_safe_join
from waybill.sources.scratch import stage

POSITION_COLUMN = "sort_position"
RANGE_ID_COLUMN = "_range"


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group according to ``order_by``, numbered in ``sort_position``.

    Spark applies the limit within each task before the shuffle as well as after it, so no task
    receives a whole group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn(POSITION_COLUMN, row_number).where(F.col(POSITION_COLUMN) <= n)


def with_sort_position(df: DataFrame, *order_by: Column) -> DataFrame:
    """Sort by ``order_by`` and add ``sort_position`` as the first column.

    Intended for small aggregates with one row per dimension value, whose size is independent of the
    order line count. Use ``with_preceding_totals`` to number tables that grow with the data.
    """
    return df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(POSITION_COLUMN), "*"
    ).orderBy(POSITION_COLUMN)


def partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition ``df`` roughly evenly on ``order_by`` and add the partition id as ``RANGE_ID_COLUMN``.

    The result is materialized because the range boundaries are sampled and must not change between passes.
    """
    return stage(
        df.repartitionByRange(*order_by).withColumn(
            RANGE_ID_COLUMN, F.spark_partition_id()
        ),
        "ranges",
    )


def with_preceding_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add each measure's running total per group, excluding the current row. ``order_by`` must have no ties.

    A plain window would process each group in a single task. Instead, each range partition computes a
    local running total, offset by the totals of the preceding partitions.
    """
    partitioned_df = partition_by_range(df, [*group, *order_by])

    def sum_preceding(expr: Column, window: Window) -> Column:
        return F.coalesce(
            F.sum(expr).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        )

    offset_window = Window.partitionBy(*group).orderBy(RANGE_ID_COLUMN)
    offsets = partitioned_df.groupBy(*group, RANGE_ID_COLUMN).agg(
        *(
            sum_preceding(F.sum(expr), offset_window).alias(name)
            for name, expr in measures.items()
        )
    )
    local_window = Window.partitionBy(*group, RANGE_ID_COLUMN).orderBy(*order_by)
    totals = {
        name: F.col(name) + sum_preceding(expr, local_window)
        for name, expr in measures.items()
    }
    return (
        null_safe_join(partitioned_df, offsets, [*group, RANGE_ID_COLUMN])
        .withColumns(totals)
        .drop(RANGE_ID_COLUMN)
    )
