"""Incremental refresh of the gold category table from the change feed.

The state consists of unrounded totals per category and a narrow projection of each order line's latest version.
Totals are additive across orders, including distinct order counts, so each batch retracts the previous
contribution of its orders and adds the new one. For duplicate or stale changes, the two cancel out.

All running totals are integers or decimals, so retractions are exact. Values that cannot be represented as
decimals are counted instead of summed, with a separate row for each such value.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.functions.exact import decimal_overflow_value
from waybill.maintenance.changes import get_latest_changes
from waybill.operators.dedup import deduplicate_keep_first
from waybill.operators.joins import filter_to_batch_orders
from waybill.plans.gold import (
    CATEGORY_KEY,
    SALES_AMOUNTS,
    SALES_MEASURES,
    SUPPLIER,
    aggregate_sales,
    compute_supplier_metrics,
)
from waybill.schema import LINE_KEY
from waybill.sources.scratch import Scratch
from waybill.sources.state import OrderState, SnapshotState, get_order_ranges

_LINE_STATE = (
    *LINE_KEY,
    "changed_at",
    "change_id",
    "is_deletion",
    *CATEGORY_KEY,
    *SALES_MEASURES,
)
_OVERFLOW_COLUMNS = {amount: f"{amount}_excess_value" for amount in SALES_AMOUNTS}
_TOTALS_KEY = (*CATEGORY_KEY, *_OVERFLOW_COLUMNS.values())


def start_categories(silver: DataFrame, state_path: str, gold_path: str) -> int:
    """Initialize the gold category table and its incremental state, and return the table's row count.

    This is the only step that aggregates all order lines.
    """
    line_state, totals_state = _open_state(silver.sparkSession, state_path)
    if line_state.next_version() > 1:
        raise ValueError(f"changes were already applied to the state in {state_path}")
    change_defaults = {
        "changed_at": F.lit(None).cast("timestamp"),
        "change_id": F.lit(None).cast("long"),
        "is_deletion": F.lit(False),
    }
    lines = silver.withColumns(change_defaults).select(*_LINE_STATE)
    totals = totals_state.write(
        0, _compute_signed_totals(lines.withColumn("sign", F.lit(1)))
    )
    line_state.write(0, get_order_ranges(lines), lines)
    return _publish(totals, gold_path)


def refresh_categories(changes: DataFrame, state_path: str, gold_path: str) -> int:
    """Apply a batch of changes to the gold category table and return the table's row count.

    To recover from a failure, rerun the same batch.
    """
    line_state, totals_state = _open_state(changes.sparkSession, state_path)
    version = line_state.next_version()
    if version == 0:
        raise ValueError(f"the state in {state_path} has not been started")
    with Scratch(changes.sparkSession, "refresh") as scratch:
        batch = scratch.stage(get_latest_changes(changes).select(*_LINE_STATE))
        order_ranges = get_order_ranges(batch)
        lines_in_ranges = line_state.before(version, order_ranges, batch.schema)
        before = filter_to_batch_orders(lines_in_ranges, batch)
        deltas = before.withColumn("sign", F.lit(-1)).union(
            _upsert_lines(batch, before).withColumn("sign", F.lit(1))
        )
        updated_totals = totals_state.plus_previous(
            version, _compute_signed_totals(deltas), _TOTALS_KEY
        )
        is_non_empty = (
            F.greatest(
                "total_orders", *(f"{measure}_lines" for measure in SALES_MEASURES)
            )
            > 0
        )
        totals = totals_state.write(version, updated_totals.where(is_non_empty))
        line_state.write(version, order_ranges, _upsert_lines(batch, lines_in_ranges))
    return _publish(totals, gold_path)


def _open_state(
    spark: SparkSession, state_path: str
) -> tuple[OrderState, SnapshotState]:
    return OrderState(spark, f"{state_path}/lines"), SnapshotState(
        spark, f"{state_path}/totals"
    )


def _upsert_lines(batch: DataFrame, lines: DataFrame) -> DataFrame:
    return deduplicate_keep_first(
        lines.union(batch), LINE_KEY, [F.desc("changed_at"), F.desc("change_id")]
    )


def _compute_signed_totals(lines: DataFrame) -> DataFrame:
    """Aggregate non-deleted lines by ``sign`` and ``_TOTALS_KEY``, negating the totals where ``sign`` is -1."""
    overflows = {
        name: decimal_overflow_value(amount)
        for amount, name in _OVERFLOW_COLUMNS.items()
    }
    totals = aggregate_sales(
        lines.where(~F.col("is_deletion")).withColumns(overflows),
        ["sign", *CATEGORY_KEY],
        list(overflows),
    )
    inexact_columns = [f"{amount}_excess" for amount in SALES_AMOUNTS]
    sum_columns = [
        name
        for name in totals.columns
        if name not in ("sign", *_TOTALS_KEY, *inexact_columns)
    ]
    return totals.selectExpr(
        *_TOTALS_KEY,
        *(f"IF(sign < 0, -{name}, {name}) AS {name}" for name in sum_columns),
    )


def _publish(totals: DataFrame, gold_path: str) -> int:
    def sum_overflow(amount: str) -> Column:
        overflow_value = F.coalesce(_OVERFLOW_COLUMNS[amount], F.lit(0.0))
        return F.sum(overflow_value * F.col(f"{amount}_lines")).alias(
            f"{amount}_excess"
        )

    sum_exprs = [
        F.sum(name).alias(name) for name in totals.columns if name not in _TOTALS_KEY
    ]
    category_totals = totals.groupBy(*CATEGORY_KEY).agg(
        *sum_exprs, *map(sum_overflow, SALES_AMOUNTS)
    )
    return SUPPLIER.store(compute_supplier_metrics(category_totals), gold_path)
