"""Streaming aggregations of silver order lines into aggregate tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.dates import utc_day
from waybill.functions.exact import Total
from waybill.functions.lines import units_sum
from waybill.operators.joins import filter_to_batch_orders
from waybill.operators.order_counts import count_orders, aggregate_per_order
from waybill.plans import gold
from waybill.sources.scratch import Scratch
from waybill.sources.state import OrderState, SnapshotState, get_order_ranges
from waybill.sources.tables import publish, write_table
from waybill.streaming.runner import start_foreach_batch

DAY_MARKET_KEY = ("order_date", "market")
ALLOWED_LATENESS_DAYS = 30


def start_shipping_analysis(
    silver: DataFrame, gold_path: str, checkpoint_path: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the gold shipping table, counting an order once even if its lines arrive months apart.

    The statuses seen for each order are stored under the checkpoint path. Each micro-batch increments
    the totals by its line-level sums and by its counts of previously unseen orders and statuses.
    """
    status_conditions = gold.status_conditions(gold.SHIPPING_COUNTS)
    sum_exprs = gold.shipping_day_terms()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        order_state = OrderState(batch_df.sparkSession, f"{checkpoint_path}/orders")
        totals_state = SnapshotState(batch_df.sparkSession, f"{checkpoint_path}/totals")
        with Scratch(batch_df.sparkSession, "orders") as scratch:
            orders = scratch.stage(
                aggregate_per_order(
                    batch_df, gold.MODE_MARKET_KEY, status_conditions, sum_exprs
                )
            )
            statuses = orders.drop(*sum_exprs)
            order_ranges = get_order_ranges(orders)
            previous_statuses = order_state.before(
                batch_id, order_ranges, statuses.schema
            )
            increments = _compute_increments(
                orders, filter_to_batch_orders(previous_statuses, orders)
            )
            updated_totals = totals_state.write(
                batch_id,
                totals_state.plus_previous(batch_id, increments, gold.MODE_MARKET_KEY),
            )
            order_state.write(
                batch_id,
                order_ranges,
                aggregate_per_order(
                    previous_statuses.union(statuses),
                    gold.MODE_MARKET_KEY,
                    _status_flag_columns(),
                ),
            )
        gold.SHIPPING.store(gold.compute_shipping_metrics(updated_totals), gold_path)

    required_columns = (
        "order_id",
        "delivery_status",
        "days_shipping_real",
        "days_shipping_scheduled",
    )
    return start_foreach_batch(
        silver.select(*gold.MODE_MARKET_KEY, *required_columns),
        process_batch,
        checkpoint_path,
        every,
    )


def _status_flag_columns() -> dict[str, Column]:
    return {name: F.col(name) for name in gold.SHIPPING_COUNTS}


def _compute_increments(orders: DataFrame, previous_statuses: DataFrame) -> DataFrame:
    """Compute increments to the totals from a batch's ``orders``, without recounting ``previous_statuses``."""
    history = orders.unionByName(
        previous_statuses.withColumn("is_earlier", F.lit(True)),
        allowMissingColumns=True,
    )
    count_conditions = {"orders": F.lit(True)} | _status_flag_columns()
    previous_count_conditions = {
        f"{name}_earlier": condition & F.col("is_earlier")
        for name, condition in count_conditions.items()
    }
    sum_exprs = {name: F.col(name) for name in gold.shipping_day_terms()}
    return count_orders(
        history,
        gold.MODE_MARKET_KEY,
        count_conditions | previous_count_conditions,
        sum_exprs,
    ).select(
        *gold.MODE_MARKET_KEY,
        (F.col("orders") - F.col("orders_earlier")).alias("total_orders"),
        *(
            (F.col(name) - F.col(f"{name}_earlier")).alias(name)
            for name in gold.SHIPPING_COUNTS
        ),
        *sum_exprs,
    )


def start_daily_sales(
    silver: DataFrame,
    totals_path: str,
    too_late_path: str,
    checkpoint_path: str,
    every: str | None = None,
    closes_after_days: int = ALLOWED_LATENESS_DAYS,
) -> StreamingQuery:
    """Aggregate sales by order date and market, routing lines past the allowed lateness to a side table.

    Lateness is based on each line's ``silver_timestamp`` rather than on a watermark, so that it
    does not depend on micro-batch boundaries. The state holds one row per date and market, and the
    side table is partitioned by batch ID.
    """
    is_too_late = (
        F.datediff(utc_day(F.col("silver_timestamp")), "order_date") > closes_after_days
    )
    on_time_measures = {
        name: F.when(~is_too_late, F.col(name))
        for name in ("order_item_quantity", "sales")
    }
    metric_columns = (
        "line_count",
        "units",
        Total.stored("sales").money().alias("revenue"),
        "too_late_lines",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_state = SnapshotState(batch_df.sparkSession, f"{checkpoint_path}/totals")
        increments = (
            batch_df.persist()
            .withColumns(on_time_measures)
            .groupBy(*DAY_MARKET_KEY)
            .agg(
                F.count_if(~is_too_late).alias("line_count"),
                F.count_if(is_too_late).alias("too_late_lines"),
                units_sum().alias("units"),
                *Total.of("sales").columns("sales"),
            )
        )
        try:
            write_table(
                batch_df.where(is_too_late), f"{too_late_path}/batch={batch_id}"
            )
            updated_totals = totals_state.write(
                batch_id,
                totals_state.plus_previous(batch_id, increments, DAY_MARKET_KEY),
            )
        finally:
            batch_df.unpersist()
        publish(
            updated_totals.select(*DAY_MARKET_KEY, *metric_columns),
            totals_path,
            DAY_MARKET_KEY,
        )

    return start_foreach_batch(silver, process_batch, checkpoint_path, every)
