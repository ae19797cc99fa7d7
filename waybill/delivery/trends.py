"""Time series of delivery metrics.

All window functions run on daily, weekly or monthly aggregates, so window partition size is bounded
by the date range regardless of how many lines a market, order or customer has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.dates import month_index, month_start, week_start
from waybill.functions.exact import percent
from waybill.functions.lines import delay_days, is_late
from waybill.operators.order_counts import count_orders
from waybill.plans.gold import REGION_KEY


def monthly_trend(silver: DataFrame) -> DataFrame:
    """Return each region's monthly late rate, with the prior-month and prior-year rates for comparison."""
    monthly_counts = count_orders(
        silver.withColumn("order_month", month_start("order_date")),
        [*REGION_KEY, "order_month"],
        {"late_orders": is_late()},
        {
            "delay_sum": delay_days(),
            "delay_lines": delay_days().isNotNull().cast("int"),
        },
    )
    late_rate = percent(F.col("late_orders"), F.col("total_orders"))
    month_window = Window.partitionBy(*REGION_KEY).orderBy("month_number")
    return monthly_counts.withColumn("month_number", month_index("order_month")).select(
        *REGION_KEY,
        "order_month",
        "total_orders",
        "late_orders",
        late_rate.alias("late_rate_pct"),
        F.try_divide("delay_sum", "delay_lines").alias("avg_delay_days"),
        F.max(late_rate)
        .over(month_window.rangeBetween(-1, -1))
        .alias("prior_month_rate_pct"),
        F.max(late_rate)
        .over(month_window.rangeBetween(-12, -12))
        .alias("prior_year_rate_pct"),
    )


def late_rate_anomalies(
    silver: DataFrame, baseline_weeks: int = 8, threshold: float = 3.0
) -> DataFrame:
    """Flag weeks where a region's late-order z-score against its trailing baseline is at least ``threshold``."""
    weekly_counts = count_orders(
        silver.withColumn("week_start", week_start("order_date")),
        [*REGION_KEY, "week_start"],
        {"late_orders": is_late()},
    )
    baseline_window = (
        Window.partitionBy(*REGION_KEY)
        .orderBy("day_number")
        .rangeBetween(-7 * baseline_weeks, -1)
    )
    baseline_rate = F.sum("late_orders").over(baseline_window) / F.sum(
        "total_orders"
    ).over(baseline_window)
    expected = F.col("total_orders") * F.col("baseline_rate")
    z_score = F.try_divide(
        F.col("late_orders") - expected, F.sqrt(expected * (1 - F.col("baseline_rate")))
    )
    return (
        weekly_counts.withColumn("day_number", F.unix_date("week_start"))
        .withColumn("baseline_rate", baseline_rate)
        .withColumn("z_score", F.round(z_score, 6))
        .withColumn(
            "is_anomaly", F.coalesce(F.col("z_score") >= threshold, F.lit(False))
        )
        .drop("day_number")
    )


def rolling_late_rate(silver: DataFrame, days: int = 28) -> DataFrame:
    """Return exact rolling distinct counts of orders, customers and late orders per market and order date.

    The window covers the trailing ``days`` days. To avoid exploding each line into every window that
    contains it, each order or customer adds +1 to a running sum on entering the window and -1 on leaving.
    """
    orders, customers, late_orders = (
        f"{name}_{days}d" for name in ("orders", "customers", "late_orders")
    )
    deltas = _compute_distinct_count_deltas(
        silver, "order_id", {orders: F.lit(True), late_orders: is_late()}, days
    ).union(
        _compute_distinct_count_deltas(
            silver, "customer_id", {customers: F.lit(True)}, days
        )
    )
    running_window = Window.partitionBy("market").orderBy("order_date")
    rolling_counts = deltas.groupBy("market", "order_date").agg(
        F.bool_or("has_lines").alias("has_lines"),
        *(
            F.sum(F.sum(F.when(F.col("counter") == name, F.col("step")).otherwise(0)))
            .over(running_window)
            .alias(name)
            for name in (orders, customers, late_orders)
        ),
    )
    late_rate = percent(F.col(late_orders), F.col(orders))
    return (
        rolling_counts.where("has_lines")
        .drop("has_lines")
        .withColumn("late_rate_pct", late_rate)
    )


def _compute_distinct_count_deltas(
    silver: DataFrame, key_column: str, counters: dict[str, Column], days: int
) -> DataFrame:
    """Compute the deltas to each rolling distinct count of ``key_column``, per market and day.

    A key counts for ``days`` days from each date with a matching line, excluding any days already
    covered by an earlier occurrence.
    """
    order_date = F.col("order_date")
    daily_flags = silver.groupBy("market", key_column, order_date).agg(
        *(F.bool_or(condition).alias(name) for name, condition in counters.items())
    )
    preceding_window = (
        Window.partitionBy("market", key_column)
        .orderBy(order_date)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_dates = []
    for name in counters:
        covered_until = F.date_add(
            F.max(F.when(F.col(name), order_date)).over(preceding_window), days
        )
        start_dates.append(
            F.when(F.col(name), F.greatest(order_date, covered_until)).alias(name)
        )
    intervals = (
        daily_flags.select("market", order_date, *start_dates)
        .groupBy("market", order_date, *counters)
        .agg(F.count("*").alias("members"))
        .unpivot(
            ["market", "order_date", "members"], list(counters), "counter", "enters"
        )
        .where(F.isnotnull("enters"))
    )
    deltas_expr = f"""stack(3,
        order_date, 0L, true,
        enters, members, false,
        date_add(order_date, {days}), -members, false) AS (order_date, step, has_lines)"""
    return intervals.selectExpr("market", "counter", deltas_expr)


def open_backlog(silver: DataFrame) -> DataFrame:
    """Count ordered, shipped, open and overdue lines per market for every calendar day.

    Only lines shipped on or after their order date are included. A line is open until its shipping date,
    and an open line is overdue once its age reaches the scheduled shipping days.
    """
    scheduled_days = F.greatest("days_shipping_scheduled", F.lit(0))
    becomes_overdue = F.isnotnull("days_shipping_scheduled") & (
        scheduled_days < F.datediff("shipping_date", "order_date")
    )
    cohorts = (
        silver.where(F.col("shipping_date") >= F.col("order_date"))
        .withColumn(
            "overdue_from",
            F.when(becomes_overdue, F.date_add("order_date", scheduled_days)),
        )
        .groupBy("market", "order_date", "shipping_date", "overdue_from")
        .agg(F.count("*").alias("lines"), F.count("overdue_from").alias("overdue"))
    )
    deltas_expr = """stack(3,
        order_date, lines, 0L, 0L,
        coalesce(overdue_from, order_date), 0L, 0L, overdue,
        shipping_date, 0L, lines, -overdue) AS (day, ordered, shipped, overdue_step)"""
    running_window = Window.partitionBy("market").orderBy("day")
    event_days = (
        cohorts.selectExpr("market", deltas_expr)
        .groupBy("market", "day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("ordered", "shipped", "overdue_step")
            )
        )
        .withColumns(
            {
                "open_lines": F.sum(F.col("ordered") - F.col("shipped")).over(
                    running_window
                ),
                "overdue_lines": F.sum("overdue_step").over(running_window),
                "quiet_until": F.coalesce(
                    F.date_sub(F.lead("day").over(running_window), 1), "day"
                ),
            }
        )
    )
    is_event_day = F.col("calendar_day") == F.col("day")
    return event_days.withColumn(
        "calendar_day", F.explode(F.sequence("day", "quiet_until"))
    ).select(
        "market",
        "calendar_day",
        F.when(is_event_day, F.col("ordered")).otherwise(0).alias("ordered_lines"),
        F.when(is_event_day, F.col("shipped")).otherwise(0).alias("shipped_lines"),
        "open_lines",
        "overdue_lines",
    )
