"""What goes together with late delivery, before the order ships and afterwards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.dates import month_start
from waybill.functions.exact import percent
from waybill.functions.lines import is_late
from waybill.schema import EARLY, LATE, ON_TIME

ATTRIBUTES = (
    "market",
    "order_region",
    "order_country",
    "shipping_mode",
    "order_type",
    "customer_segment",
    "department_name",
    "category_name",
    "weekday",
    "month_of_year",
)


def lateness_associations(silver: DataFrame) -> DataFrame:
    """Compute mutual information and Pearson's chi-square between each order attribute and lateness.

    Only delivered lines are included. Values near zero for every attribute indicate systemic lateness.
    """
    delivered_lines = silver.where(
        F.col("delivery_status").isin(LATE, ON_TIME, EARLY)
    ).withColumns(
        {
            "is_late": is_late(),
            "weekday": F.weekday("order_date").cast("string"),
            "month_of_year": F.month("order_date").cast("string"),
        }
    )
    contingency_table = (
        delivered_lines.unpivot("is_late", list(ATTRIBUTES), "attribute_name", "value")
        .groupBy("attribute_name", "value")
        .agg(
            F.count_if("is_late").alias("late"),
            F.count_if(~F.col("is_late")).alias("punctual"),
        )
    )
    attribute_window = Window.partitionBy("attribute_name")
    totals = {
        f"all_{outcome}": F.sum(outcome).over(attribute_window)
        for outcome in ("late", "punctual")
    }
    total = F.col("all_late") + F.col("all_punctual")
    row_total = (F.col("late") + F.col("punctual")).cast("double")

    def expected_count(outcome: str) -> Column:
        return row_total * F.col(f"all_{outcome}") / total

    def mutual_info_term(outcome: str) -> Column:
        observed = F.col(outcome)
        return F.when(
            observed > 0, observed / total * F.log2(observed / expected_count(outcome))
        ).otherwise(0)

    def chi_square_term(outcome: str) -> Column:
        residual = F.col(outcome) - expected_count(outcome)
        return F.when(
            expected_count(outcome) > 0, residual * residual / expected_count(outcome)
        ).otherwise(0)

    return (
        contingency_table.withColumns(totals)
        .groupBy("attribute_name")
        .agg(
            F.count("*").alias("value_count"),
            F.sum(mutual_info_term("late") + mutual_info_term("punctual")).alias(
                "information_bits"
            ),
            F.sum(chi_square_term("late") + chi_square_term("punctual")).alias(
                "chi_square"
            ),
        )
    )


def mode_mix_effects(silver: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in each market's share of late lines, in percentage points.

    ``mix_effect`` comes from volume shifting between shipping modes, and ``rate_effect`` from changes
    in each mode's late rate. They sum to the total change (Kitagawa, 1955). A mode used in only one
    of the two months is attributed entirely to the mix effect.
    """
    mode_month_key = ("market", "order_month", "shipping_mode")
    mode_stats = (
        silver.withColumn("order_month", month_start("order_date"))
        .groupBy(*mode_month_key)
        .agg(
            F.count("*").alias("lines"),
            percent(F.count_if(is_late()), F.count("*")).alias("rate"),
        )
        .withColumn(
            "share",
            F.col("lines")
            / F.sum("lines").over(Window.partitionBy("market", "order_month")),
        )
    )
    stack_expr = """stack(2,
        order_month, share, rate, 0D, NULL,
        add_months(order_month, 1), 0D, NULL, share, rate) AS (order_month, share, rate, old_share, old_rate)"""
    month_pairs = (
        mode_stats.selectExpr("market", "shipping_mode", stack_expr)
        .groupBy(*mode_month_key)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("share", "rate", "old_share", "old_rate")
            )
        )
    )
    share = F.col("share")
    old_share = F.col("old_share")
    rate = F.coalesce("rate", "old_rate")
    old_rate = F.coalesce("old_rate", "rate")
    return (
        month_pairs.groupBy("market", "order_month")
        .agg(
            F.sum(share * F.col("rate")).alias("late_lines_pct"),
            F.sum(old_share * F.col("old_rate")).alias("prior_late_lines_pct"),
            F.sum((share - old_share) * (rate + old_rate) / 2).alias("mix_effect"),
            F.sum((rate - old_rate) * (share + old_share) / 2).alias("rate_effect"),
        )
        .dropna(subset=["late_lines_pct", "prior_late_lines_pct"])
    )


def reorders_after_delivery(silver: DataFrame, within_days: int = 90) -> DataFrame:
    """Compute the monthly reorder rate and average days to reorder for late and non-late orders.

    A reorder is an order placed 1 to ``within_days`` days later. Orders too recent to have a full
    observation period are excluded. The window runs over daily aggregates per customer, not individual orders.
    """
    daily_orders = (
        silver.groupBy("customer_id", "order_id")
        .agg(F.min("order_date").alias("day"), F.bool_or(is_late()).alias("was_late"))
        .groupBy("customer_id", "day")
        .agg(
            F.count_if("was_late").alias("late"),
            F.count_if(~F.col("was_late")).alias("other"),
        )
    )
    gap_days = F.datediff(
        F.lead("day").over(Window.partitionBy("customer_id").orderBy("day")), "day"
    )
    max_order_date = silver.agg(F.max("order_date")).scalar()
    eligible_orders = (
        daily_orders.withColumn("gap", F.when(gap_days <= within_days, gap_days))
        .where(F.datediff(max_order_date, "day") >= within_days)
        .selectExpr(
            "day", "gap", "stack(2, true, late, false, other) AS (was_late, orders)"
        )
        .where(F.col("orders") > 0)
    )
    reordered_count = F.sum(F.when(F.isnotnull("gap"), F.col("orders")).otherwise(0))
    return eligible_orders.groupBy(
        month_start("day").alias("order_month"), "was_late"
    ).agg(
        F.sum("orders").alias("purchases"),
        reordered_count.alias("reordered"),
        percent(reordered_count, F.sum("orders")).alias("reorder_rate_pct"),
        F.try_divide(F.sum(F.col("gap") * F.col("orders")), reordered_count).alias(
            "avg_gap_days"
        ),
    )
