"""Revenue, profit and demand by product and category. Includes all order lines regardless of status."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.dates import month_index, month_start, week_start
from waybill.functions.exact import Total, money_sum, percent
from waybill.functions.lines import units_sum
from waybill.operators.joins import null_safe_join
from waybill.operators.ranking import (
    POSITION_COLUMN,
    top_n_per_group,
    with_preceding_totals,
)
from waybill.plans.gold import CATEGORY_KEY
from waybill.sources.scratch import stage

# A product qualifies for a class if higher-ranked products total less than this percentage of positive revenue.
CLASS_A_PERCENT, CLASS_B_PERCENT = 80, 95


def top_products(silver: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` products by revenue per market and year, with their revenue share.

    Ranking needs only sums, which are partially aggregated before the shuffle. The more expensive
    distinct order count and most frequent name are then computed for the top products only.
    """
    period_key = ("market", "order_year")
    product_key = (*period_key, "product_card_id")
    lines = silver.where(F.isnotnull("product_card_id")).withColumn(
        "order_year", F.year("order_date")
    )
    products = lines.groupBy(*product_key).agg(*_revenue_aggregates())
    periods = products.groupBy(*period_key).agg(
        Total.stored("revenue").map(F.sum).money().alias("period_revenue")
    )
    top_n = top_n_per_group(
        products, period_key, [F.desc("revenue"), F.asc("product_card_id")], count
    )
    top_n = stage(null_safe_join(top_n, periods, period_key), "top-products")

    top_product_lines = null_safe_join(
        lines, top_n.select(*product_key), product_key, "left_semi"
    )
    volumes = top_product_lines.groupBy(*product_key).agg(
        units_sum().alias("units"), F.count_distinct("order_id").alias("order_count")
    )
    names = _most_frequent_per_group(top_product_lines, product_key, "product_name")
    return null_safe_join(
        null_safe_join(top_n, volumes, product_key), names, product_key, "left"
    ).select(
        *period_key,
        POSITION_COLUMN,
        "product_card_id",
        "product_name",
        "revenue",
        "units",
        "order_count",
        percent(F.col("revenue"), F.col("period_revenue")).alias("revenue_share_pct"),
    )


def _revenue_aggregates() -> list[Column]:
    """Return ``revenue`` aggregates rounded to cents: a double, and a ``Total`` for exact re-aggregation."""
    return [
        money_sum("sales").alias("revenue"),
        *Total.of("sales").rounded().columns("revenue"),
    ]


def _most_frequent_per_group(
    lines: DataFrame, group_key: tuple[str, ...], column: str
) -> DataFrame:
    """Return the mode of ``column`` per group (smallest value on ties) and the non-null count as ``lines``."""
    frequencies = lines.where(F.isnotnull(column)).groupBy(*group_key, column).count()
    return frequencies.groupBy(*group_key).agg(
        F.min_by(column, F.struct(-F.col("count"), column)).alias(column),
        F.sum("count").alias("lines"),
    )


def category_growth(silver: DataFrame) -> DataFrame:
    """Return monthly revenue and profit per category, with year-to-date revenue and year-over-year growth."""
    monthly_totals = silver.groupBy(
        *CATEGORY_KEY, month_start("order_date").alias("order_month")
    ).agg(*_revenue_aggregates(), money_sum("order_profit_per_order").alias("profit"))
    prior_year_window = (
        Window.partitionBy(*CATEGORY_KEY)
        .orderBy(month_index("order_month"))
        .rangeBetween(-12, -12)
    )
    ytd_window = Window.partitionBy(*CATEGORY_KEY, F.year("order_month")).orderBy(
        "order_month"
    )
    revenue = F.col("revenue")
    prior_revenue = F.col("prior_year_revenue")
    ytd_revenue = Total.stored("revenue").map(lambda part: F.sum(part).over(ytd_window))
    return (
        monthly_totals.withColumn(
            "prior_year_revenue", F.max(revenue).over(prior_year_window)
        )
        .select(
            *CATEGORY_KEY,
            "order_month",
            revenue,
            "profit",
            ytd_revenue.money().alias("revenue_ytd"),
            prior_revenue,
        )
        .withColumn("growth_factor", F.when(prior_revenue > 0, revenue / prior_revenue))
    )


def abc_classes(silver: DataFrame) -> DataFrame:
    """Assign ABC classes by cumulative revenue share and compute each product's demand variability.

    Variability is the coefficient of variation of weekly units over the table's full date range.
    Weeks without order lines count as zero demand.
    """
    lines = silver.where(F.isnotnull("product_card_id"))
    revenues = lines.groupBy("product_card_id").agg(*_revenue_aggregates())
    units = F.col("units").cast("decimal(18, 0)")
    demand = (
        lines.groupBy("product_card_id", week_start("order_date"))
        .agg(units_sum().alias("units"))
        .groupBy("product_card_id")
        .agg(F.sum("units").alias("units"), F.sum(units * units).alias("squared_units"))
    )
    positive_revenue = Total.stored("revenue").map(
        lambda part: F.when(F.col("revenue") > 0, part)
    )
    ranked = with_preceding_totals(
        revenues.join(demand, "product_card_id"),
        [F.desc("revenue"), F.asc("product_card_id")],
        {
            "products_before": F.lit(1),
            "revenue_before": positive_revenue.coarse,
            "excess_before": positive_revenue.excess,
        },
    )
    total = ranked.agg(
        F.struct(
            F.sum(positive_revenue.coarse).alias("revenue"),
            F.sum(positive_revenue.excess).alias("excess"),
        )
    )
    week_count = silver.agg(
        F.datediff(week_start(F.max("order_date")), week_start(F.min("order_date"))) / 7
        + 1
    ).scalar()

    def is_within_cutoff(pct: int) -> Column:
        exact, excess = (
            F.col("total")[part] * pct - F.col(f"{part}_before") * 100
            for part in ("revenue", "excess")
        )
        return (F.col("revenue") > 0) & (exact + excess > 0)

    scaled_stddev = F.sqrt(F.col("weeks") * F.col("squared_units") - units * units)
    return ranked.withColumns(
        {"total": total.scalar(), "weeks": week_count.cast("int")}
    ).select(
        "product_card_id",
        (F.col("products_before") + 1).cast("int").alias(POSITION_COLUMN),
        "revenue",
        F.when(is_within_cutoff(CLASS_A_PERCENT), "A")
        .when(is_within_cutoff(CLASS_B_PERCENT), "B")
        .otherwise("C")
        .alias("abc_class"),
        (F.col("units") / F.col("weeks")).alias("mean_weekly_units"),
        F.when(F.col("units") > 0, scaled_stddev / F.col("units")).alias(
            "demand_variation"
        ),
    )


def discount_bands(silver: DataFrame) -> DataFrame:
    """Return units, margin and loss-making line counts per department and discount band."""
    rate = F.col("order_item_discount_rate")
    band = (
        F.when(rate.isNull() | ~rate.between(0, 1), "unknown")
        .when(rate == 0, "none")
        .when(rate <= 0.05, "low")
        .when(rate <= 0.15, "medium")
        .otherwise("high")
    )
    band_metrics = silver.groupBy("department_name", band.alias("discount_band")).agg(
        F.count("*").alias("line_count"),
        F.count_if(F.col("order_profit_per_order") < 0).alias("loss_lines"),
        F.avg("order_item_quantity").alias("avg_units"),
        money_sum("sales").alias("revenue"),
        money_sum("order_item_discount").alias("discount_given"),
        money_sum("order_profit_per_order").alias("profit"),
    )
    return band_metrics.withColumn(
        "profit_margin_pct", percent(F.col("profit"), F.col("revenue"))
    )


def category_returns(silver: DataFrame) -> DataFrame:
    """Compute units sold and returned per category and year, which gold reports only as net totals.

    A return is a line with a negative quantity; ``refunds`` is the revenue deducted by those lines.
    """
    quantity = F.col("order_item_quantity").cast("long")
    units_sold = F.sum(F.greatest(quantity, F.lit(0)))
    units_returned = F.sum(F.greatest(-quantity, F.lit(0)))
    return (
        silver.withColumn("refund", F.when(quantity < 0, -F.col("sales")))
        .groupBy(*CATEGORY_KEY, F.year("order_date").alias("order_year"))
        .agg(
            units_sold.alias("units_sold"),
            units_returned.alias("units_returned"),
            percent(units_returned, units_sold).alias("return_rate_pct"),
            money_sum("refund").alias("refunds"),
        )
    )


def price_history(silver: DataFrame) -> DataFrame:
    """Reconstruct each product's list price history (SCD Type 2) from its order lines.

    The daily price is the most frequent price that day. Days without lines do not end a period.
    Windows run over one row per product and day, so high-volume products do not cause skew.
    """
    daily_key = ("product_card_id", "order_date")
    daily_prices = _most_frequent_per_group(
        silver.where(F.isnotnull("product_card_id")), daily_key, "product_price"
    )
    day_window = Window.partitionBy("product_card_id").orderBy("order_date")
    is_new_price = ~F.col("product_price").eqNullSafe(
        F.lag("product_price").over(day_window)
    )
    period_window = Window.partitionBy("product_card_id").orderBy("period_no")
    return (
        daily_prices.withColumn("is_new_price", is_new_price)
        .withColumn(
            "period_no", F.count_if("is_new_price").over(day_window).cast("int")
        )
        .groupBy("product_card_id", "period_no", "product_price")
        .agg(
            F.min("order_date").alias("valid_from"),
            F.lead(F.min("order_date")).over(period_window).alias("valid_to"),
            F.count("*").alias("observed_days"),
            F.sum("lines").alias("line_count"),
        )
    )
