"""Delivery metrics by period, shipping mode, segment and destination, with exact distinct counts."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waybill.functions.exact import percent
from waybill.functions.lines import is_late
from waybill.operators.joins import null_safe_join
from waybill.operators.order_counts import count_orders
from waybill.operators.ranking import POSITION_COLUMN, top_n_per_group
from waybill.plans.gold import REGION_KEY, delivery_performance
from waybill.sources.day_table import DayTable

CUBE_DIMENSIONS = ("market", "shipping_mode", "customer_segment")
PERCENTILES = (50, 90, 95, 99)
# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def performance_in_period(
    spark: SparkSession, silver_path: str, first_day: date, last_day: date
) -> DataFrame:
    """Compute gold delivery metrics for an inclusive order date range. Other date partitions are pruned."""
    silver = DayTable(spark, silver_path).read()
    return delivery_performance(
        silver.where(F.col("order_date").between(first_day, last_day))
    )


def exact_mode_summary(silver: DataFrame) -> DataFrame:
    """Compute distinct orders, line-weighted average days and the gold rollup's overcount per shipping mode.

    Only each order's distinct markets are collected, not its lines, so one order-level shuffle is enough.
    """
    orders = silver.groupBy("shipping_mode", "order_id").agg(
        F.bool_or(is_late()).alias("is_late"),
        F.size(F.collect_set(F.struct("market"))).alias("markets"),
        F.sum("days_shipping_real").alias("real_sum"),
        F.count("days_shipping_real").alias("real_lines"),
        F.sum("days_shipping_scheduled").alias("scheduled_sum"),
        F.count("days_shipping_scheduled").alias("scheduled_lines"),
    )
    total_orders = F.count("*")
    late_orders = F.count_if("is_late")
    summed_orders = F.sum("markets")
    return orders.groupBy("shipping_mode").agg(
        total_orders.alias("total_orders"),
        late_orders.alias("late_orders"),
        percent(late_orders, total_orders).alias("late_rate_pct"),
        F.try_divide(F.sum("real_sum"), F.sum("real_lines")).alias("avg_days_real"),
        F.try_divide(F.sum("scheduled_sum"), F.sum("scheduled_lines")).alias(
            "avg_days_scheduled"
        ),
        summed_orders.alias("summed_orders"),
        (summed_orders - total_orders).alias("overcount"),
    )


def delivery_cube(silver: DataFrame) -> DataFrame:
    """Compute line counts, distinct orders and customers, and late rates for every grouping set of the cube.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: market = 4, shipping mode = 2, segment = 1.
    """
    cell_key = ("rollup_level", *CUBE_DIMENSIONS)
    line_counts = (
        silver.groupBy(*CUBE_DIMENSIONS)
        .count()
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            F.sum("count").alias("line_count"),
        )
    )
    orders = _count_distinct_per_cell(silver, "order_id", is_late()).toDF(
        *cell_key, "total_orders", "late_orders"
    )
    customers = _count_distinct_per_cell(silver, "customer_id", F.lit(False))
    return null_safe_join(
        null_safe_join(line_counts, orders, cell_key), customers, cell_key
    ).select(
        *cell_key,
        "line_count",
        "total_orders",
        F.col("members").alias("total_customers"),
        "late_orders",
        percent(F.col("late_orders"), F.col("total_orders")).alias("late_rate_pct"),
    )


def _count_distinct_per_cell(
    silver: DataFrame, id_column: str, flag: Column
) -> DataFrame:
    """Count distinct ``id_column`` values per cube cell, both overall and on lines where ``flag`` is true.

    A plain cube would shuffle every ID eight times. Instead, each ID is shuffled once to collect the
    base (finest-grain) cells it appears in, a set bounded by the dimensions' cardinality. IDs with the
    same cell set are counted together, and only the distinct cell sets are rolled up.
    """
    cell_key = ("rollup_level", *CUBE_DIMENSIONS)
    cell_set_counts = (
        silver.groupBy(id_column)
        .agg(
            F.sort_array(
                F.collect_set(F.struct(*CUBE_DIMENSIONS, flag.alias("flag")))
            ).alias("footprint")
        )
        .groupBy("footprint")
        .agg(F.count("*").alias("members"))
    )
    flagged_cells = F.filter("footprint", lambda cell: cell["flag"])
    return (
        cell_set_counts.select(
            "members", _roll_up_cells(flagged_cells).alias("flagged"), "footprint"
        )
        .select(
            "members",
            "flagged",
            F.explode(_roll_up_cells(F.col("footprint"))).alias("cell"),
        )
        .groupBy(*(F.col("cell")[name].alias(name) for name in cell_key))
        .agg(
            F.sum("members").alias("members"),
            F.sum(
                F.when(
                    F.array_contains("flagged", F.col("cell")), F.col("members")
                ).otherwise(0)
            ),
        )
    )


def _roll_up_cells(base_cells: Column) -> Column:
    """Expand the base cells to every rollup level and return the distinct cube cells."""
    masks = {name: 1 << index for index, name in enumerate(reversed(CUBE_DIMENSIONS))}

    def roll_up_to_level(cell: Column, level: int) -> Column:
        dimensions = (
            F.when(F.lit(not level & masks[name]), cell[name]).alias(name)
            for name in CUBE_DIMENSIONS
        )
        return F.struct(F.lit(level).alias("rollup_level"), *dimensions)

    def roll_up_to_all_levels(cell: Column) -> Column:
        return F.array(
            *(
                roll_up_to_level(cell, level)
                for level in range(2 ** len(CUBE_DIMENSIONS))
            )
        )

    return F.array_distinct(F.flatten(F.transform(base_cells, roll_up_to_all_levels)))


def shipping_day_percentiles(silver: DataFrame) -> DataFrame:
    """Compute exact nearest-rank percentiles of actual shipping days per shipping mode and region.

    Shipping days have low cardinality, so percentiles come from a histogram to avoid sorting the lines.
    """
    lane_key = ("shipping_mode", *REGION_KEY)
    days = F.col("days_shipping_real")
    histogram = (
        silver.where(days.isNotNull())
        .groupBy(*lane_key, days)
        .agg(
            F.count("*").alias("lines"),
            F.count("days_shipping_scheduled").alias("scheduled"),
            F.count_if(days <= F.col("days_shipping_scheduled")).alias(
                "within_schedule"
            ),
        )
    )
    lane_window = Window.partitionBy(*lane_key)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("lines").over(lane_window.orderBy(days)),
            "in_all": F.sum("lines").over(lane_window),
        }
    )
    return cumulative.groupBy(*lane_key).agg(
        F.sum("lines").alias("line_count"),
        *(
            F.min(F.when(F.col("so_far") * 100 >= F.col("in_all") * pct, days)).alias(
                f"p{pct}_days"
            )
            for pct in PERCENTILES
        ),
        F.max(days).alias("max_days"),
        percent(F.sum("within_schedule"), F.sum("scheduled")).alias(
            "within_schedule_pct"
        ),
    )


def worst_destinations(silver: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` destination cities per market by the Wilson lower bound of their late rate.

    The lower bound keeps small samples, such as one late order out of one, from ranking first.
    Country and city names are trimmed and lowercased before grouping.
    """
    lines = silver.withColumns(
        {
            "country": F.lower(F.trim("order_country")),
            "city": F.lower(F.trim("order_city")),
        }
    ).where((F.trim("order_country") != "") & (F.trim("order_city") != ""))
    city_counts = count_orders(
        lines, ["market", "country", "city"], {"late_orders": is_late()}
    )
    rates = city_counts.where(F.col("late_orders") > 0).withColumn(
        "late_rate_floor",
        _wilson_lower_bound(F.col("late_orders").cast("double"), F.col("total_orders")),
    )
    order_by = [F.desc("late_rate_floor"), F.asc("country"), F.asc("city")]
    return top_n_per_group(rates, ["market"], order_by, count).select(
        "market", POSITION_COLUMN, *rates.columns[1:]
    )


def _wilson_lower_bound(successes: Column, trials: Column, z: float = Z_95) -> Column:
    margin = z * F.sqrt(successes * (trials - successes) / trials + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)
