"""Order-level fact table aggregated from order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.exact import money_sum
from waybill.functions.lines import has_status, is_late, units_sum
from waybill.schema import EARLY, ON_TIME


def order_facts(silver: DataFrame) -> DataFrame:
    """Return one row per order with its totals, market and shipping mode counts, and delivery flags.

    Distinct markets and modes are counted with ``collect_set`` to avoid a second shuffle. Both
    columns have low cardinality, so the sets stay small regardless of order size.
    """
    return silver.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        F.max("shipping_date").alias("last_shipping_date"),
        F.count("*").alias("line_count"),
        units_sum().alias("units"),
        money_sum("sales").alias("revenue"),
        money_sum("order_profit_per_order").alias("profit"),
        F.size(F.collect_set("market")).cast("long").alias("market_count"),
        F.size(F.collect_set("shipping_mode")).cast("long").alias("mode_count"),
        F.bool_or(is_late()).alias("is_late"),
        F.bool_and(has_status(ON_TIME) | has_status(EARLY)).alias("is_perfect"),
    )
