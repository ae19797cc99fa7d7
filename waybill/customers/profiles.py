"""Customer records, RFM scores and cohort retention derived from order lines."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.dates import month_index, month_start
from waybill.functions.exact import Total, money_sum, percent
from waybill.operators.ranking import with_preceding_totals
from waybill.sources.scratch import stage

ATTRIBUTES = (
    "customer_segment",
    "customer_city",
    "customer_state",
    "customer_country",
    "customer_zipcode",
)
TOP_SCORE = 5


def current_records(silver: DataFrame) -> DataFrame:
    """Return one row per customer with the latest non-null value of each attribute and the order date range.

    Lines are scanned once and pre-aggregated to one row per order, date and attribute combination.
    """

    def get_latest_non_null(name: str) -> Column:
        versioned_value = F.struct("order_date", "order_id", "order_item_id", name)
        return F.max(F.when(F.isnotnull(name), versioned_value))[name].alias(name)

    attribute_history = silver.groupBy(
        "customer_id", "order_id", "order_date", *ATTRIBUTES
    ).agg(F.max("order_item_id").alias("order_item_id"))
    return attribute_history.groupBy("customer_id").agg(
        *(get_latest_non_null(name) for name in ATTRIBUTES),
        F.count_distinct("customer_zipcode").alias("zipcode_count"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("order_count"),
    )


def compute_rfm(silver: DataFrame) -> DataFrame:
    """Compute recency (days before the table's latest order), distinct orders and revenue per customer.

    The customer aggregates are staged because callers scan them several times.
    """
    customers = silver.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("order_count"),
        money_sum("sales").alias("revenue"),
    )
    customers = stage(customers, "customers")
    recency = F.datediff(
        customers.agg(F.max("last_order_date")).scalar(), "last_order_date"
    )
    return customers.select(
        "customer_id", recency.alias("recency_days"), "order_count", "revenue"
    )


def value_scores(silver: DataFrame) -> DataFrame:
    """Assign each customer RFM scores from 1 to 5 by the exact fraction of customers ranked strictly lower.

    To avoid ranking individual customers, the minimum value for each score is derived from a
    histogram of each metric. Customers are then compared against this small set of thresholds.
    """
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "revenue_score": F.col("revenue"),
    }
    customers = compute_rfm(silver)
    histogram = (
        customers.select(
            *(metric.cast("double").alias(name) for name, metric in metrics.items())
        )
        .unpivot([], list(metrics), "measure", "merit")
        .groupBy("measure", "merit")
        .count()
    )
    score = 1 + F.expr(f"{TOP_SCORE} * worse DIV {max(customers.count(), 1)}")
    thresholds = (
        with_preceding_totals(
            histogram, [F.asc("merit")], {"worse": F.col("count")}, group=["measure"]
        )
        .groupBy("measure", score.alias("score"))
        .agg(F.min("merit").alias("least"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        scores = [
            F.when(metrics[name] >= row.least, row.score)
            for row in thresholds
            if row.measure == name
        ]
        return F.array_max(F.array(F.lit(1), *scores))

    return customers.withColumns({name: compute_score(name) for name in metrics})


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and revenue for cohorts defined by first order month."""
    active_months = silver.groupBy(
        "customer_id", month_start("order_date").alias("month")
    ).agg(*Total.of("sales").columns("sales"))
    cohorts = (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("month_offset"),
        )
        .agg(
            F.count("*").alias("active_customers"),
            Total.stored("sales").map(F.sum).money().alias("revenue"),
        )
    )
    cohort_size = F.first("active_customers").over(
        Window.partitionBy("cohort_month").orderBy("month_offset")
    )
    return cohorts.select(
        "cohort_month",
        "month_offset",
        cohort_size.alias("cohort_size"),
        "active_customers",
        percent(F.col("active_customers"), cohort_size).alias("retention_pct"),
        "revenue",
    )
