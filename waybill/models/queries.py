"""Entry points that run the model jobs on a dataset directory, writing models, results and metrics to scratch."""

from pyspark.sql import DataFrame, SparkSession

from waybill.models.demand import run_demand_forecast
from waybill.models.outcomes import (
    run_fraud_model,
    run_late_delivery_model,
    run_shipping_days_model,
)
from waybill.models.recommendations import run_recommendations
from waybill.models.segments import run_segmentation
from waybill.sources.dataset import silver_lines
from waybill.sources.scratch import new_scratch_dir


def late_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of late delivery for each new order line."""
    return run_late_delivery_model(
        silver_lines(spark, data_dir), new_scratch_dir(spark, "late-model")
    ).results


def shipping_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the number of shipping days for each new order line."""
    return run_shipping_days_model(
        silver_lines(spark, data_dir), new_scratch_dir(spark, "days-model")
    ).results


def fraud_order_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of fraud for each new order."""
    return run_fraud_model(
        silver_lines(spark, data_dir), new_scratch_dir(spark, "fraud-model")
    ).results


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per category over a twelve-week horizon."""
    return run_demand_forecast(
        silver_lines(spark, data_dir), new_scratch_dir(spark, "forecast")
    ).results


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers by recency, frequency and monetary value (RFM)."""
    return run_segmentation(
        silver_lines(spark, data_dir), new_scratch_dir(spark, "segments")
    ).results


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten products to each customer, excluding those already purchased."""
    return run_recommendations(
        silver_lines(spark, data_dir), new_scratch_dir(spark, "recommendations")
    ).results
