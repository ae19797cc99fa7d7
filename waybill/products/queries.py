"""Entry points for running product analytics queries on a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from waybill.products import baskets, sales
from waybill.sources.dataset import silver_lines


def top_products_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue per market and year."""
    return sales.top_products(silver_lines(spark, data_dir))


def category_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue and profit per category, with year-over-year revenue growth."""
    return sales.category_growth(silver_lines(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's ABC class by revenue share, along with its demand variability."""
    return sales.abc_classes(silver_lines(spark, data_dir))


def discount_band_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units, margin and loss-making line counts per department and discount band."""
    return sales.discount_bands(silver_lines(spark, data_dir))


def category_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold, units returned and refunds per category and year."""
    return sales.category_returns(silver_lines(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's list prices with their validity periods."""
    return sales.price_history(silver_lines(spark, data_dir))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products that are ordered together, with confidence and lift."""
    return baskets.pair_affinity(silver_lines(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent product itemsets of any size."""
    return baskets.frequent_sets(silver_lines(spark, data_dir))
