"""Run the customer analyses on a dataset directory. Output tables are written to a scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from waybill.customers import identity, profiles
from waybill.sources.dataset import bronze_lines, silver_lines
from waybill.sources.scratch import new_scratch_dir
from waybill.sources.tables import write_table


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer dimension, with one current record per customer."""
    records = profiles.current_records(silver_lines(spark, data_dir))
    return write_table(records, f"{new_scratch_dir(spark, 'customers')}/customers")


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and revenue."""
    return profiles.value_scores(silver_lines(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and revenue by month for each monthly cohort of new customers."""
    return profiles.cohort_retention(silver_lines(spark, data_dir))


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts by shared emails and addresses."""
    return identity.identity_clusters(bronze_lines(spark, data_dir))
