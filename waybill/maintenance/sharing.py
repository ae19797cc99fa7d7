"""Export order lines for external sharing, without the PII that silver still contains."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.sources.exports import CSV_DIALECT
from waybill.sources.scratch import stage

MIN_CUSTOMERS_PER_AREA = 5
ZIP_AREA_LENGTH = 3

# Allowlist of columns exported unchanged, so a column added to silver later is not shared by accident.
SHARED_COLUMNS = (
    "customer_segment",
    "order_date",
    "market",
    "shipping_mode",
    "delivery_status",
    "product_name",
    "order_item_quantity",
    "sales",
)


def pseudonymize(
    silver: DataFrame, salt: str, min_customers: int = MIN_CUSTOMERS_PER_AREA
) -> DataFrame:
    """Replace the customer id with a salted hash and truncate the zip code to its area prefix.

    Areas with fewer than ``min_customers`` distinct customers are suppressed (set to null).
    """
    zipcode = F.col("customer_zipcode")
    zip_area = F.when(
        F.length(zipcode) >= ZIP_AREA_LENGTH, zipcode.substr(1, ZIP_AREA_LENGTH)
    )
    eligible_areas = (
        silver.groupBy(zip_area.alias("zip_area"))
        .agg(F.count_distinct("customer_id").alias("customers"))
        .where(F.col("customers") >= min_customers)
        .select("zip_area")
    )
    salted_id = F.concat(
        _secret_column(silver.sparkSession, salt),
        F.lit(":"),
        F.col("customer_id").cast("string"),
    )
    return silver.join(
        stage(eligible_areas, "zip-areas"), zip_area == F.col("zip_area"), "left"
    ).select(
        "order_id",
        "order_item_id",
        F.sha2(salted_id, 256).alias("customer_token"),
        "zip_area",
        *SHARED_COLUMNS
    )


def _secret_column(spark: SparkSession, secret: str) -> Column:
    """Wrap a secret in a scalar subquery. A literal would leak into query plans and event logs."""
    return spark.createDataFrame(pa.table({"secret": [secret]})).scalar()


def run_share_export(
    silver: DataFrame,
    output_path: str,
    salt: str,
    min_customers: int = MIN_CUSTOMERS_PER_AREA,
) -> DataFrame:
    """Overwrite ``output_path`` with the pseudonymized lines as CSV files, and return those lines."""
    pseudonymized = pseudonymize(silver, salt, min_customers)
    writer = pseudonymized.write.options(
        **CSV_DIALECT, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
    writer.mode("overwrite").csv(output_path)
    return pseudonymized
