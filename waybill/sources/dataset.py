"""Readers for a dataset's input tables, each a Parquet file or directory named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from waybill import schema


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived CSV exports, one row per file line; line 1 is the header."""
    return spark.read.schema(schema.EXPORT_LINES_SCHEMA).parquet(
        f"{data_dir}/export_lines.parquet"
    )


def branch_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the small CSV files from branch offices, one row per file, each with its own header."""
    return spark.read.schema(schema.BRANCH_EXPORTS_SCHEMA).parquet(
        f"{data_dir}/branch_exports.parquet"
    )


def bronze_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested, uncleaned order lines."""
    return spark.read.schema(schema.BRONZE_LINES_SCHEMA).parquet(
        f"{data_dir}/bronze_lines.parquet"
    )


def silver_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned order lines, one row per order and item."""
    return spark.read.schema(schema.SILVER_LINES_SCHEMA).parquet(
        f"{data_dir}/silver_lines.parquet"
    )


def line_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CDC feed of inserts, updates and deletes for silver."""
    return spark.read.schema(schema.LINE_CHANGES_SCHEMA).parquet(
        f"{data_dir}/line_changes.parquet"
    )


def erasure_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer data erasure requests."""
    return spark.read.schema(schema.ERASURE_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/erasure_requests.parquet"
    )
