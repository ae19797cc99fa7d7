"""Deletion of customers' order lines from a stored table in response to erasure requests."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.operators.joins import null_safe_join
from waybill.schema import FIELD_BY_NAME
from waybill.sources.day_table import DayTable
from waybill.sources.scratch import Scratch, stage

log = logging.getLogger(__name__)

# An order line belongs to a customer if either of these fields matches their id.
CUSTOMER_FIELDS = (FIELD_BY_NAME["customer_id"], FIELD_BY_NAME["order_customer_id"])


def erase_customers(requests: DataFrame, table_path: str) -> DataFrame:
    """Erase the requesting customers from a bronze or silver table, rewriting only the affected day partitions.

    Returns audit counts per order date: ``rows_before``, ``rows_erased``, and ``rows_after``, which is
    recounted from the table after the rewrite.
    """
    table = DayTable(requests.sparkSession, table_path)
    table.recover()
    with Scratch(table.spark, "erasure") as scratch:
        customer_ids = scratch.stage(requests.select("customer_id").dropna().distinct())
        flagged_df = _with_erasure_flag(table.read(), customer_ids)
        count_exprs = F.count("*").alias("rows_before"), F.count_if("_erased").alias(
            "rows_erased"
        )
        audit_df = stage(
            flagged_df.groupBy("order_date").agg(*count_exprs), "erasure-account"
        )
        expected_counts = {
            day: before - erased for day, before, erased in audit_df.collect() if erased
        }
        retained_df = flagged_df.where(
            table.on_days(expected_counts) & ~F.col("_erased")
        ).drop("_erased")
        table.replace_days(expected_counts, retained_df, expected_rows=expected_counts)
    log.info("erasure: %d days of %s rewritten", len(expected_counts), table_path)
    counts_after_df = (
        table.read().groupBy("order_date").agg(F.count("*").alias("rows_after"))
    )
    return null_safe_join(audit_df, counts_after_df, ["order_date"], "left").fillna(
        0, "rows_after"
    )


def _with_erasure_flag(df: DataFrame, customer_ids: DataFrame) -> DataFrame:
    aliases = {
        alias for field in CUSTOMER_FIELDS for alias in (field.header, field.name)
    }
    id_columns = [name for name in df.columns if name in aliases]
    if not id_columns:
        raise ValueError("the table has no customer column")
    match_columns = [f"_match_{index}" for index in range(len(id_columns))]
    for id_column, match_column in zip(id_columns, match_columns):
        df = df.join(
            customer_ids.toDF(match_column),
            F.col(id_column) == F.col(match_column),
            "left",
        )
    return df.withColumn("_erased", F.coalesce(*match_columns).isNotNull()).drop(
        *match_columns
    )
