"""Backfill a range of order dates in silver from bronze."""

import logging
from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.plans.silver import clean_bronze
from waybill.sources.day_table import DayTable

log = logging.getLogger(__name__)


def reload_days(
    bronze: DataFrame,
    silver_path: str,
    first_day: date,
    last_day: date,
    also_private: Collection[str] = (),
) -> int:
    """Overwrite the silver partitions in an inclusive date range with freshly cleaned bronze rows.

    A partition with no bronze rows becomes empty. Other partitions are neither read nor written, so a
    line with duplicates dated inside and outside the range can end up in both places.
    Returns the number of rows written.
    """
    if first_day > last_day:
        raise ValueError(f"the period ends before it starts: {first_day} to {last_day}")
    days = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    lines = clean_bronze(
        bronze.where(F.col("order_date").between(first_day, last_day)),
        also_private=also_private,
    )
    rows_written = DayTable(bronze.sparkSession, silver_path).replace_days(days, lines)
    log.info("reload: %d rows written for %s to %s", rows_written, first_day, last_day)
    return rows_written
