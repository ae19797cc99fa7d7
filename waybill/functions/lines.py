"""Column helpers and order line business rules shared across jobs."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.schema import LATE, REQUIRED_COLUMNS


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unused_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it matches no column of ``df``. ``name`` must be lowercase."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return whether all of the given columns are non-null."""
    return reduce(operator.and_, (F.isnotnull(name) for name in column_names))


def is_complete() -> Column:
    """Return whether a line has the order ID, customer ID and order date required by the silver layer."""
    return all_not_null(REQUIRED_COLUMNS)


def has_status(status: str) -> Column:
    """Return whether ``delivery_status`` equals ``status``; never null."""
    return F.col("delivery_status").eqNullSafe(status)


def is_late() -> Column:
    return has_status(LATE)


def delay_days() -> Column:
    """Return actual minus scheduled shipping days; null if either is null."""
    return F.col("days_shipping_real").cast("long") - F.col("days_shipping_scheduled")


def units_sum() -> Column:
    """Sum the units ordered, net of returns; 0 if no line has a quantity."""
    return F.coalesce(F.sum("order_item_quantity"), F.lit(0))
