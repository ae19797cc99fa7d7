"""Rules for validating change feed records and selecting the latest change for each order line."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.lines import is_complete
from waybill.operators.dedup import deduplicate_keep_first
from waybill.schema import LINE_KEY


def is_accepted() -> Column:
    """Return a predicate that accepts all deletions, and other changes only if the line is valid for silver."""
    return F.col("is_deletion") | is_complete()


def change_version() -> Column:
    """Return the sort key for a line's changes: event time, then change id. Arrival order is ignored."""
    return F.struct("changed_at", "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest accepted change for each order line."""
    return deduplicate_keep_first(
        changes.where(is_accepted()),
        LINE_KEY,
        [F.desc("changed_at"), F.desc("change_id")],
    )
