"""Merge inserts, updates and deletes into the stored silver table.

A hidden change ledger in the table's directory tracks the version of the latest change applied to each line.
It prevents an older, late-arriving change from overwriting a line or restoring a deleted one. A full
rebuild of silver overwrites the ledger along with the lines.

A merge reads only the date partitions and ledger ranges that cover its orders. The first merge into a
table scans all its order ids once to build the order-to-partition index.
"""

import logging
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.maintenance.changes import is_accepted, get_latest_changes, change_version
from waybill.operators.joins import null_safe_join
from waybill.schema import LINE_COLUMNS, LINE_KEY
from waybill.sources.day_table import Day, DayTable
from waybill.sources.order_days import OrderDays
from waybill.sources.scratch import Scratch
from waybill.sources.state import OrderState, get_order_ranges

log = logging.getLogger(__name__)

CHANGE_FEED_SOURCE = "change feed"


@dataclass(frozen=True)
class MergeReport:
    """Counts of lines inserted, replaced and deleted by a merge, and of distinct changes rejected."""

    inserted: int
    replaced: int
    deleted: int
    rejected: int


def merge_changes(changes: DataFrame, silver_path: str) -> MergeReport:
    """Apply each line's latest change to silver, rewriting only the affected date partitions.

    The id of the applied change is stored in ``last_change_id``. The merge is idempotent: rerunning it
    with the same changes produces the same table, even if the first run was interrupted.
    """
    spark = changes.sparkSession
    silver = DayTable(spark, silver_path)
    silver.recover()
    target = read_silver_with_change_id(silver)
    order_days = OrderDays(silver)
    rejected_count = (
        changes.where(~is_accepted()).select("change_id").distinct().count()
    )

    with Scratch(spark, "merge") as scratch:
        latest_changes = _upsert_change_ledger(
            changes, OrderState(spark, f"{silver_path}/_changes/applied"), scratch
        )
        action_counts = _count_merge_actions(
            target.where(silver.on_days(order_days.days_of(target, latest_changes))),
            latest_changes,
        )
        upsert_counts = action_counts["incoming"] - action_counts["in_place"]
        affected_days = set(
            upsert_counts + action_counts["replaced"] + action_counts["deleted"]
        )

        unchanged = null_safe_join(
            target, latest_changes.select(*LINE_KEY), LINE_KEY, "left_anti"
        )
        merged = unchanged.unionByName(
            _build_upsert_rows(latest_changes, target.columns), allowMissingColumns=True
        )
        silver.replace_days(affected_days, merged.where(silver.on_days(affected_days)))
    order_days.mark_current()

    replaced_count = action_counts["replaced"].total()
    report = MergeReport(
        upsert_counts.total() - replaced_count,
        replaced_count,
        action_counts["deleted"].total(),
        rejected_count,
    )
    log.info("merge: %s, %d days rewritten", report, len(affected_days))
    return report


def read_silver_with_change_id(silver: DayTable) -> DataFrame:
    """Read silver with ``last_change_id``, which is null for lines that have never been changed."""
    df = silver.read()
    if "last_change_id" in df.columns:
        return df
    return df.withColumn("last_change_id", F.lit(None).cast("long"))


def _upsert_change_ledger(
    changes: DataFrame, ledger: OrderState, scratch: Scratch
) -> DataFrame:
    """Record and return each line's latest change, unless the ledger already has a newer version.

    A change with the same version as its ledger entry is kept: the ledger is written first, so silver may lag it.
    """
    ledger_columns = [*LINE_KEY, change_version().alias("applied")]
    ledger_version = ledger.next_version()
    ranges = get_order_ranges(changes)
    previous_entries = ledger.before(
        ledger_version, ranges, changes.select(ledger_columns).schema
    )
    latest_changes = scratch.stage(
        null_safe_join(
            get_latest_changes(changes),
            previous_entries,
            LINE_KEY,
            "left_anti",
            where=F.col("applied") > change_version(),
        )
    )
    ledger.write(
        ledger_version,
        ranges,
        null_safe_join(previous_entries, latest_changes, LINE_KEY, "left_anti").union(
            latest_changes.select(ledger_columns)
        ),
    )
    return latest_changes


def _count_merge_actions(
    target: DataFrame, latest_changes: DataFrame
) -> defaultdict[str, Counter[Day]]:
    """Count, per day, the ``incoming`` lines and the target lines that are ``deleted``, ``replaced`` or ``in_place``.

    A line is ``in_place`` if an earlier merge already applied its incoming change.
    """
    merge_action = (
        F.when(F.col("is_deletion"), "deleted")
        .when(F.col("last_change_id") == F.col("change_id"), "in_place")
        .otherwise("replaced")
    )
    matched = null_safe_join(
        target, latest_changes.select(*LINE_KEY, "change_id", "is_deletion"), LINE_KEY
    )
    incoming = latest_changes.where(~F.col("is_deletion")).select(
        "order_date", F.lit("incoming")
    )
    grouped = (
        matched.select("order_date", merge_action.alias("fate"))
        .union(incoming)
        .groupBy("order_date", "fate")
    )
    action_counts = defaultdict(Counter)
    for day, action, line_count in grouped.count().collect():
        action_counts[action][day] = line_count
    return action_counts


def _build_upsert_rows(
    latest_changes: DataFrame, target_columns: list[str]
) -> DataFrame:
    """Build the rows to upsert, omitting line columns that are not in the target schema."""
    return latest_changes.where(~F.col("is_deletion")).select(
        *(name for name in LINE_COLUMNS if name in target_columns),
        F.col("received_at").alias("ingestion_timestamp"),
        F.lit(CHANGE_FEED_SOURCE).alias("source_file_name"),
        F.current_timestamp().alias("silver_timestamp"),
        F.col("change_id").alias("last_change_id"),
    )
