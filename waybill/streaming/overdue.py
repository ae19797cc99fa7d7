"""Alerts for newly placed order lines that are not shipped, canceled or deleted by their deadline.

Placement and closing events are stored as rows in the checkpoint directory, because changes may arrive
arbitrarily late and a line may have any number of them. Pending deadlines are stored there too.
Event time is the maximum ``changed_at`` seen so far, in microseconds. Each batch re-evaluates the lines
it contains and those whose deadline expired as event time advanced.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from waybill.functions.dates import SECONDS_PER_DAY, month_start, utc_day
from waybill.operators.joins import null_safe_join, filter_to_batch_orders
from waybill.schema import LINE_KEY
from waybill.sources import files
from waybill.sources.day_table import DayTable
from waybill.sources.scratch import Scratch
from waybill.sources.state import OrderState, SnapshotState, get_order_ranges
from waybill.streaming.runner import start_foreach_batch

ALERT_TIMES = ("placed_at", "due_at", "closed_at")
ALERT_COLUMNS = (*LINE_KEY, "shipping_mode", *ALERT_TIMES)
MAX_SCHEDULED_DAYS = 365

_MICROS_PER_DAY = SECONDS_PER_DAY * 10**6


def get_alert_table(spark: SparkSession, alerts_path: str) -> DayTable:
    """Return the alert table, partitioned by due month so that a batch rewrites only the months it changes."""
    return DayTable(spark, alerts_path, day_column="due_month")


def start_overdue_alerts(
    changes: DataFrame, alerts_path: str, checkpoint_path: str, every: str | None = None
) -> StreamingQuery:
    """Update the alert table from a stream of changes. A late-arriving change may retract an alert."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        event_state = OrderState(spark, f"{checkpoint_path}/events")
        deadline_state = SnapshotState(spark, f"{checkpoint_path}/pending")
        observation = Observation()
        due_at = F.col("due_at")
        batch_df = batch_df.observe(observation, F.max("changed_at").alias("latest"))
        with Scratch(spark, "overdue") as scratch:
            new_events = scratch.stage(
                batch_df.where(F.col("closes") | due_at.isNotNull())
            )
            event_time = _advance_event_time(
                spark, f"{checkpoint_path}/clock", batch_id, observation.get["latest"]
            )
            deadlines = deadline_state.with_previous(
                batch_id, new_events.select("order_id", due_at)
            )
            deadline_state.write(
                batch_id, deadlines.where(due_at >= event_time).distinct()
            )

            affected_ids = (
                deadlines.where(due_at < event_time)
                .select("order_id")
                .union(new_events.select("order_id"))
            )
            ranges = get_order_ranges(affected_ids)
            range_events = event_state.before(
                batch_id, ranges, new_events.schema
            ).union(new_events)
            history = scratch.stage(filter_to_batch_orders(range_events, affected_ids))
            _update_alerts(
                get_alert_table(spark, alerts_path),
                history,
                scratch.stage(_match_placements_to_closings(history)),
                event_time,
            )
            event_state.write(batch_id, ranges, range_events)

    return start_foreach_batch(
        _to_line_events(changes), process_batch, checkpoint_path, every
    )


def _to_line_events(changes: DataFrame) -> DataFrame:
    """Convert changes to line events with a ``closes`` flag and, for placements, a ``due_at`` deadline."""
    is_closing = (
        F.col("is_deletion")
        | F.isnotnull("shipping_date")
        | F.isnotnull("delivery_status")
    )
    scheduled_days = F.col("days_shipping_scheduled")
    is_placement = (
        ~is_closing
        & (F.col("order_status") == "OPEN")
        & scheduled_days.between(0, MAX_SCHEDULED_DAYS)
    )
    changed_at = F.unix_micros("changed_at")
    return changes.select(
        *LINE_KEY,
        changed_at.alias("changed_at"),
        "change_id",
        "shipping_mode",
        is_closing.alias("closes"),
        F.when(is_placement, changed_at + (scheduled_days + 1) * _MICROS_PER_DAY).alias(
            "due_at"
        ),
    )


def _advance_event_time(
    spark: SparkSession, clock_dir: str, batch_id: int, batch_max_time: int | None
) -> Column:
    """Save and return the event time after this batch. The previous batch's value is retained for retries."""
    previous_time = files.read_json(spark, f"{clock_dir}/{(batch_id - 1) % 2}.json")
    event_time = max(
        (micros for micros in (previous_time, batch_max_time) if micros is not None),
        default=None,
    )
    files.write_json(spark, f"{clock_dir}/{batch_id % 2}.json", event_time)
    return F.lit(event_time).cast("long")


def _match_placements_to_closings(history: DataFrame) -> DataFrame:
    """Return each line's earliest placement with the first closing event at or after it, if any."""
    placements = (
        history.where(F.isnotnull("due_at"))
        .groupBy(*LINE_KEY)
        .agg(
            F.min(F.struct("changed_at", "change_id", "shipping_mode", "due_at")).alias(
                "first"
            )
        )
        .select(
            *LINE_KEY,
            "first.shipping_mode",
            F.col("first.changed_at").alias("placed_at"),
            "first.due_at",
        )
    )
    closings = history.where("closes").select(*LINE_KEY, "changed_at")
    first_closings = (
        null_safe_join(
            closings,
            placements,
            LINE_KEY,
            where=F.col("changed_at") >= F.col("placed_at"),
        )
        .groupBy(*LINE_KEY)
        .agg(F.min("changed_at").alias("closed_at"))
    )
    return null_safe_join(placements, first_closings, LINE_KEY, "left")


def _update_alerts(
    table: DayTable, history: DataFrame, affected_lines: DataFrame, event_time: Column
) -> None:
    """Upsert or delete the alerts for ``affected_lines`` as of ``event_time``.

    Their existing alerts can only be in the due months of the placements in ``history``.
    """
    due_month = month_start(utc_day(F.timestamp_micros("due_at")))
    alerts = (
        affected_lines.where(F.coalesce("closed_at", event_time) > F.col("due_at"))
        .withColumn(table.day_column, due_month)
        .withColumns({name: F.timestamp_micros(name) for name in ALERT_TIMES})
    )
    table.create_if_missing(alerts.schema)
    table.recover()
    candidate_months = table.count_by_day(
        history.withColumn(table.day_column, due_month)
    )
    existing_df = table.read().where(table.on_days(candidate_months))
    affected_keys = affected_lines.select(*LINE_KEY)
    combined_df = null_safe_join(
        existing_df, affected_keys, LINE_KEY, "left_semi"
    ).unionByName(alerts)
    changed_months = table.count_by_day(
        combined_df.groupBy(alerts.columns).count().where("count = 1")
    )
    updated_df = null_safe_join(
        existing_df, affected_keys, LINE_KEY, "left_anti"
    ).unionByName(alerts)
    table.replace_days(changed_months, updated_df.where(table.on_days(changed_months)))
