"""Build an SCD Type 2 history of each line's order and delivery status from the change feed.

The feed may be heavily skewed towards one line, so no window spans all of a line's changes. They are split
into ranges of roughly equal size. Each range is processed independently, and a per-line window over
one summary row per range then resolves the range boundaries.

A transition (``turn`` in column names) is a change whose state differs from the line's previous state.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from waybill.operators.ranking import RANGE_ID_COLUMN, partition_by_range

# Non-null encoding of the line key, so that the final join can reuse the windows' partitioning.
_LINE_KEY = ("order_id", "item", "has_item")
_LINE_RANGE_KEY = (*_LINE_KEY, RANGE_ID_COLUMN)


def status_history(changes: DataFrame) -> DataFrame:
    """Return one row per period in which a line existed with unchanged statuses, versioned from 1.

    Changes to a line with the same timestamp are deduplicated by keeping the highest change id.
    """
    transitions = _find_transitions_within_ranges(
        partition_by_range(_get_line_states(changes), [*_LINE_KEY, "changed_at"])
    )
    transitions = transitions.join(
        _resolve_range_boundaries(transitions), list(_LINE_RANGE_KEY)
    )
    starts_period = F.when(F.col("is_first"), F.col("first_turns")).otherwise(
        F.col("turns")
    )
    valid_to = F.coalesce("next_turn", "next_turn_after_range")
    return transitions.where(starts_period & F.isnotnull("state")).select(
        "order_id",
        F.when(F.col("has_item"), F.col("item")).alias("order_item_id"),
        (F.col("versions_at_first") + F.col("versions_since_first"))
        .cast("int")
        .alias("version_no"),
        "state.order_status",
        "state.delivery_status",
        F.col("changed_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
    )


def _get_line_states(changes: DataFrame) -> DataFrame:
    """Return each line's ``state`` per change timestamp: a struct of its two statuses, or null if deleted."""
    state = F.when(~F.col("is_deletion"), F.struct("order_status", "delivery_status"))
    return changes.groupBy(
        "order_id",
        F.coalesce("order_item_id", F.lit(0)).alias("item"),
        F.isnotnull("order_item_id").alias("has_item"),
        "changed_at",
    ).agg(F.max_by(state, "change_id").alias("state"))


def _find_transitions_within_ranges(states: DataFrame) -> DataFrame:
    """Keep state transitions, plus each line's first change per range, which cannot be classified yet."""
    range_window = Window.partitionBy(*_LINE_RANGE_KEY).orderBy("changed_at")
    is_first = F.row_number().over(range_window) == 1
    is_transition = ~is_first & ~F.col("state").eqNullSafe(
        F.lag("state").over(range_window)
    )
    transitions = states.withColumns(
        {"is_first": is_first, "turns": is_transition}
    ).where("is_first OR turns")
    return transitions.withColumns(
        {
            "versions_since_first": F.count_if(
                F.col("turns") & F.isnotnull("state")
            ).over(range_window),
            "next_turn": _min_over_following_rows(
                F.when(F.col("turns"), F.col("changed_at")),
                _LINE_RANGE_KEY,
                "changed_at",
            ),
        }
    )


def _resolve_range_boundaries(transitions: DataFrame) -> DataFrame:
    """Per line and range, classify and version the first change, and find the next transition after the range."""
    range_summaries = transitions.groupBy(*_LINE_RANGE_KEY).agg(
        F.min("changed_at").alias("first_at"),
        F.min_by("state", "changed_at").alias("first_state"),
        F.max_by("state", "changed_at").alias("last_state"),
        F.min("next_turn").alias("turn_after_first"),
        F.max("versions_since_first").alias("later_versions"),
    )
    line_window = Window.partitionBy(*_LINE_KEY).orderBy(RANGE_ID_COLUMN)
    first_is_transition = ~F.col("first_state").eqNullSafe(
        F.lag("last_state").over(line_window)
    )
    version_count = (F.col("first_turns") & F.isnotnull("first_state")).cast(
        "long"
    ) + F.col("later_versions")
    first_transition_at = F.when(F.col("first_turns"), F.col("first_at")).otherwise(
        F.col("turn_after_first")
    )
    return range_summaries.withColumn("first_turns", first_is_transition).select(
        *_LINE_RANGE_KEY,
        "first_turns",
        (F.sum(version_count).over(line_window) - F.col("later_versions")).alias(
            "versions_at_first"
        ),
        _min_over_following_rows(first_transition_at, _LINE_KEY, RANGE_ID_COLUMN).alias(
            "next_turn_after_range"
        ),
    )


def _min_over_following_rows(
    value: Column, partition_by: tuple[str, ...], order_by: str
) -> Column:
    """Return the minimum over the partition's following rows, using a reversed window to run in linear time."""
    following_rows = (
        Window.partitionBy(*partition_by)
        .orderBy(F.desc(order_by))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.min(value).over(following_rows)
