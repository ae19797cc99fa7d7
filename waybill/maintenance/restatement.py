"""Preview how pending changes would restate the published delivery metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waybill.functions.exact import percent
from waybill.functions.lines import is_late
from waybill.maintenance.changes import get_latest_changes
from waybill.operators.joins import null_safe_join
from waybill.operators.order_counts import count_orders
from waybill.plans.gold import REGION_KEY
from waybill.schema import LINE_KEY
from waybill.sources.scratch import stage


def restatement_diff(silver: DataFrame, changes: DataFrame) -> DataFrame:
    """Count orders and late orders per region before and after the changes, without modifying any table.

    Each line is tagged with ``before`` and ``after`` flags so that silver is read and aggregated only once.
    """
    fact_columns = (*REGION_KEY, "order_id", "delivery_status")
    latest_changes = stage(
        get_latest_changes(changes).select(
            *fact_columns, "order_item_id", "is_deletion"
        ),
        "restatement",
    )
    existing = null_safe_join(
        silver, latest_changes.select(*LINE_KEY, "is_deletion"), LINE_KEY, "left"
    ).select(
        *fact_columns,
        F.lit(True).alias("before"),
        F.isnull("is_deletion").alias("after"),
    )
    incoming = latest_changes.where(~F.col("is_deletion")).select(
        *fact_columns, F.lit(False), F.lit(True)
    )
    count_conditions = {
        "orders_before": F.col("before"),
        "orders_after": F.col("after"),
        "late_before": F.col("before") & is_late(),
        "late_after": F.col("after") & is_late(),
    }
    orders_before, orders_after, late_before, late_after = map(F.col, count_conditions)
    change_kind = (
        F.when(orders_before == 0, "added")
        .when(orders_after == 0, "removed")
        .when((orders_before != orders_after) | (late_before != late_after), "changed")
        .otherwise("same")
    )
    return count_orders(existing.union(incoming), REGION_KEY, count_conditions).select(
        *REGION_KEY,
        *count_conditions,
        percent(late_before, orders_before).alias("rate_before_pct"),
        percent(late_after, orders_after).alias("rate_after_pct"),
        change_kind.alias("change_kind"),
    )
