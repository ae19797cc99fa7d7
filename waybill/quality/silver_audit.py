"""Audit silver for issues that remain after cleaning, which only drops incomplete rows and duplicate keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waybill.functions.lines import all_not_null
from waybill.schema import CANCELED, EARLY, LATE, ON_TIME

_HALF_CENT = "0.005"

# Lines that match on all of these columns represent the same purchase.
PURCHASE_COLUMNS = (
    "order_id",
    "customer_id",
    "order_date_raw",
    "product_card_id",
    "order_item_cardprod_id",
    "product_name",
    "order_item_quantity",
    "sales",
    "order_item_discount",
    "order_profit_per_order",
)
# Categorical columns that the gold tables compare by exact match.
GOLD_LABELS = (
    "market",
    "order_region",
    "department_name",
    "category_name",
    "shipping_mode",
    "delivery_status",
)


@dataclass(frozen=True)
class QualityRule:
    """A SQL condition that must hold for every line in which none of ``columns`` is null."""

    name: str
    columns: tuple[str, ...]
    holds: str


def _within_half_cent(diff_template: str, *amounts: str) -> str:
    """Build a SQL predicate that checks whether an absolute difference is at most half a cent.

    ``diff_template`` has one placeholder per amount. Doubles are the fast path; results close to the
    tolerance fall back to decimals, using the highest scale the amounts' magnitude allows.
    """

    def abs_diff(data_type: str) -> str:
        return "abs({})".format(
            diff_template.format(
                *(f"try_cast({amount} AS {data_type})" for amount in amounts)
            )
        )

    error_bound = " + ".join(f"1e-14 * abs({amount})" for amount in amounts)
    approx, *exact = (
        f"{abs_diff(dtype)} <= {_HALF_CENT}"
        for dtype in ("DOUBLE", "DECIMAL(26, 18)", "DECIMAL(26, 9)")
    )
    return f"IF(abs({abs_diff('DOUBLE')} - {_HALF_CENT}) > {error_bound}, {approx}, coalesce({', '.join(exact)}, {approx}))"


LINE_RULES = (
    QualityRule(
        "gross_amount",
        ("sales", "order_item_product_price", "order_item_quantity"),
        _within_half_cent(
            "{} - {} * order_item_quantity", "sales", "order_item_product_price"
        ),
    ),
    QualityRule(
        "net_amount",
        ("order_item_total", "sales", "order_item_discount"),
        _within_half_cent(
            "{} - ({} - {})", "order_item_total", "sales", "order_item_discount"
        ),
    ),
    QualityRule(
        "known_status",
        ("delivery_status",),
        f"delivery_status IN ('{LATE}', '{ON_TIME}', '{EARLY}', '{CANCELED}')",
    ),
    QualityRule(
        "status_days",
        ("delivery_status", "days_shipping_real", "days_shipping_scheduled"),
        f"""CASE delivery_status
            WHEN '{LATE}' THEN days_shipping_real > days_shipping_scheduled
            WHEN '{ON_TIME}' THEN days_shipping_real = days_shipping_scheduled
            WHEN '{EARLY}' THEN days_shipping_real < days_shipping_scheduled
            ELSE true END""",
    ),
    QualityRule(
        "late_flag",
        ("late_delivery_risk", "delivery_status"),
        f"late_delivery_risk = IF(delivery_status = '{LATE}', 1, 0)",
    ),
    QualityRule(
        "ship_after_order",
        ("shipping_date", "order_date"),
        "shipping_date >= order_date",
    ),
    QualityRule(
        "same_customer",
        ("customer_id", "order_customer_id"),
        "customer_id = order_customer_id",
    ),
    QualityRule(
        "coordinates",
        ("latitude", "longitude"),
        "abs(latitude) <= 90 AND abs(longitude) <= 180",
    ),
)


def check_rules(
    silver: DataFrame, rules: Sequence[QualityRule] = LINE_RULES
) -> DataFrame:
    """Count the checked and failed rows for each rule in a single pass."""
    rule_counts = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.count_if(all_not_null(rule.columns)).alias("checked_rows"),
            F.count_if(all_not_null(rule.columns) & ~F.expr(rule.holds)).alias(
                "failed_rows"
            ),
        )
        for rule in rules
    ]
    return silver.agg(F.array(*rule_counts).alias("tallies")).select(
        F.inline("tallies")
    )


def double_entries(silver: DataFrame) -> DataFrame:
    """Return purchases duplicated under multiple item ids and the resulting surplus revenue.

    Deduplication by line key misses these, so they inflate the gold totals. Nulls compare as equal,
    so a purchase without a product id is matched on its other product columns.
    """
    duplicate_count = F.col("line_count") - 1
    exact_surplus = F.round(
        F.col("sales").try_cast("decimal(24, 10)")
        * duplicate_count.cast("decimal(13, 0)"),
        2,
    )
    return (
        silver.groupBy(*PURCHASE_COLUMNS)
        .agg(
            F.min("order_item_id").alias("first_item_id"),
            F.count("*").alias("line_count"),
        )
        .where(duplicate_count > 0)
        .withColumn(
            "surplus_revenue",
            F.coalesce(exact_surplus.cast("double"), F.col("sales") * duplicate_count),
        )
        .select(
            "order_id",
            "first_item_id",
            "product_card_id",
            "line_count",
            "surplus_revenue",
        )
    )


def label_variants(
    silver: DataFrame, columns: Sequence[str] = GOLD_LABELS
) -> DataFrame:
    """Find labels that differ from the canonical one only in case, surrounding spaces or Unicode normalization.

    Each variant splits a group in gold. The canonical label is the most frequent, with ties broken by code
    point order. Non-printing characters, such as a zero-width space, are also ignored when comparing.
    """
    label_counts = (
        silver.unpivot([], list(columns), "column_name", "label")
        .dropna()
        .groupBy("column_name", "label")
        .agg(F.count("*").alias("line_count"))
    )
    variant_window = Window.partitionBy(
        "column_name", F.collate(F.lower(F.trim("label")), "UNICODE")
    )
    frequency_window = variant_window.orderBy(F.desc("line_count"), "label")
    canonical_columns = {
        f"usual_{name}": F.first(name).over(frequency_window)
        for name in ("label", "line_count")
    }
    return label_counts.withColumns(canonical_columns).where(
        F.col("label") != F.col("usual_label")
    )
