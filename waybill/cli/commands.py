"""CLI command registry: maps commands to functions and DataFrame parameters to their readers."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from waybill.customers import identity, profiles
from waybill.delivery import breakdowns, causes, orders, trends
from waybill.estimates import sketches
from waybill.maintenance import (
    compaction,
    erasure,
    incremental_gold,
    merge,
    reload,
    restatement,
    sharing,
)
from waybill.maintenance.status_history import status_history
from waybill.models import demand, outcomes, recommendations, segments
from waybill.plans import bronze, daily_run, gold, publishing, serving, silver
from waybill.products import baskets, sales
from waybill.quality import branches, bronze_audit, exports, silver_audit
from waybill.schema import ERASURE_REQUESTS_SCHEMA, LINE_CHANGES_SCHEMA
from waybill.sources.day_table import DayTable
from waybill.sources.exports import (
    read_numbered_lines,
    read_whole_files,
    stream_exports,
)
from waybill.sources.tables import read_table
from waybill.streaming import layers, overdue, totals
from waybill.streaming.runner import stream_day_table, stream_table


@dataclass(frozen=True)
class Source:
    """Input source for a DataFrame parameter. ``read`` loads the path from the CLI option named ``option``."""

    option: str
    read: Callable[[SparkSession, str], DataFrame]


@dataclass(frozen=True)
class CommandGroup:
    """Related commands keyed by name, with their input sources keyed by DataFrame parameter name."""

    summary: str
    sources: Mapping[str, Source]
    commands: Mapping[str, Callable]


def _read_layer(spark: SparkSession, path: str) -> DataFrame:
    return DayTable(spark, path).read()


def _read_feed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


BATCH_SOURCES = {
    "export_lines": Source("exports", read_numbered_lines),
    "branch_exports": Source("exports", read_whole_files),
    "bronze": Source("bronze", _read_layer),
    "silver": Source("silver", _read_layer),
    "changes": Source("changes", partial(_read_feed, schema=LINE_CHANGES_SCHEMA)),
    "requests": Source("requests", partial(_read_feed, schema=ERASURE_REQUESTS_SCHEMA)),
    "summaries": Source("summaries", read_table),
    "delivery": Source("gold", gold.DELIVERY.read),
    "supplier": Source("gold", gold.SUPPLIER.read),
    "shipping": Source("gold", gold.SHIPPING.read),
}

STREAM_SOURCES = {
    "records": Source("exports", stream_exports),
    "bronze": Source("bronze", stream_day_table),
    "silver": Source("silver", stream_day_table),
    "changes": Source("changes", partial(stream_table, schema=LINE_CHANGES_SCHEMA)),
}

COMMAND_GROUPS = {
    "run": CommandGroup(
        "Build the bronze, silver and gold tables.",
        BATCH_SOURCES,
        {
            "bronze": bronze.run_bronze,
            "silver": silver.run_silver,
            "gold": gold.run_gold,
            "daily": daily_run.run_daily,
        },
    ),
    "serve": CommandGroup(
        "Answer from the stored gold tables.",
        BATCH_SOURCES,
        {
            "regions": serving.deliveries_by_region,
            "categories": serving.categories_by_revenue,
            "shipping": serving.shipping_by_mode,
            "markets": serving.delivery_summary,
            "top-categories": serving.top_categories,
            "modes": serving.shipping_mode_summary,
            "overview": serving.kpi_overview,
            "report": publishing.run_report,
            "dashboard": publishing.run_dashboard,
            "sql": publishing.query_gold,
        },
    ),
    "check": CommandGroup(
        "Check the CSV files, bronze and silver.",
        BATCH_SOURCES,
        {
            "field-types": exports.infer_field_types,
            "quarantine": exports.run_quarantine,
            "branch-headers": branches.header_drift,
            "branch-lines": branches.standardize,
            "quality-gate": bronze_audit.quality_report,
            "key-conflicts": bronze_audit.key_conflicts,
            "profile": bronze_audit.column_profile,
            "reconciliation": bronze_audit.reconcile_layers,
            "late-arrivals": bronze_audit.late_arrivals,
            "rules": silver_audit.check_rules,
            "double-entries": silver_audit.double_entries,
            "label-variants": silver_audit.label_variants,
        },
    ),
    "maintain": CommandGroup(
        "Keep stored tables current and tidy.",
        BATCH_SOURCES,
        {
            "merge": merge.merge_changes,
            "reload": reload.reload_days,
            "start-categories": incremental_gold.start_categories,
            "refresh-categories": incremental_gold.refresh_categories,
            "restatement": restatement.restatement_diff,
            "status-history": status_history,
            "compact": compaction.compact,
            "erase": erasure.erase_customers,
            "share": sharing.run_share_export,
        },
    ),
    "stream": CommandGroup(
        "Process what has arrived since the last checkpoint.",
        STREAM_SOURCES,
        {
            "bronze": layers.start_bronze_ingest,
            "silver": layers.start_silver_transform,
            "merge": layers.start_silver_merge,
            "shipping": totals.start_shipping_analysis,
            "daily-sales": totals.start_daily_sales,
            "overdue": overdue.start_overdue_alerts,
        },
    ),
    "delivery": CommandGroup(
        "Analyse where, when and why orders are late.",
        BATCH_SOURCES,
        {
            "period": breakdowns.performance_in_period,
            "modes": breakdowns.exact_mode_summary,
            "cube": breakdowns.delivery_cube,
            "percentiles": breakdowns.shipping_day_percentiles,
            "worst-destinations": breakdowns.worst_destinations,
            "monthly": trends.monthly_trend,
            "anomalies": trends.late_rate_anomalies,
            "rolling": trends.rolling_late_rate,
            "backlog": trends.open_backlog,
            "associations": causes.lateness_associations,
            "mode-mix": causes.mode_mix_effects,
            "reorders": causes.reorders_after_delivery,
            "orders": orders.order_facts,
        },
    ),
    "products": CommandGroup(
        "Analyse what sells, at which margin and together with what.",
        BATCH_SOURCES,
        {
            "top": sales.top_products,
            "growth": sales.category_growth,
            "abc": sales.abc_classes,
            "discounts": sales.discount_bands,
            "returns": sales.category_returns,
            "prices": sales.price_history,
            "pairs": baskets.pair_affinity,
            "sets": baskets.frequent_sets,
        },
    ),
    "customers": CommandGroup(
        "Describe, score and link customers.",
        BATCH_SOURCES,
        {
            "records": profiles.current_records,
            "scores": profiles.value_scores,
            "cohorts": profiles.cohort_retention,
            "clusters": identity.identity_clusters,
        },
    ),
    "estimate": CommandGroup(
        "Answer quickly from sketches.",
        BATCH_SOURCES,
        {
            "deliveries": sketches.estimate_deliveries,
            "reach-summaries": sketches.daily_reach_summaries,
            "reach": sketches.reach_by_period,
            "order-values": sketches.order_value_quantiles,
            "heavy-keys": sketches.heavy_keys,
        },
    ),
    "model": CommandGroup(
        "Train a model, apply it and report its quality.",
        BATCH_SOURCES,
        {
            "late-delivery": outcomes.run_late_delivery_model,
            "shipping-days": outcomes.run_shipping_days_model,
            "fraud": outcomes.run_fraud_model,
            "demand": demand.run_demand_forecast,
            "segments": segments.run_segmentation,
            "recommendations": recommendations.run_recommendations,
        },
    ),
}
