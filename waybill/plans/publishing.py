"""Summary report, dashboard data and ad hoc SQL, served entirely from the stored gold tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from waybill.operators.ranking import POSITION_COLUMN
from waybill.plans import serving
from waybill.plans.gold import GOLD_TABLES
from waybill.session import run_concurrently
from waybill.sources import files
from waybill.sources.tables import write_table

# Legend labels for the two shipping-mode charts.
RATE_LEGEND = {"late_rate_pct": "Late Rate %", "on_time_rate_pct": "On Time Rate %"}
DAYS_LEGEND = {"avg_days_real": "Actual Days", "avg_days_scheduled": "Scheduled Days"}


def build_report_sections(
    spark: SparkSession, gold_path: str, top: int = 10
) -> dict[str, DataFrame]:
    """Build the sorted sections: late rates by market, the ``top`` categories and late rates by shipping mode."""
    delivery, supplier, shipping = _read_gold(spark, gold_path)
    return {
        "markets": serving.delivery_summary(delivery),
        "categories": serving.top_categories(supplier, top),
        "modes": serving.shipping_mode_summary(shipping),
    }


def combine_report_sections(sections: Mapping[str, DataFrame]) -> DataFrame:
    """Union the report sections into one DataFrame with each row's labels and primary metric."""

    def select_section(
        section: str, parent_col: str | None, label_col: str, metric_col: str
    ) -> DataFrame:
        return sections[section].select(
            F.lit(section).alias("report_section"),
            POSITION_COLUMN,
            _parent_label(parent_col),
            F.col(label_col).alias("line_label"),
            F.col(metric_col).alias("metric_value"),
        )

    return (
        select_section("markets", None, "market", "late_rate_pct")
        .union(
            select_section(
                "categories", "department_name", "category_name", "total_revenue"
            )
        )
        .union(select_section("modes", None, "shipping_mode", "late_rate_pct"))
    )


def build_dashboard_data(spark: SparkSession, gold_path: str) -> dict[str, DataFrame]:
    """Build the KPI overview, the data points for the six charts and the three sorted gold tables."""
    delivery, supplier, shipping = _read_gold(spark, gold_path)
    return {
        "overview": serving.kpi_overview(delivery, shipping),
        "charts": build_chart_points(delivery, supplier, shipping),
        "regions": serving.deliveries_by_region(delivery),
        "categories": serving.categories_by_revenue(supplier),
        "shipping": serving.shipping_by_mode(shipping),
    }


def build_chart_points(
    delivery: DataFrame, supplier: DataFrame, shipping: DataFrame
) -> DataFrame:
    """Build the dashboard chart data in long format: one row per chart, point and series."""
    markets_df = serving.delivery_summary(delivery)
    top_categories_df = serving.top_categories(supplier)
    modes_df = serving.shipping_mode_summary(shipping).withColumnsRenamed(
        RATE_LEGEND | DAYS_LEGEND
    )
    category_cols = ("department_name", "category_name")
    sales_metrics = ["total_revenue", "profit_margin_pct"]
    delivery_metrics = ["total_orders", "late_delivery_rate_pct"]
    chart_dfs = [
        _unpivot_chart_series(
            "late_rate_by_market", markets_df, None, "market", ["late_rate_pct"]
        ),
        _unpivot_chart_series(
            "orders_by_region", delivery, "market", "order_region", delivery_metrics
        ),
        _unpivot_chart_series(
            "top_categories", top_categories_df, *category_cols, sales_metrics
        ),
        _unpivot_chart_series(
            "revenue_vs_margin",
            supplier,
            *category_cols,
            [*sales_metrics, "total_orders"],
        ),
        _unpivot_chart_series(
            "mode_rates", modes_df, None, "shipping_mode", list(RATE_LEGEND.values())
        ),
        _unpivot_chart_series(
            "mode_days", modes_df, None, "shipping_mode", list(DAYS_LEGEND.values())
        ),
    ]
    return reduce(DataFrame.union, chart_dfs)


def _unpivot_chart_series(
    name: str, df: DataFrame, parent_col: str | None, label_col: str, series: list[str]
) -> DataFrame:
    wide_df = df.select(
        F.lit(name).alias("chart_name"),
        _parent_label(parent_col),
        F.col(label_col).alias("point_label"),
        *(F.col(column).cast("double") for column in series),
    )
    return wide_df.unpivot(wide_df.columns[:3], series, "series_name", "metric_value")


def _parent_label(parent_col: str | None) -> Column:
    return (F.col(parent_col) if parent_col else F.lit(None).cast("string")).alias(
        "parent_label"
    )


def _read_gold(spark: SparkSession, gold_path: str) -> list[DataFrame]:
    return run_concurrently(
        spark, lambda table: table.read(spark, gold_path), GOLD_TABLES
    )


def run_report(
    spark: SparkSession, gold_path: str, output_path: str, top: int = 10
) -> dict[str, DataFrame]:
    """Write the report: late rates by market, the top categories and late rates by shipping mode."""
    return _publish(
        spark, build_report_sections(spark, gold_path, top), gold_path, output_path
    )


def run_dashboard(
    spark: SparkSession, gold_path: str, output_path: str
) -> dict[str, DataFrame]:
    """Write the dashboard data: KPI overview, chart points and the sorted gold tables."""
    return _publish(
        spark, build_dashboard_data(spark, gold_path), gold_path, output_path
    )


def query_gold(spark: SparkSession, gold_path: str, statement: str) -> DataFrame:
    """Register each gold table as a temp view of the same name and run a Spark SQL statement."""
    for table, df in zip(GOLD_TABLES, _read_gold(spark, gold_path)):
        df.createOrReplaceTempView(table.name)
    return spark.sql(statement)


def _publish(
    spark: SparkSession,
    outputs: Mapping[str, DataFrame],
    gold_path: str,
    output_path: str,
) -> dict[str, DataFrame]:
    files.require_disjoint_paths(spark, gold_path, output_path)
    written_dfs = run_concurrently(
        spark, lambda name: write_table(outputs[name], f"{output_path}/{name}"), outputs
    )
    return dict(zip(outputs, written_dfs))
