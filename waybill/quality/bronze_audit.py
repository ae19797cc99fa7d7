"""Data quality audits of the bronze layer and the effect of cleaning. Columns may be CSV headers or slugs."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from waybill.functions.dates import utc_day
from waybill.functions.exact import money_sum
from waybill.functions.lines import is_complete
from waybill.operators.joins import null_safe_join
from waybill.plans.silver import clean_bronze
from waybill.quality.fields import build_field_metadata
from waybill.schema import BIGINT, DOUBLE, FIELDS, INT, LINE_KEY, REQUIRED_COLUMNS, TEXT

_SLUG_BY_HEADER = {field.header: field.slug for field in FIELDS}


def normalize_column_names(bronze: DataFrame) -> DataFrame:
    """Rename CSV header columns to lower snake case."""
    return bronze.toDF(*(_SLUG_BY_HEADER.get(name, name) for name in bronze.columns))


def quality_report(bronze: DataFrame) -> DataFrame:
    """Return a single-row summary of the bronze rows dropped by the quality gate, by reason."""
    counts = normalize_column_names(bronze).agg(
        F.count("*").alias("rows_before"),
        *(
            F.count_if(F.isnull(name)).alias(f"null_{name}")
            for name in REQUIRED_COLUMNS
        ),
        F.count_if(~is_complete()).alias("dropped_incomplete"),
        F.count_distinct(F.when(is_complete(), F.struct(*LINE_KEY))).alias(
            "rows_after"
        ),
    )
    dropped_count = F.col("rows_before") - F.col("rows_after")
    return counts.select(
        *counts.columns[:-1],
        (dropped_count - F.col("dropped_incomplete")).alias("dropped_duplicate"),
        "rows_after",
        (dropped_count == 0).alias("all_passed"),
    )


def key_conflicts(bronze: DataFrame) -> DataFrame:
    """Return duplicate line keys and the columns whose values differ between the duplicates.

    Duplicates are detected from the key columns alone, so only their rows are compared in full.
    """
    lines = normalize_column_names(bronze).where(F.isnotnull("order_id"))
    duplicate_keys = (
        lines.groupBy(*LINE_KEY).count().where(F.col("count") > 1).select(*LINE_KEY)
    )
    non_key_columns = sorted(
        field.slug for field in FIELDS if field.slug not in LINE_KEY
    )
    versions = (
        null_safe_join(lines, duplicate_keys, LINE_KEY, "left_semi")
        .groupBy(*LINE_KEY, *non_key_columns)
        .agg(
            F.count("*").alias("copies"),
            F.min("ingestion_timestamp").alias("first_loaded"),
            F.max("ingestion_timestamp").alias("last_loaded"),
        )
    )
    conflict_exprs = (
        F.expr(
            f"IF(min({name}) != max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        )
        for name in non_key_columns
    )
    return versions.groupBy(*LINE_KEY).agg(
        F.sum("copies").alias("row_count"),
        F.count("*").alias("version_count"),
        F.concat_ws(",", *conflict_exprs).alias("differing_columns"),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"),
    )


def column_profile(bronze: DataFrame) -> DataFrame:
    """Profile each field: null count, exact distinct count, top value frequency, range and max length.

    Fields of the same type are aggregated together, so every column is read once and counted without
    casting: ids would lose precision as doubles, and casting numbers to strings is slow.
    """
    lines = normalize_column_names(bronze)
    profile = reduce(
        DataFrame.union,
        (
            _profile_columns(lines, data_type)
            for data_type in (INT, BIGINT, DOUBLE, TEXT)
        ),
    )
    return (
        build_field_metadata(bronze.sparkSession)
        .join(profile, "field_index", "left")
        .fillna(0, ["null_count", "distinct_count", "top_count"])
        .select("column_name", *profile.columns[1:])
    )


def _profile_columns(lines: DataFrame, data_type: DataType) -> DataFrame:
    stack_args = [
        f"{index}, {field.slug}"
        for index, field in enumerate(FIELDS)
        if field.type == data_type
    ]
    value, null_literal = F.col("value"), F.lit(None)
    numeric_value, length = (
        (null_literal, F.length(value)) if data_type == TEXT else (value, null_literal)
    )
    return (
        lines.selectExpr(
            f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (field_index, value)"
        )
        .groupBy("field_index", "value")
        .count()
        .groupBy("field_index")
        .agg(
            F.sum(F.when(value.isNull(), F.col("count"))).alias("null_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.when(value.isNotNull(), F.col("count"))).alias("top_count"),
            F.min(numeric_value.cast("double")).alias("min_number"),
            F.max(numeric_value.cast("double")).alias("max_number"),
            F.max(length.cast("int")).alias("max_length"),
        )
    )


def reconcile_layers(bronze: DataFrame) -> DataFrame:
    """Reconcile bronze, dropped and silver row counts and revenue for each order date."""
    bronze_lines = normalize_column_names(bronze).select(
        "order_date", "sales", is_complete(), F.lit(False)
    )
    silver_lines = clean_bronze(bronze).select(
        "order_date", "sales", F.lit(True), F.lit(True)
    )
    in_silver = F.col("in_silver")
    sales = F.col("sales")
    revenue_columns = {
        "bronze_revenue": F.when(~in_silver, sales),
        "dropped_revenue": F.when(in_silver, -sales).otherwise(sales),
        "silver_revenue": F.when(in_silver, sales),
    }
    bronze_count, incomplete_count, silver_count = map(
        F.count_if, (~in_silver, ~F.col("is_complete"), in_silver)
    )
    return (
        bronze_lines.union(silver_lines)
        .toDF("order_date", "sales", "is_complete", "in_silver")
        .withColumns(revenue_columns)
        .groupBy("order_date")
        .agg(
            bronze_count.alias("bronze_rows"),
            incomplete_count.alias("incomplete_rows"),
            (bronze_count - incomplete_count - silver_count).alias("duplicate_rows"),
            silver_count.alias("silver_rows"),
            *(money_sum(name).alias(name) for name in revenue_columns),
        )
    )


def late_arrivals(bronze: DataFrame, late_after_days: int = 14) -> DataFrame:
    """Report late-arriving rows, resent rows and the number of order dates affected by each nightly load.

    A row counts as resent unless it arrived on its key's first load date. Subtracting those first
    arrivals avoids joining every row back to its key.
    """
    lines = normalize_column_names(bronze).withColumn(
        "load_date", utc_day(F.col("ingestion_timestamp"))
    )
    lag_days = F.datediff("load_date", "order_date")
    load_stats = lines.groupBy("load_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.isnull("order_date")).alias("undated_rows"),
        F.count_distinct("order_date").alias("days_touched"),
        F.max(lag_days).alias("max_lag_days"),
        F.count_if(lag_days > late_after_days).alias("late_rows"),
        F.count("order_id").alias("keyed_rows"),
    )
    first_arrivals = (
        lines.where(F.isnotnull("order_id"))
        .groupBy(*LINE_KEY, "load_date")
        .count()
        .groupBy(*LINE_KEY)
        .agg(
            F.min("load_date").alias("first_load"),
            F.min_by("count", "load_date").alias("copies"),
        )
        .groupBy(F.col("first_load").alias("load_date"))
        .agg(F.sum("copies").alias("first_rows"))
    )
    return (
        null_safe_join(load_stats, first_arrivals, ["load_date"], "left")
        .withColumn("resent_rows", F.col("keyed_rows") - F.zeroifnull("first_rows"))
        .drop("keyed_rows", "first_rows")
    )
