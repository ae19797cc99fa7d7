"""Declared field metadata as a DataFrame, so per-field reports also include fields with no values."""

from pyspark.sql import DataFrame, SparkSession

from waybill.schema import FIELDS


def build_field_metadata(spark: SparkSession) -> DataFrame:
    """Return one row per export field, where ``field_index`` is its zero-based position in the file."""
    rows = ", ".join(
        f"({index}, '{field.header}', '{field.slug}', '{field.type.simpleString()}')"
        for index, field in enumerate(FIELDS)
    )
    return spark.sql(
        f"VALUES {rows} AS fields(field_index, csv_header, column_name, declared_type)"
    )
