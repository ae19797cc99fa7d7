"""Validate CSV exports against the declared schema before ingestion."""

import logging
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from waybill.functions.csv_text import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    split_record,
    parse_fields,
)
from waybill.functions.dates import parse_day
from waybill.quality.fields import build_field_metadata
from waybill.schema import BIGINT, FIELD_BY_NAME, FIELDS, INT, TEXT
from waybill.sources import tables
from waybill.sources.exports import filter_export_records

log = logging.getLogger(__name__)

# Candidate types for inference, ordered from narrowest to widest.
INFERRED_TYPES = ("int", "bigint", "double", "string")

ACCEPTED, QUARANTINED = "accepted", "quarantined"
_LINEAGE_FIELDS = [StructField("file_name", TEXT), StructField("line_no", BIGINT)]
_REJECTION_FIELDS = [
    StructField("reason", TEXT),
    StructField("field_count", INT),
    StructField("line_text", TEXT),
]
_STORED_COLUMNS = {
    ACCEPTED: _LINEAGE_FIELDS
    + [StructField(field.header, field.type) for field in FIELDS],
    QUARANTINED: _LINEAGE_FIELDS + _REJECTION_FIELDS,
}


def infer_field_types(export_lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each field and compare it with the declared type."""
    fields = F.slice(split_record(F.col("line_text")), 1, len(FIELDS))
    values = filter_export_records(export_lines).select(
        F.posexplode(fields).alias("field_index", "text")
    )
    string_index = len(INFERRED_TYPES) - 1
    type_stats = (
        values.where(F.col("text") != "")
        .withColumn("width", _infer_type_index(F.col("text")))
        .groupBy("field_index")
        .agg(
            F.max("width").alias("width"),
            F.count("*").alias("filled_count"),
            F.count_if(F.col("width") == string_index).alias("non_numeric_count"),
        )
    )
    inferred_type = F.get(F.lit(list(INFERRED_TYPES)), "width")
    return (
        build_field_metadata(export_lines.sparkSession)
        .join(type_stats, "field_index", "left")
        .fillna({"width": string_index, "filled_count": 0, "non_numeric_count": 0})
        .select(
            (F.col("field_index") + 1).alias("field_no"),
            "csv_header",
            "declared_type",
            inferred_type.alias("inferred_type"),
            "filled_count",
            "non_numeric_count",
            (inferred_type != F.col("declared_type")).alias("type_differs"),
        )
    )


def _infer_type_index(text: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that fits the value.

    Signs, decimal points and digits sort before letters, so most words skip regex matching. Ids are
    not try-cast to ``int``, since every failed cast throws an exception in the JVM.
    """
    int_index, bigint_index, double_index, string_index = range(len(INFERRED_TYPES))
    value = text.try_cast("bigint")
    integer_type_index = (
        F.when((F.length(text) < 10) | value.between(-(2**31), 2**31 - 1), int_index)
        .when(value.isNotNull(), bigint_index)
        .otherwise(double_index)
    )
    return (
        F.when(text >= "A", string_index)
        .when(text.rlike(INTEGER_PATTERN), integer_type_index)
        .when(text.rlike(NUMBER_PATTERN), double_index)
        .otherwise(string_index)
    )


def validate_records(export_lines: DataFrame) -> DataFrame:
    """Parse each record into typed fields and add ``field_count`` and the first rejection ``reason``, if any."""
    records = filter_export_records(export_lines).withColumn(
        "fields", split_record(F.col("line_text"))
    )
    raw_values = {
        field.name: F.get("fields", index) for index, field in enumerate(FIELDS)
    }
    parsed_records = records.select(
        "*", *parse_fields("fields"), F.size("fields").alias("field_count")
    )

    def parsed_col(name: str) -> Column:
        return F.col(FIELD_BY_NAME[name].header)

    numeric_fields = [field.name for field in FIELDS if field.is_numeric]
    has_bad_number = reduce(
        operator.or_,
        (
            parsed_col(name).isNull() & (raw_values[name] != "")
            for name in numeric_fields
        ),
    )
    raw_shipping_date = parsed_col("shipping_date_raw")
    reason = (
        F.when(F.col("field_count") < len(FIELDS), "too_few_fields")
        .when(F.col("field_count") > len(FIELDS), "too_many_fields")
        .when(has_bad_number, "bad_number")
        .when(
            parsed_col("order_id").isNull() | parsed_col("customer_id").isNull(),
            "missing_id",
        )
        .when(parse_day(parsed_col("order_date_raw")).isNull(), "bad_order_date")
        .when(
            raw_shipping_date.isNotNull() & parse_day(raw_shipping_date).isNull(),
            "bad_shipping_date",
        )
    )
    return parsed_records.withColumn("reason", reason).drop("fields")


@dataclass(frozen=True)
class QuarantineReport:
    accepted: int
    rejected: int


def run_quarantine(export_lines: DataFrame, output_path: str) -> QuarantineReport:
    """Validate records and write them to ``output_path`` partitioned by verdict, parsing each only once.

    ``verdict=accepted`` contains the typed fields of valid records. ``verdict=quarantined`` contains
    the raw text of invalid records and the rejection reason.
    """
    is_invalid = F.isnotnull("reason")
    observation = Observation()
    validated_records = (
        validate_records(export_lines)
        .withColumns(
            {
                "line_text": F.when(is_invalid, F.col("line_text")),
                "verdict": F.when(is_invalid, QUARANTINED).otherwise(ACCEPTED),
            }
        )
        .observe(
            observation,
            F.count_if(~is_invalid).alias("accepted"),
            F.count_if(is_invalid).alias("rejected"),
        )
    )
    tables.write_partitioned(validated_records, output_path, "verdict")
    report = QuarantineReport(**observation.get)
    log.info("quarantine: %s", report)
    return report


def read_validated_records(
    spark: SparkSession, output_path: str, verdict: str
) -> DataFrame:
    """Read the ``ACCEPTED`` or ``QUARANTINED`` records written by ``run_quarantine``."""
    tables.require_committed(spark, output_path)
    schema = StructType([*_STORED_COLUMNS[verdict], StructField("verdict", TEXT)])
    return (
        spark.read.schema(schema)
        .parquet(output_path)
        .where(F.col("verdict") == verdict)
        .drop("verdict")
    )
