"""Schema drift handling for branch office CSV files, whose columns may be missing, reordered or unknown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.functions.csv_text import is_blank, parse_value, split_record
from waybill.functions.dates import parse_day
from waybill.schema import (
    FIELD_BY_NAME,
    HEADERS,
    NON_PRIVATE_FIELDS,
    order_key_fields_first,
)

# A file cannot be loaded without these columns.
REQUIRED_HEADERS = [
    FIELD_BY_NAME[name].header for name in ("order_id", "customer_id", "order_date_raw")
]


def _split_files(branch_exports: DataFrame) -> DataFrame:
    """Split each file into ``header`` names and ``records`` lines, dropping the byte order mark and blank lines."""
    text = F.regexp_replace("file_text", r"\A\ufeff", "")
    lines = F.filter(F.split(text, r"\r?\n"), lambda line: ~is_blank(line))
    return branch_exports.select("file_name", lines.alias("lines")).select(
        "file_name",
        F.flatten(F.transform(F.slice("lines", 1, 1), split_record)).alias("header"),
        F.slice("lines", 2, F.size("lines")).alias("records"),
    )


def header_drift(branch_exports: DataFrame) -> DataFrame:
    """Report how each file's header differs from the expected schema and whether the file can be loaded."""
    expected_headers = F.lit(list(HEADERS))
    unknown_headers = F.filter("header", lambda name: ~name.isin(*HEADERS))
    actual_order = F.array_intersect("header", expected_headers)
    expected_order = F.array_intersect(expected_headers, "header")
    return _split_files(branch_exports).select(
        "file_name",
        F.size("records").cast("long").alias("record_count"),
        F.size(F.array_except(expected_headers, "header")).alias("missing_count"),
        F.array_join(unknown_headers, "|").alias("unknown_headers"),
        (actual_order != expected_order).alias("is_reordered"),
        (F.size(F.array_except(F.lit(REQUIRED_HEADERS), "header")) == 0).alias(
            "is_loadable"
        ),
    )


def standardize(branch_exports: DataFrame) -> DataFrame:
    """Parse each record into a typed row, matching fields by header name and excluding PII fields.

    Non-empty values under unknown headers are kept in ``extra_fields``. Header positions are
    resolved once per file. Records are then repartitioned so that large files do not cause skew.
    """
    output_fields = order_key_fields_first(NON_PRIVATE_FIELDS)
    positions = F.transform(
        F.lit([field.header for field in output_fields]),
        lambda name: (F.array_position("header", name) - 1).cast("int"),
    )
    columns = F.transform(
        "header",
        lambda name, position: F.struct(name.alias("name"), position.alias("place")),
    )
    file_layouts = _split_files(branch_exports).withColumns(
        {
            "places": positions,
            "unknown": F.filter(columns, lambda column: ~column["name"].isin(*HEADERS)),
        }
    )
    records = (
        file_layouts.select(
            "file_name",
            "places",
            "unknown",
            F.posexplode("records").alias("index", "line"),
        )
        .repartition("file_name", "index")
        .withColumn("fields", split_record(F.col("line")))
    )

    def build_extra_field(column: Column) -> Column:
        return F.struct(
            column["name"].alias("name"),
            F.get("fields", column["place"]).alias("value"),
        )

    typed_records = records.select(
        "file_name",
        (F.col("index").cast("long") + 1).alias("record_no"),
        *(
            parse_value(F.get("fields", F.col("places")[index]), field.type).alias(
                field.name
            )
            for index, field in enumerate(output_fields)
        ),
        F.filter(
            F.transform("unknown", build_extra_field),
            lambda extra: extra["value"] != "",
        ).alias("extra_fields"),
    )
    return typed_records.withColumns(
        {
            "order_date": parse_day(F.col("order_date_raw")),
            "shipping_date": parse_day(F.col("shipping_date_raw")),
            "extra_count": F.size("extra_fields"),
        }
    )
