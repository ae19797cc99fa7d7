"""Tests for bronze and silver table contents, partition layout and reports. All PII is synthetic."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    DAY,
    NEXT_DAY,
    collect_row_counts,
    data_files,
    create_df,
    make_csv_record,
    collect_rows,
    write_export,
)
from waybill.plans.bronze import run_bronze
from waybill.plans.silver import CleaningReport, clean_bronze, run_silver
from waybill.schema import HEADERS, SILVER_LINES_SCHEMA
from waybill.sources.day_table import DayTable

RECORDS = [
    make_csv_record(
        1,
        customer_zipcode="00725",
        product_name=' Tray, 12" ',
        customer_email="ann@example.invalid",
    ),
    make_csv_record(2, order_date=NEXT_DAY, shipping_date_raw="soon"),
    make_csv_record(2, order_date=NEXT_DAY, shipping_date_raw="soon"),
    make_csv_record(3, order_date_raw="2/30/2024 9:05"),
    make_csv_record(4, customer_id=None),
]


@pytest.fixture(scope="module")
def exports(tmp_path_factory):
    return write_export(
        tmp_path_factory.mktemp("exports") / "site.csv", *RECORDS, "", "  "
    )


@pytest.fixture(scope="module")
def bronze(spark, exports, tmp_path_factory):
    table = DayTable(spark, str(tmp_path_factory.mktemp("bronze")))
    for _ in range(2):
        assert run_bronze(spark, exports, table.path, source_name="nightly.csv") == len(
            RECORDS
        )
    return table


def test_bronze_preserves_original_headers_and_string_values(bronze):
    bronze_df = bronze.read()
    assert bronze_df.columns == [
        *HEADERS,
        "ingestion_timestamp",
        "source_file_name",
        "order_date",
    ]
    assert collect_rows(
        bronze_df.where("`Order Id` = 1"), "Customer Zipcode", "Product Name"
    ) == [("00725", ' Tray, 12" ')]


def test_bronze_adds_same_ingestion_metadata_to_all_rows(bronze):
    (((loaded_at, source_name), row_count),) = collect_row_counts(
        bronze.read(), "ingestion_timestamp", "source_file_name"
    ).items()
    assert loaded_at is not None and (source_name, row_count) == (
        "nightly.csv",
        len(RECORDS),
    )


def test_bronze_writes_one_file_per_partition_and_keeps_null_dates(bronze):
    assert bronze.count_by_day(bronze.read()) == {DAY: 2, NEXT_DAY: 2, None: 1}
    assert len(data_files(bronze)) == 3


def test_silver_reports_counts_and_writes_complete_deduplicated_lines_without_private_columns(
    spark, bronze, tmp_path
):
    assert run_silver(spark, bronze.path, str(tmp_path)) == CleaningReport(5, 3, 2)
    silver_df = spark.read.parquet(str(tmp_path))
    assert sorted(silver_df.columns) == sorted(SILVER_LINES_SCHEMA.names)
    assert collect_row_counts(
        silver_df, "order_id", "order_date", "shipping_date"
    ) == Counter([(1, DAY, None), (2, NEXT_DAY, None)])
    assert len(collect_row_counts(silver_df, "silver_timestamp")) == 1


def test_strict_mode_raises_on_invalid_dates(spark, exports, bronze, tmp_path):
    with pytest.raises(PySparkException, match="2/30/2024"):
        run_bronze(spark, exports, f"{tmp_path}/bronze", strict=True)
    with pytest.raises(PySparkException, match="soon"):
        run_silver(spark, bronze.path, f"{tmp_path}/silver", strict=True)


def test_load_failure_on_invalid_input_preserves_existing_table(spark, exports, bronze):
    files_before = data_files(bronze)
    with pytest.raises(PySparkException):
        run_bronze(spark, exports, bronze.path, strict=True)
    assert bronze.exists() and data_files(bronze) == files_before


def test_jobs_reject_identical_source_and_target_paths(spark, exports, bronze):
    for job, path in ((run_bronze, exports), (run_silver, bronze.path)):
        with pytest.raises(ValueError, match="equal or nested"):
            job(spark, path, path)


def test_cleaning_skips_missing_columns_and_preserves_unknown_columns(spark):
    schema = "`Order Id` long, `Order Item Id` long, `Customer Id` long, order_date date, `Gift.Note` string"
    cleaned_df = clean_bronze(
        create_df(spark, schema, [(1, 1, 7, DAY, "b"), (1, 1, 7, DAY, "a")])
    ).drop("silver_timestamp")
    assert [row.asDict() for row in cleaned_df.collect()] == [
        {
            "order_id": 1,
            "order_item_id": 1,
            "customer_id": 7,
            "order_date": DAY,
            "shipping_date": None,
        }
        | {"Gift.Note": "a"}
    ]


def test_cleaning_drops_incomplete_rows_before_deduplication(spark):
    schema = "order_id long, order_item_id long, type string, customer_id long, order_date date"
    duplicates = [
        (1, None, "A", None, DAY),
        (1, None, "B", 7, None),
        (1, None, "C", 7, DAY),
        (1, None, "D", 7, DAY),
    ]
    assert collect_rows(
        clean_bronze(create_df(spark, schema, duplicates)), "order_type"
    ) == [("C",)]


def test_cleaning_drops_additional_private_columns(bronze):
    output_columns = clean_bronze(
        bronze.read(), also_private=["customer_first_name"]
    ).columns
    assert set(output_columns) == set(SILVER_LINES_SCHEMA.names) - {
        "customer_first_name"
    }
