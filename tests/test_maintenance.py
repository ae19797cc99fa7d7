"""Tests for the on-disk output of maintenance jobs, including failure recovery and idempotency."""

import csv
import math
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    DAY,
    NEW,
    NEXT_DAY,
    OLD,
    THIRD_DAY,
    UNRELATED,
    PlantedFailure,
    collect_row_counts,
    make_change,
    create_changes_df,
    data_files,
    create_df,
    line,
    collect_rows,
    create_silver_df,
    corrupt_files,
    write_day_table,
    find_unrelated_state_files,
)
from waybill.maintenance.compaction import compact
from waybill.maintenance.erasure import erase_customers
from waybill.maintenance.incremental_gold import refresh_categories, start_categories
from waybill.maintenance.merge import (
    MergeReport,
    merge_changes,
    read_silver_with_change_id,
)
from waybill.maintenance.reload import reload_days
from waybill.maintenance.sharing import run_share_export
from waybill.plans.gold import SUPPLIER, GoldTable
from waybill.sources.day_table import DayTable

CHANGES = [
    make_change(1, 1, order_id=1, order_date=NEXT_DAY),
    make_change(2, 1, order_id=2, is_deletion=True),
    make_change(3, 1, order_id=4, order_item_id=None, order_date=NEXT_DAY),
    make_change(4, 1, order_id=3, customer_id=None),
    make_change(4, 1, order_id=3, customer_id=None),
    make_change(5, 1, order_id=99, is_deletion=True),
]
EXPECTED_MERGED = Counter([(1, NEXT_DAY, 1), (3, THIRD_DAY, None), (4, NEXT_DAY, 3)])


@pytest.fixture
def silver(spark, tmp_path):
    silver_df = create_silver_df(
        spark, line(1), line(2, order_date=NEXT_DAY), line(3, order_date=THIRD_DAY)
    )
    return write_day_table(silver_df, tmp_path / "silver")


def collect_merged_lines(silver: DayTable) -> Counter:
    return collect_row_counts(
        read_silver_with_change_id(silver), "order_id", "order_date", "last_change_id"
    )


def test_merge_rewrites_only_affected_partitions_and_rerun_is_noop(spark, silver):
    unaffected_files = data_files(silver, THIRD_DAY)
    assert merge_changes(
        create_changes_df(spark, *CHANGES), silver.path
    ) == MergeReport(1, 1, 1, rejected=1)
    assert collect_merged_lines(silver) == EXPECTED_MERGED
    assert data_files(silver, THIRD_DAY) == unaffected_files and not data_files(
        silver, DAY
    )

    files_before_rerun = data_files(silver)
    assert merge_changes(
        create_changes_df(spark, *CHANGES), silver.path
    ) == MergeReport(0, 0, 0, rejected=1)
    assert data_files(silver) == files_before_rerun


@pytest.mark.parametrize(
    ("step", "after"), [("replace_days", False), ("_write", False), ("_write", True)]
)
def test_interrupted_merge_can_be_retried(spark, silver, fail_once, step, after):
    fail_once(DayTable, step, after)
    with pytest.raises(PlantedFailure):
        merge_changes(create_changes_df(spark, *CHANGES), silver.path)
    merge_changes(create_changes_df(spark, *CHANGES), silver.path)
    assert collect_merged_lines(silver) == EXPECTED_MERGED


def test_stale_changes_do_not_overwrite_newer_rows_or_restore_deleted_rows(
    spark, silver
):
    merge_changes(create_changes_df(spark, *CHANGES), silver.path)
    stale_changes = [make_change(10 + order_id, 0, order_id) for order_id in (1, 2, 99)]
    assert merge_changes(
        create_changes_df(spark, *stale_changes), silver.path
    ) == MergeReport(0, 0, 0, 0)
    assert collect_merged_lines(silver) == EXPECTED_MERGED


def test_reload_overwrites_only_partitions_in_date_range(spark, silver):
    unaffected_files = data_files(silver, THIRD_DAY)
    bronze_df = create_silver_df(spark, line(7), line(7), line(8, order_date=THIRD_DAY))
    assert reload_days(bronze_df, silver.path, DAY, NEXT_DAY) == 1
    assert collect_row_counts(silver.read(), "order_id", "order_date") == Counter(
        [(7, DAY), (3, THIRD_DAY)]
    )
    assert data_files(silver, THIRD_DAY) == unaffected_files
    with pytest.raises(ValueError, match="ends before it starts"):
        reload_days(bronze_df, silver.path, NEXT_DAY, DAY)


def test_refresh_is_idempotent_and_ignores_stale_changes(spark, tmp_path, fail_once):
    paths = f"{tmp_path}/state", f"{tmp_path}/gold"
    lines = [
        line(1, 1, category_name="Tea", sales=1.0),
        line(1, 2, category_name="Cups", sales=2.0),
    ]
    start_categories(create_silver_df(spark, *lines), *paths)
    category_update = make_change(
        1, 5, order_id=1, order_item_id=2, category_name="Tea", sales=4.0
    )
    stale_delete = make_change(2, 3, order_id=1, order_item_id=2, is_deletion=True)

    fail_once(GoldTable, "store")
    with pytest.raises(PlantedFailure):
        refresh_categories(create_changes_df(spark, category_update), *paths)
    for change in (category_update, stale_delete):
        refresh_categories(create_changes_df(spark, change), *paths)
        metrics = collect_rows(
            SUPPLIER.read(spark, paths[1]),
            "category_name",
            "total_orders",
            "total_revenue",
        )
        assert metrics == [("Tea", 1, 5.0)]
    with pytest.raises(ValueError, match="already applied"):
        start_categories(create_silver_df(spark, *lines), *paths)


def test_refresh_matches_full_rebuild_after_deleting_extreme_amounts(spark, tmp_path):
    paths = f"{tmp_path}/state", f"{tmp_path}/gold"
    amounts = [1_000_000_000_000.25, 1e20, 1e300]
    lines = [
        line(order_id, sales=amount, product_price=amount)
        for order_id, amount in enumerate(amounts)
    ]
    start_categories(create_silver_df(spark, *lines), *paths)
    for order_id in (2, 1):
        refresh_categories(
            create_changes_df(
                spark, make_change(order_id, 1, order_id, is_deletion=True)
            ),
            *paths,
        )
        rebuilt_df = SUPPLIER.build(create_silver_df(spark, *lines[:order_id]))
        assert collect_rows(SUPPLIER.read(spark, paths[1])) == collect_rows(rebuilt_df)
    assert collect_rows(SUPPLIER.read(spark, paths[1]), "total_revenue") == [
        (amounts[0],)
    ]


def test_refresh_reads_only_affected_order_id_ranges(spark, tmp_path):
    paths = f"{tmp_path}/state", f"{tmp_path}/gold"
    start_categories(
        create_silver_df(spark, line(OLD, sales=1.0), line(UNRELATED, sales=2.0)),
        *paths,
    )
    corrupt_files(find_unrelated_state_files(tmp_path))
    for hour in range(3):
        changes = make_change(hour, hour, OLD, sales=10.0 * hour), make_change(
            10 + hour, hour, NEW + hour, sales=100.0
        )
        refresh_categories(create_changes_df(spark, *changes), *paths)
    assert collect_rows(
        SUPPLIER.read(spark, paths[1]), "total_orders", "total_revenue"
    ) == [(5, 322.0)]


def test_merge_reads_only_affected_partitions_and_order_id_ranges(spark, tmp_path):
    lines = (
        line(OLD),
        line(UNRELATED, order_date=NEXT_DAY),
        line(NEW, order_date=THIRD_DAY),
    )
    silver = write_day_table(create_silver_df(spark, *lines), tmp_path)
    merge_changes(
        create_changes_df(spark, make_change(1, 1, UNRELATED, order_date=NEXT_DAY)),
        silver.path,
    )
    corrupt_files(data_files(silver, NEXT_DAY) | find_unrelated_state_files(tmp_path))
    changes_df = create_changes_df(
        spark,
        make_change(2, 2, OLD, is_deletion=True),
        make_change(3, 2, NEW, order_date=THIRD_DAY),
    )
    assert merge_changes(changes_df, silver.path) == MergeReport(0, 1, 1, 0)


def test_merge_finds_lines_moved_to_another_partition_by_reload(spark, silver):
    assert merge_changes(
        create_changes_df(spark, make_change(1, 1, 1, customer_id=None)), silver.path
    ) == MergeReport(0, 0, 0, 1)
    reload_days(
        create_silver_df(spark, line(1, order_date=NEXT_DAY)),
        silver.path,
        DAY,
        NEXT_DAY,
    )
    assert merge_changes(
        create_changes_df(spark, make_change(1, 1, 1, is_deletion=True)), silver.path
    ) == MergeReport(0, 0, 1, 0)
    assert collect_merged_lines(silver) == Counter([(3, THIRD_DAY, None)])


def test_refresh_requires_initialized_state(spark, tmp_path):
    with pytest.raises(ValueError, match="not been started"):
        refresh_categories(
            create_changes_df(spark), f"{tmp_path}/state", f"{tmp_path}/gold"
        )


def test_compaction_rewrites_only_fragmented_partitions_and_rerun_is_noop(
    spark, silver
):
    for order_id in (4, 5):
        silver.append(
            create_silver_df(spark, line(order_id), line(order_id, 2, order_date=None))
        )
    expected_counts = collect_row_counts(silver.read())
    unaffected_files = data_files(silver, NEXT_DAY)
    assert compact(spark, silver.path) == {DAY, None}
    assert collect_row_counts(silver.read()) == expected_counts
    assert (
        len(data_files(silver)) == 4
        and data_files(silver, NEXT_DAY) == unaffected_files
    )
    assert compact(spark, silver.path) == set()


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, silver, fail_once
):
    silver.append(create_silver_df(spark, line(4)))
    expected_counts = collect_row_counts(silver.read())
    fail_once(DayTable, "_write", after=True)
    with pytest.raises(PlantedFailure):
        compact(spark, silver.path)
    assert collect_row_counts(silver.read()) == expected_counts
    compact(spark, silver.path)
    assert (
        collect_row_counts(silver.read()) == expected_counts
        and len(data_files(silver, DAY)) == 1
    )


def test_large_partition_is_compacted_into_multiple_files_near_target_size(
    spark, tmp_path
):
    table = DayTable(spark, f"{tmp_path}/table")
    target_bytes = 300_000
    df = spark.range(20_000, numPartitions=40).withColumn(
        "text", F.sha2(F.col("id").cast("string"), 256)
    )
    df.withColumn("order_date", F.lit(DAY)).write.partitionBy("order_date").parquet(
        table.path
    )
    compact(spark, table.path, target_bytes)
    file_sizes = [path.stat().st_size for path in data_files(table)]
    assert 1 < len(file_sizes) <= 2 * math.ceil(sum(file_sizes) / target_bytes)
    assert collect_row_counts(table.read(), "id", "text") == collect_row_counts(df)


@pytest.mark.parametrize(
    "names",
    [("customer_id", "order_customer_id"), ("Customer Id", "Order Customer Id")],
)
def test_erasure_deletes_customer_rows_from_all_files(spark, tmp_path, names):
    rows = [
        (7, 7, DAY),
        (1, None, DAY),
        (1, 7, NEXT_DAY),
        (None, None, THIRD_DAY),
        (7, 1, None),
    ]
    schema = "`{}` long, `{}` long, order_date date".format(*names)
    table = write_day_table(create_df(spark, schema, rows), tmp_path)
    unaffected_files = data_files(table, THIRD_DAY)
    requests_df = create_df(spark, "customer_id long", [(7,), (7,), (None,), (404,)])

    audit_df = erase_customers(requests_df, table.path)
    assert collect_row_counts(audit_df) == Counter(
        [(DAY, 2, 1, 1), (NEXT_DAY, 1, 1, 0), (THIRD_DAY, 1, 0, 1), (None, 1, 1, 0)]
    )
    rows_on_disk = [
        row
        for path in tmp_path.rglob("*.parquet")
        for row in pq.ParquetFile(path).read().to_pylist()
    ]
    assert Counter(tuple(row.values()) for row in rows_on_disk) == Counter(
        [(1, None), (None, None)]
    )
    assert data_files(table, THIRD_DAY) == unaffected_files

    files_before_rerun = data_files(table)
    assert set(
        collect_rows(erase_customers(requests_df, table.path), "rows_erased")
    ) == {(0,)}
    assert data_files(table) == files_before_rerun


def test_share_export_writes_csv_without_exposing_rare_zip_areas_or_salt(
    spark, tmp_path
):
    salt = "made-up-salt"  # Test-only value, not a real secret.
    zipcodes = {1: "00725", 2: "00799", 3: "12345"}
    lines = [
        line(
            customer_id,
            item_id,
            customer_id=customer_id,
            customer_zipcode=zipcode,
            product_name=' Tray, 12" ',
        )
        for customer_id, zipcode in zipcodes.items()
        for item_id in (1, 2)
    ]
    export_df = run_share_export(
        create_silver_df(spark, *lines), str(tmp_path), salt, min_customers=2
    )

    csv_contents = [path.read_text() for path in Path(tmp_path).glob("*.csv")]
    records = [
        row for text in csv_contents for row in csv.DictReader(text.splitlines())
    ]
    assert Counter(row["zip_area"] for row in records) == {"007": 4, "": 2}
    assert {row["product_name"] for row in records} == {' Tray, 12" '}
    assert len({row["customer_token"] for row in records}) == 3
    assert (
        salt not in "".join(csv_contents) + export_df._jdf.queryExecution().toString()
    )
