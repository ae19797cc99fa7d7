"""Tests for the streaming jobs, including recovery from mid-batch failures."""

import os
from collections import Counter
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from tests.datasets import utc_timestamp
from tests.support import (
    DAY,
    NEW,
    NEXT_DAY,
    OLD,
    THIRD_DAY,
    UNRELATED,
    collect_row_counts,
    make_change,
    create_changes_df,
    data_files,
    line,
    make_csv_record,
    collect_rows,
    create_silver_df,
    corrupt_files,
    write_day_table,
    find_unrelated_state_files,
    write_export,
)
from waybill.plans.gold import SHIPPING, GoldTable
from waybill.schema import LATE, LINE_CHANGES_SCHEMA, ON_TIME
from waybill.sources.day_table import DayTable
from waybill.sources.exports import stream_exports
from waybill.sources.tables import read_published
from waybill.streaming import layers, overdue, totals
from waybill.streaming.runner import start_foreach_batch, stream_day_table, stream_table


@pytest.fixture
def checkpoint(tmp_path):
    return f"{tmp_path}/checkpoint"


@pytest.fixture
def stopping_after(fail_once):
    """Inject a failure after a given step, before the batch is committed, and expect the query to fail."""

    @contextmanager
    def expect_failure(target, attr_name):
        fail_once(target, attr_name, after=True)
        with pytest.raises(StreamingQueryException, match="PlantedFailure"):
            yield

    return expect_failure


@pytest.fixture
def change_stream(spark, tmp_path):
    """Return a function that appends to the change feed and returns a stream over the whole feed."""

    def append_and_stream(*changes):
        create_changes_df(spark, *changes).write.mode("append").parquet(
            f"{tmp_path}/changes"
        )
        return stream_table(spark, f"{tmp_path}/changes", LINE_CHANGES_SCHEMA)

    return append_and_stream


@pytest.fixture
def line_stream(spark, tmp_path):
    """Return a function that appends lines to a day-partitioned table and returns a stream over the whole table."""

    def append_and_stream(*lines):
        DayTable(spark, f"{tmp_path}/lines").append(create_silver_df(spark, *lines))
        return stream_day_table(spark, f"{tmp_path}/lines")

    return append_and_stream


def test_bronze_ingest_completes_partial_batch_and_preserves_duplicates(
    spark, tmp_path, checkpoint, stopping_after
):
    bronze = DayTable(spark, f"{tmp_path}/bronze")

    def ingest(name, *records):
        landing_dir = write_export(tmp_path / "landing" / name, *records)
        stream = stream_exports(spark, landing_dir, max_files=1)
        layers.start_bronze_ingest(stream, bronze.path, checkpoint).awaitTermination()

    ingest("a.csv", make_csv_record(1))
    with stopping_after(DayTable, "append"):
        ingest(
            "b.csv",
            make_csv_record(1),
            make_csv_record(1),
            *[make_csv_record(2, order_date=NEXT_DAY)] * 2,
        )
    for uncommitted_file in data_files(bronze, NEXT_DAY):
        uncommitted_file.unlink()
    ingest("c.csv", make_csv_record(3))
    row_counts = collect_row_counts(bronze.read(), "source_file_name", "Order Id")
    assert row_counts == {
        ("a.csv", 1): 1,
        ("b.csv", 1): 2,
        ("b.csv", 2): 2,
        ("c.csv", 3): 1,
    }


def test_bronze_ingest_loads_export_with_old_modification_time(
    spark, tmp_path, checkpoint
):
    bronze = DayTable(spark, f"{tmp_path}/bronze")
    for name, modified_at in (
        ("new.csv", utc_timestamp(DAY)),
        ("old.csv", utc_timestamp(DAY, -24 * 365)),
    ):
        landing_dir = write_export(tmp_path / "landing" / name, make_csv_record(1))
        os.utime(tmp_path / "landing" / name, (modified_at.timestamp(),) * 2)
        layers.start_bronze_ingest(
            stream_exports(spark, landing_dir), bronze.path, checkpoint
        ).awaitTermination()
    assert collect_row_counts(bronze.read(), "source_file_name") == {
        ("new.csv",): 1,
        ("old.csv",): 1,
    }


def test_silver_deduplicates_lines_keeping_first_ingested(
    spark, tmp_path, checkpoint, line_stream, stopping_after
):
    def transform(*lines):
        layers.start_silver_transform(
            line_stream(*lines), f"{tmp_path}/silver", checkpoint
        ).awaitTermination()

    with stopping_after(DayTable, "create_if_missing"):
        transform(line(1, None, sales=5.0), line(2, customer_id=None))
    next_year_fields = {
        "ingestion_timestamp": utc_timestamp(DAY, 24 * 365),
        "sales": 1.0,
    }
    transform(
        line(1, None, order_date=NEXT_DAY, **next_year_fields),
        line(2, **next_year_fields),
    )
    stream = line_stream(line(3, **next_year_fields))
    with stopping_after(DayTable, "append"):
        layers.start_silver_transform(
            stream, f"{tmp_path}/silver", checkpoint
        ).awaitTermination()
    transform()
    silver_df = DayTable(spark, f"{tmp_path}/silver").read()
    assert collect_row_counts(silver_df, "order_id", "sales") == Counter(
        [(1, 5.0), (2, 1.0), (3, 1.0)]
    )


def test_silver_merge_is_idempotent_on_batch_replay(
    spark, tmp_path, checkpoint, change_stream, stopping_after
):
    silver = write_day_table(
        create_silver_df(spark, line(1), line(2)), tmp_path / "silver"
    )

    def merge(*changes):
        layers.start_silver_merge(
            change_stream(*changes), silver.path, checkpoint
        ).awaitTermination()

    with stopping_after(DayTable, "replace_days"):
        merge(
            make_change(1, 5, order_id=1, is_deletion=True),
            make_change(2, 5, order_id=3),
        )
    files_before = data_files(silver)
    merge(make_change(3, 4, order_id=1))
    assert collect_row_counts(silver.read(), "order_id", "last_change_id") == Counter(
        [(2, None), (3, 2)]
    )
    assert data_files(silver) == files_before


def test_order_spanning_batches_is_counted_once(
    spark, tmp_path, checkpoint, line_stream, stopping_after
):
    def run_shipping_analysis(*lines):
        totals.start_shipping_analysis(
            line_stream(*lines), f"{tmp_path}/gold", checkpoint
        ).awaitTermination()
        gold_df = SHIPPING.read(spark, f"{tmp_path}/gold")
        return collect_rows(
            gold_df,
            "total_orders",
            "late_orders",
            "on_time_orders",
            "avg_days_shipping_real",
        )

    assert run_shipping_analysis(
        line(1, 1, delivery_status=LATE, days_shipping_real=6)
    ) == [(1, 1, 0, 6.0)]
    with stopping_after(GoldTable, "store"):
        run_shipping_analysis(
            line(1, 2, delivery_status=LATE, days_shipping_real=4),
            line(1, 3, delivery_status=ON_TIME),
        )
    assert run_shipping_analysis(line(2, days_shipping_real=2)) == [(2, 1, 1, 4.0)]


def test_lines_for_closed_day_go_to_late_data_table(
    spark, tmp_path, checkpoint, line_stream, stopping_after
):
    def run_daily_sales(*lines):
        paths = f"{tmp_path}/totals", f"{tmp_path}/too_late"
        query = totals.start_daily_sales(line_stream(*lines), *paths, checkpoint)
        query.awaitTermination()
        assert {progress.numInputRows for progress in query.recentProgress} == {1}
        return collect_rows(
            read_published(spark, paths[0]), "line_count", "revenue", "too_late_lines"
        )

    assert run_daily_sales(
        line(1, sales=1.0, silver_timestamp=utc_timestamp(DAY, 24 * 31 - 0.1))
    ) == [(1, 1.0, 0)]
    with stopping_after(totals, "publish"):
        run_daily_sales(
            line(2, sales=2.0, silver_timestamp=utc_timestamp(DAY, 24 * 31))
        )
    assert run_daily_sales(line(3, sales=4.0)) == [(2, 5.0, 1)]
    assert collect_rows(spark.read.parquet(f"{tmp_path}/too_late"), "order_id") == [
        (2,)
    ]


def test_alerts_fire_on_event_time_and_retract_on_late_data(
    spark, tmp_path, checkpoint, change_stream, stopping_after
):
    def run_overdue_alerts(*changes):
        overdue.start_overdue_alerts(
            change_stream(*changes), f"{tmp_path}/alerts", checkpoint
        ).awaitTermination()
        return dict(
            collect_rows(
                overdue.get_alert_table(spark, f"{tmp_path}/alerts").read(),
                "order_id",
                "closed_at",
            )
        )

    due_in_a_day = {"order_status": "OPEN", "days_shipping_scheduled": 0}
    new_orders = [
        make_change(order_id, 0, order_id, **due_in_a_day) for order_id in (1, 2)
    ]
    assert run_overdue_alerts(*new_orders, make_change(3, 24, order_id=9)) == {}
    assert run_overdue_alerts(make_change(4, 25, order_id=9)) == {1: None, 2: None}
    with stopping_after(DayTable, "replace_days"):
        run_overdue_alerts(
            make_change(5, 24, order_id=1, shipping_date=NEXT_DAY),
            make_change(6, 30, order_id=2, is_deletion=True),
        )
    assert run_overdue_alerts() == {2: utc_timestamp(DAY, 30)}


def test_silver_transform_reads_only_affected_partitions_and_order_ranges(
    spark, tmp_path, checkpoint, line_stream
):
    silver = DayTable(spark, f"{tmp_path}/silver")

    def transform(*lines):
        layers.start_silver_transform(
            line_stream(*lines), silver.path, checkpoint
        ).awaitTermination()

    transform(line(OLD), line(UNRELATED, order_date=NEXT_DAY))
    corrupt_files(data_files(silver, NEXT_DAY) | find_unrelated_state_files(tmp_path))
    transform(line(OLD, order_date=THIRD_DAY), line(NEW, order_date=THIRD_DAY))
    uncorrupted_df = silver.read().where(silver.on_days([DAY, THIRD_DAY]))
    assert collect_row_counts(uncorrupted_df, "order_id", "order_date") == Counter(
        [(OLD, DAY), (NEW, THIRD_DAY)]
    )


def test_totals_and_alerts_read_only_affected_order_ranges(
    spark, tmp_path, line_stream, change_stream
):
    def process_orders(hour, *order_ids):
        lines = line_stream(*(line(order_id, hour) for order_id in order_ids))
        totals.start_shipping_analysis(
            lines, f"{tmp_path}/gold", f"{tmp_path}/shipping"
        ).awaitTermination()
        changes = (
            make_change(
                n, hour, n, hour, order_status="OPEN", days_shipping_scheduled=n % 5 * 9
            )
            for n in order_ids
        )
        overdue.start_overdue_alerts(
            change_stream(*changes), alerts.path, f"{tmp_path}/overdue"
        ).awaitTermination()

    alerts = overdue.get_alert_table(spark, f"{tmp_path}/alerts")
    process_orders(0, 0, OLD, UNRELATED)
    corrupt_files(find_unrelated_state_files(tmp_path))
    process_orders(48, OLD, NEW)
    assert collect_rows(SHIPPING.read(spark, f"{tmp_path}/gold"), "total_orders") == [
        (4,)
    ]
    assert collect_rows(alerts.read(), "order_id") == [(0,)]


def test_running_stream_discovers_first_partitions_of_empty_table(
    checkpoint, line_stream
):
    captured_rows = []

    def capture_batch(batch_df, batch_id):
        aqe_enabled = batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        captured_rows.extend(
            (*row, aqe_enabled)
            for row in collect_rows(batch_df, "order_date", "shipping_date")
        )

    query = start_foreach_batch(
        line_stream(), capture_batch, checkpoint, every="100 milliseconds"
    )
    try:
        line_stream(line(1, shipping_date=NEXT_DAY))
        query.processAllAvailable()
    finally:
        query.stop()
    assert captured_rows == [(DAY, NEXT_DAY, "true")]
