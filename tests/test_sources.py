"""Tests for day-partitioned tables, the shared directory and CSV files."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.datasets import csv_line
from tests.support import (
    DAY,
    NEW,
    NEXT_DAY,
    THIRD_DAY,
    PlantedFailure,
    collect_row_counts,
    data_files,
    create_df,
    make_csv_record,
    collect_rows,
    write_day_table,
    write_export,
)
from waybill.schema import EXPORT_LINES_SCHEMA, HEADERS
from waybill.session import sql_defaults
from waybill.sources import files
from waybill.sources.day_table import DayTable, RowCountError
from waybill.sources.exports import (
    read_exports,
    read_numbered_lines,
    read_whole_files,
    restore_files,
)
from waybill.sources.scratch import Scratch, get_shared_dir
from waybill.sources.state import OrderState, get_order_ranges
from waybill.sources.tables import SUCCESS_MARKER_OPTION, UncommittedTableError

ROWS = [(1, DAY), (2, NEXT_DAY), (3, THIRD_DAY), (4, None)]


def create_dated_df(spark, *rows):
    return create_df(spark, "id int, order_date date", rows)


@pytest.fixture
def table(spark, tmp_path):
    return write_day_table(create_dated_df(spark, *ROWS), tmp_path / "table")


def test_table_is_readable_as_plain_parquet(spark, table):
    assert (
        collect_row_counts(table.read())
        == collect_row_counts(spark.read.parquet(table.path))
        == Counter(ROWS)
    )


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(
    spark, table, sql_settings
):
    sql_settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    assert table.overwrite(create_dated_df(spark, (9, DAY))) == 1
    assert collect_rows(table.read()) == [(9, DAY)]


def test_replace_days_clears_target_partitions_without_rows_and_preserves_others(
    spark, table
):
    untouched_files = data_files(table, THIRD_DAY)
    assert (
        table.replace_days(
            [DAY, NEXT_DAY, None], create_dated_df(spark, (7, DAY), (8, DAY))
        )
        == 2
    )
    assert collect_row_counts(spark.read.parquet(table.path)) == Counter(
        [(7, DAY), (8, DAY), (3, THIRD_DAY)]
    )
    assert data_files(table, THIRD_DAY) == untouched_files


@pytest.mark.parametrize(
    ("new_row", "expected_rows"), [((7, NEXT_DAY), None), ((7, DAY), {DAY: 2})]
)
def test_unexpected_rows_leave_the_table_unchanged(
    spark, table, new_row, expected_rows
):
    files_before = data_files(table)
    with pytest.raises(RowCountError):
        table.replace_days([DAY], create_dated_df(spark, new_row), expected_rows)
    assert data_files(table) == files_before


def test_rewrite_interrupted_after_deleting_old_files_is_readable_and_recoverable(
    spark, table, fail_once
):
    fail_once(DayTable, "_write")
    with pytest.raises(PlantedFailure):
        table.replace_days(
            [DAY, None], table.read().where("id = 1").withColumn("id", F.lit(7))
        )
    for old_file in data_files(table, DAY):
        old_file.unlink()

    expected = Counter([(7, DAY), (2, NEXT_DAY), (3, THIRD_DAY)])
    assert collect_row_counts(table.read()) == expected
    table.recover()
    assert collect_row_counts(spark.read.parquet(table.path)) == expected


def test_append_does_not_commit_leftover_output_of_killed_job(spark, table):
    committed_task_dir = f"{table.path}/_temporary/0/task_1_0001_m_000000"
    create_dated_df(spark, (66, DAY)).write.partitionBy("order_date").parquet(
        committed_task_dir
    )
    table.append(create_dated_df(spark, (5, DAY)))
    assert collect_row_counts(table.read()) == Counter([*ROWS, (5, DAY)])


def test_columns_added_later_are_null_in_older_files(spark, table):
    table.append(create_dated_df(spark, (5, DAY)).withColumn("note", F.lit("new")))
    assert collect_row_counts(table.read(), "note") == Counter(
        {(None,): 4, ("new",): 1}
    )


def test_read_fails_without_success_marker(table):
    Path(table.path, "_SUCCESS").unlink()
    with pytest.raises(UncommittedTableError):
        table.read()


def test_create_if_missing_accepts_empty_directory_but_rejects_uncommitted_table(
    spark, tmp_path
):
    table = DayTable(spark, str(tmp_path))
    df = create_dated_df(spark, *ROWS)
    table.create_if_missing(df.schema)
    assert collect_rows(table.read(), "id") == []

    df.write.mode("overwrite").option(SUCCESS_MARKER_OPTION, False).partitionBy(
        "order_date"
    ).parquet(table.path)
    with pytest.raises(UncommittedTableError):
        table.create_if_missing(df.schema)
    assert len(data_files(table)) == len(ROWS)


@pytest.mark.parametrize(
    "other", ["{}/a", "{}/a/", "file://{}/a", "{}/b/../a", "{}/a/inner", "{}"]
)
def test_equal_and_nested_paths_are_rejected(spark, tmp_path, other):
    files.require_disjoint_paths(spark, f"{tmp_path}/a", f"{tmp_path}/ab")
    with pytest.raises(ValueError, match="equal or nested"):
        files.require_disjoint_paths(spark, f"{tmp_path}/a", other.format(tmp_path))


def test_shared_dir_must_be_configured_on_a_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_cluster_session({}))


def test_scratch_is_removed_after_success_and_kept_after_failure(spark):
    with pytest.raises(PlantedFailure), Scratch(spark, "test").until_exit() as failed:
        raise PlantedFailure
    with Scratch(spark, "test") as succeeded:
        assert succeeded.stage(spark.range(3)).count() == 3
    assert files.exists(spark, failed.path) and not files.exists(spark, succeeded.path)


def test_sql_defaults_apply_until_last_overlapping_context_exits(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    first = sql_defaults(spark, {key: 7})
    second = sql_defaults(spark, {key: 7})
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "7"
    assert spark.conf.get(key, None) is None


def test_state_file_count_stays_bounded_across_batches_and_replays(spark, tmp_path):
    state = OrderState(spark, str(tmp_path))
    for version in (0, 1, 1, 2, 3, 4, 4, 5):
        batch_df = create_df(spark, "order_id long", [(version,), (NEW + version,)])
        ranges = get_order_ranges(batch_df)
        state.write(
            version,
            ranges,
            state.before(version, ranges, batch_df.schema).union(batch_df),
        )
    first_range_df = state.before(state.next_version(), [0], batch_df.schema)
    assert sorted(collect_rows(first_range_df)) == [
        (order_id,) for order_id in range(6)
    ]
    assert (
        len(first_range_df.inputFiles()) == 1
        and len(list(tmp_path.rglob("*.parquet"))) == 4
    )
    with pytest.raises(UncommittedTableError):
        state.before(3, [0], batch_df.schema)


def test_only_header_is_skipped_when_file_is_split_across_tasks(
    spark, tmp_path, sql_settings
):
    lines = [
        csv_line(HEADERS),
        *(make_csv_record(order_id, shipping_mode="Air") for order_id in range(200)),
    ]
    (tmp_path / "a.csv").write_bytes("\r\n".join(lines).encode())
    sql_settings(
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 3,
        }
    )
    assert sorted(
        collect_rows(read_exports(spark, str(tmp_path)), "Order Id", "Shipping Mode")
    ) == [(order_id, "Air") for order_id in range(200)]


def test_line_numbers_are_correct_when_file_is_split_across_tasks(
    spark, tmp_path, sql_settings
):
    exports = {
        "a b.csv": [make_csv_record(order_id) for order_id in range(200)] + [""],
        "c.csv": [make_csv_record(7)],
    }
    for name, records in exports.items():
        write_export(tmp_path / name, *records)
    sql_settings(
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 1,
        }
    )
    assert collect_row_counts(read_numbered_lines(spark, str(tmp_path))) == Counter(
        (name, line_no, text)
        for name, records in exports.items()
        for line_no, text in enumerate([csv_line(HEADERS), *records], 1)
    )


def test_exports_with_same_name_in_subdirectories_are_all_read(spark, tmp_path):
    write_export(
        tmp_path / "north" / "orders.csv", make_csv_record(1), make_csv_record(2)
    )
    write_export(tmp_path / "south" / "orders.csv", make_csv_record(3))
    assert sorted(collect_rows(read_exports(spark, str(tmp_path)), "Order Id")) == [
        (1,),
        (2,),
        (3,),
    ]
    assert collect_row_counts(read_numbered_lines(spark, str(tmp_path)), "line_no") == {
        (1,): 2,
        (2,): 2,
        (3,): 1,
    }


def test_read_whole_files_preserves_file_names_and_line_endings(spark, tmp_path):
    (tmp_path / "50% ü.csv").write_bytes(b"Order Id\r\n1\r\n")
    assert collect_rows(
        read_whole_files(spark, str(tmp_path)), "file_name", "file_text"
    ) == [("50% ü.csv", "Order Id\r\n1\r\n")]


def test_large_export_is_restored_as_part_files_with_headers(spark, tmp_path):
    archive = create_df(
        spark,
        EXPORT_LINES_SCHEMA,
        [("a.csv", line_no, f"record {line_no}") for line_no in range(1, 26)],
    )
    restore_files(archive, str(tmp_path), lines_per_part=10)
    parts = [
        path.read_text().splitlines() for path in sorted(tmp_path.rglob("part-*.txt"))
    ]
    assert [part[0] for part in parts] == [csv_line(HEADERS)] * 3
    assert [text for part in parts for text in part[1:]] == [
        f"record {line_no}" for line_no in range(2, 26)
    ]
