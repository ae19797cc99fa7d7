"""Tests for the file, bronze and change feed audits, using synthetic rows and hand-computed results."""

from datetime import timedelta

import pytest

from tests.datasets import utc_timestamp
from tests.support import (
    DAY,
    NEXT_DAY,
    assert_rows,
    make_change,
    create_changes_df,
    create_df,
    line,
    create_silver_df_from_tuples,
)
from waybill.maintenance.restatement import restatement_diff
from waybill.maintenance.status_history import status_history
from waybill.quality.branches import header_drift
from waybill.quality.bronze_audit import (
    column_profile,
    key_conflicts,
    late_arrivals,
    quality_report,
    reconcile_layers,
)
from waybill.quality.exports import infer_field_types
from waybill.schema import (
    BRANCH_EXPORTS_SCHEMA,
    BRONZE_LINES_SCHEMA,
    EXPORT_LINES_SCHEMA,
    LATE,
)

FIRST_LOAD = utc_timestamp(DAY)
SECOND_LOAD = utc_timestamp(DAY, 24 * 15)


@pytest.fixture(scope="module")
def bronze(spark):
    lines = [
        line(1, None, sales=1.005, market="North"),
        line(1, None, sales=1.005, market="North"),
        line(1, None, NEXT_DAY, market="Ñorth 😀", ingestion_timestamp=SECOND_LOAD),
        line(2, sales=-2.0, market="", ingestion_timestamp=SECOND_LOAD),
        line(2, sales=-2.0, market="", ingestion_timestamp=SECOND_LOAD),
        line(None, customer_id=None, order_date=None, sales=8.0),
        line(None, order_date=None),
    ]
    return create_df(spark, BRONZE_LINES_SCHEMA, lines)


def test_row_with_multiple_missing_fields_counts_as_dropped_once(bronze):
    assert_rows(quality_report(bronze), (7, 2, 1, 2, 2, 3, 2, False))


def test_key_conflicts_lists_differing_fields_using_null_safe_comparison(bronze):
    assert_rows(
        key_conflicts(bronze),
        (1, None, 3, 2, "market,sales", FIRST_LOAD, SECOND_LOAD),
        (2, 1, 2, 1, "", SECOND_LOAD, SECOND_LOAD),
    )


def test_column_profile_counts_empty_strings_as_values_and_lengths_in_characters(
    bronze,
):
    assert_rows(
        column_profile(bronze).where("column_name IN ('market', 'sales', 'latitude')"),
        ("market", 2, 3, 2, None, None, 7),
        ("sales", 2, 3, 2, -2.0, 8.0, None),
        ("latitude", 7, 0, 0, None, None, None),
    )


def test_reconciliation_counts_each_bronze_row_once_under_its_order_date(bronze):
    assert_rows(
        reconcile_layers(bronze),
        (DAY, 4, 0, 2, 2, -1.99, -1.0, -1.0),
        (NEXT_DAY, 1, 0, 1, 0, 0.0, 0.0, 0.0),
        (None, 2, 2, 0, 0, 8.0, 8.0, 0.0),
    )


def test_fourteen_day_lag_is_not_late_and_same_load_duplicates_are_not_resends(bronze):
    assert_rows(
        late_arrivals(bronze),
        (DAY, 4, 2, 1, 0, 0, 0),
        (DAY + timedelta(15), 3, 0, 2, 15, 2, 1),
    )


def test_single_out_of_range_value_widens_inferred_type(spark):
    lines = [
        "header",
        "007,2147483647,2147483648,9223372036854775808, 1",
        "  ",
        ",-2147483648,1,1,2",
    ]
    archive = create_df(
        spark,
        EXPORT_LINES_SCHEMA,
        [("a.csv", line_no, text) for line_no, text in enumerate(lines, 1)],
    )
    assert_rows(
        infer_field_types(archive).where("field_no <= 6").drop("csv_header"),
        (1, "string", "int", 1, 0, True),
        (2, "int", "int", 2, 0, False),
        (3, "int", "bigint", 2, 0, True),
        (4, "double", "double", 2, 0, False),
        (5, "double", "string", 2, 1, True),
        (6, "string", "string", 0, 0, False),
    )


def test_header_drift_matches_exactly_and_uses_first_occurrence(spark):
    file_contents = {
        "in_order.csv": "﻿Customer Id,order date (DateOrders),Order Id,Customer Id\r\n1\r\n \r\n1",
        "drifted.csv": 'Sales,order id,"Note, free",Type\n',
        "empty.csv": "",
    }
    assert_rows(
        header_drift(
            create_df(
                spark,
                BRANCH_EXPORTS_SCHEMA,
                [(name, FIRST_LOAD, text) for name, text in file_contents.items()],
            )
        ),
        ("in_order.csv", 2, 50, "", False, True),
        ("drifted.csv", 0, 51, "order id|Note, free", True, False),
        ("empty.csv", 0, 53, "", False, False),
    )


def test_restatement_breaks_timestamp_ties_by_highest_change_id(spark):
    rows = (1, "Gone", LATE), (2, None, LATE), (3, None, None), (4, "Same", None)
    changes = create_changes_df(
        spark,
        make_change(2, 1, order_id=1, market="New"),
        make_change(1, 1, order_id=1, is_deletion=True),
        make_change(3, 1, order_id=3, is_deletion=True),
        make_change(4, 1, order_id=4, customer_id=None),
    )
    assert_rows(
        restatement_diff(
            create_silver_df_from_tuples(
                spark, "order_id market delivery_status", *rows
            ),
            changes,
        ),
        ("Gone", None, 1, 0, 1, 0, 100.0, None, "removed"),
        ("New", None, 0, 1, 0, 0, None, 0.0, "added"),
        (None, None, 2, 1, 1, 1, 50.0, 100.0, "changed"),
        ("Same", None, 1, 1, 0, 0, 0.0, 0.0, "same"),
    )


def test_status_history_closes_version_on_status_change_or_deletion(spark):
    changes = create_changes_df(
        spark,
        make_change(1, 1, 1, None, order_status="OPEN"),
        make_change(2, 2, 1, None, order_status="OPEN", sales=5.0),
        make_change(3, 3, 1, None, order_status="HELD"),
        make_change(4, 3, 1, None),
        make_change(5, 4, 1, None, is_deletion=True),
        *[make_change(6, 6, 1, None)] * 2,
    )
    assert_rows(
        status_history(changes),
        (1, None, 1, "OPEN", None, utc_timestamp(DAY, 1), utc_timestamp(DAY, 3), False),
        (1, None, 2, None, None, utc_timestamp(DAY, 3), utc_timestamp(DAY, 4), False),
        (1, None, 3, None, None, utc_timestamp(DAY, 6), None, True),
    )
