"""Tests for the delivery analyses, with hand-computed results for nulls, ties and boundary values."""

from datetime import date, timedelta

from tests.support import DAY, NEXT_DAY, assert_rows, create_silver_df_from_tuples
from waybill.delivery.breakdowns import (
    delivery_cube,
    exact_mode_summary,
    shipping_day_percentiles,
    worst_destinations,
)
from waybill.delivery.causes import lateness_associations, reorders_after_delivery
from waybill.delivery.orders import order_facts
from waybill.delivery.trends import late_rate_anomalies, monthly_trend, open_backlog
from waybill.schema import CANCELED, EARLY, LATE, ON_TIME


def day(offset: int) -> date:
    """Return the date ``offset`` days after ``DAY``, which is a Monday."""
    return DAY + timedelta(offset)


def test_mode_summary_reports_overcount_for_order_in_two_markets(spark):
    silver = create_silver_df_from_tuples(
        spark,
        "order_id shipping_mode market delivery_status days_shipping_real days_shipping_scheduled",
        (1, "Air", "North", LATE, 4, 2),
        (1, "Air", None, ON_TIME, 1, None),
        (2, "Air", "North", "late delivery", None, 3),
        (3, None, "North", None, None, None),
    )
    assert_rows(
        exact_mode_summary(silver),
        ("Air", 2, 1, 50.0, 2.5, 2.5, 3, 1),
        (None, 1, 0, 0.0, None, None, 1, 0),
    )


def test_cube_distinguishes_null_market_from_all_markets_total(spark):
    rows = (1, "North", LATE), (1, None, ON_TIME), (2, None, None)
    assert_rows(
        delivery_cube(
            create_silver_df_from_tuples(
                spark, "order_id market delivery_status", *rows
            )
        ),
        *((level, "North", None, None, 1, 1, 1, 1, 100.0) for level in range(4)),
        *((level, None, None, None, 2, 2, 1, 0, 0.0) for level in range(4)),
        *((level, None, None, None, 3, 2, 1, 1, 50.0) for level in range(4, 8)),
    )


def test_percentiles_use_nearest_rank(spark):
    rows = [
        *((None, days, 3) for days in range(1, 11)),
        (None, None, 3),
        ("Air", 2, None),
        ("Air", 2, None),
    ]
    silver = create_silver_df_from_tuples(
        spark, "shipping_mode days_shipping_real days_shipping_scheduled", *rows
    )
    assert_rows(
        shipping_day_percentiles(silver),
        (None, None, None, 10, 5, 9, 10, 10, 10, 30.0),
        ("Air", None, None, 2, 2, 2, 2, 2, 2, None),
    )


def test_worst_destinations_normalizes_names_and_breaks_ties_by_name(spark):
    silver = create_silver_df_from_tuples(
        spark,
        "order_id order_country order_city delivery_status",
        (1, " Éland ", "B", LATE),
        (2, "éland", "a", LATE),
        (3, "éland", "c", LATE),
        (4, "ÉLAND", "C ", ON_TIME),
        (5, "éland", "d", ON_TIME),
        (6, None, "a", LATE),
        (7, "éland", " ", LATE),
    )
    assert_rows(
        worst_destinations(silver),
        (None, 1, "éland", "a", 1, 1, 0.206543),
        (None, 2, "éland", "b", 1, 1, 0.206543),
        (None, 3, "éland", "c", 2, 1, 0.094529),
    )


def test_monthly_trend_compares_calendar_months_not_adjacent_rows(spark):
    silver = create_silver_df_from_tuples(
        spark,
        "order_id order_date delivery_status days_shipping_real days_shipping_scheduled",
        (1, date(2023, 2, 28), LATE, 5, 2),
        (2, date(2024, 1, 31), ON_TIME, None, 2),
        (2, date(2024, 2, 1), LATE, 1, 2),
        (3, date(2024, 2, 29), None, 4, 2),
        (4, date(2024, 4, 1), LATE, None, None),
    )
    assert_rows(
        monthly_trend(silver),
        (None, None, date(2023, 2, 1), 1, 1, 100.0, 3.0, None, None),
        (None, None, date(2024, 1, 1), 1, 0, 0.0, None, None, None),
        (None, None, date(2024, 2, 1), 2, 1, 50.0, 0.5, 0.0, 100.0),
        (None, None, date(2024, 4, 1), 1, 1, 100.0, None, None, None),
    )


def test_z_score_of_exactly_three_against_eighth_prior_week_is_an_anomaly(spark):
    rows = [
        (1, day(0), LATE),
        (2, day(6), None),
        (3, day(63), ON_TIME),
        (4, day(126), LATE),
    ]
    rows += [(order_id, day(62), LATE) for order_id in range(10, 19)]
    assert_rows(
        late_rate_anomalies(
            create_silver_df_from_tuples(
                spark, "order_id order_date delivery_status", *rows
            )
        ),
        (None, None, day(0), 2, 1, None, None, False),
        (None, None, day(56), 9, 9, 0.5, 3.0, True),
        (None, None, day(63), 1, 0, 1.0, None, False),
        (None, None, day(126), 1, 1, None, None, False),
    )


def test_line_is_overdue_from_scheduled_date_until_shipped(spark):
    rows = (
        (day(0), day(2), 1),
        (day(0), day(0), 0),
        (day(1), day(4), None),
        (day(0), None, 0),
        (day(1), day(0), 0),
    )
    assert_rows(
        open_backlog(
            create_silver_df_from_tuples(
                spark, "order_date shipping_date days_shipping_scheduled", *rows
            )
        ),
        (None, day(0), 2, 1, 1, 0),
        (None, day(1), 1, 0, 2, 1),
        (None, day(2), 0, 1, 1, 0),
        (None, day(3), 0, 0, 1, 0),
        (None, day(4), 0, 1, 0, 0),
    )


def test_mutual_information_is_one_bit_when_market_determines_lateness(spark):
    rows = (
        ("North", LATE),
        ("North", LATE),
        (None, ON_TIME),
        (None, EARLY),
        ("South", CANCELED),
        ("West", None),
    )
    constant_cols = "order_region order_country shipping_mode order_type customer_segment department_name category_name"
    assert_rows(
        lateness_associations(
            create_silver_df_from_tuples(spark, "market delivery_status", *rows)
        ),
        ("market", 2, 1.0, 4.0),
        *(
            (name, 1, 0.0, 0.0)
            for name in [*constant_cols.split(), "weekday", "month_of_year"]
        ),
    )


def test_reorder_window_is_ninety_days_and_excludes_same_day(spark):
    silver = create_silver_df_from_tuples(
        spark,
        "customer_id order_id order_date delivery_status",
        (1, 1, day(0), LATE),
        (1, 2, day(0), ON_TIME),
        (1, 3, day(90), None),
        (2, 4, day(0), None),
        (2, 5, day(91), None),
        (3, 6, day(1), None),
        (4, 7, day(2), None),
    )
    march = date(2024, 3, 1)
    assert_rows(
        reorders_after_delivery(silver),
        (march, True, 1, 1, 100.0, 90.0),
        (march, False, 3, 1, 100 / 3, 90.0),
    )


def test_order_with_null_status_line_is_not_a_perfect_order(spark):
    silver = create_silver_df_from_tuples(
        spark,
        "order_id order_date shipping_date order_item_quantity sales order_profit_per_order market delivery_status",
        (1, NEXT_DAY, day(3), 3, 1.0, -1.005, "North", ON_TIME),
        (1, DAY, None, -1, 0.005, None, "north", EARLY),
        (2, DAY, None, None, None, None, None, ON_TIME),
        (2, DAY, None, None, None, None, None, None),
        (3, DAY, DAY, 1, 2.0, 1.0, "North", LATE),
    )
    assert_rows(
        order_facts(silver),
        (1, DAY, day(3), 2, 2, 1.01, -1.01, 2, 0, False, True),
        (2, DAY, None, 2, 0, 0.0, 0.0, 0, 0, False, False),
        (3, DAY, DAY, 1, 1, 2.0, 1.0, 1, 0, True, False),
    )
