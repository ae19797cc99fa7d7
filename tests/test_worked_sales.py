"""Tests for the product and customer analyses, with hand-computed results for nulls, ties and boundary values."""

from datetime import date, timedelta

from tests.support import (
    DAY,
    NEXT_DAY,
    THIRD_DAY,
    assert_rows,
    create_df,
    create_silver_df_from_tuples,
)
from waybill.customers.identity import identity_clusters
from waybill.customers.profiles import cohort_retention, current_records, value_scores
from waybill.products.sales import (
    abc_classes,
    category_growth,
    discount_bands,
    price_history,
    top_products,
)
from waybill.schema import BRONZE_LINES_SCHEMA

NEXT_WEEK = DAY + timedelta(7)


def test_top_products_breaks_fifth_place_tie_by_lowest_product_id(spark):
    silver = create_silver_df_from_tuples(
        spark,
        "product_card_id sales product_name order_item_quantity market",
        *((product_id, 10.0) for product_id in range(1, 6)),
        (6, 49.99, "b", 3),
        (6, 0.005, "B", -1),
        (None, 999.0),
        (7, None, None, None, "North"),
    )
    assert_rows(
        top_products(silver),
        (None, 2024, 1, 6, "B", 50.0, 2, 1, 50.0),
        *(
            (None, 2024, 1 + product_id, product_id, None, 10.0, 0, 1, 10.0)
            for product_id in range(1, 5)
        ),
        ("North", 2024, 1, 7, None, 0.0, 0, 1, None),
    )


def test_year_over_year_growth_requires_positive_prior_year_revenue(spark):
    rows = (
        (date(2023, 1, 31), 10.0),
        (date(2023, 2, 1), -5.0),
        (date(2024, 1, 1), 15.005),
        (date(2024, 2, 29), None),
    )
    assert_rows(
        category_growth(create_silver_df_from_tuples(spark, "order_date sales", *rows)),
        (None, None, date(2023, 1, 1), 10.0, 0.0, 10.0, None, None),
        (None, None, date(2023, 2, 1), -5.0, 0.0, 5.0, None, None),
        (None, None, date(2024, 1, 1), 15.01, 0.0, 15.01, 10.0, 1.501),
        (None, None, date(2024, 2, 1), 0.0, 0.0, 15.01, -5.0, None),
    )


def test_ytd_revenue_keeps_cent_precision_with_large_monthly_totals(spark):
    rows = (date(2024, 1, 1), 1e15), (date(2024, 1, 2), 0.01), (date(2024, 2, 1), -1e15)
    assert_rows(
        category_growth(
            create_silver_df_from_tuples(spark, "order_date sales", *rows)
        ).select("revenue_ytd"),
        (1e15,),
        (0.01,),
    )


def test_abc_class_ends_when_preceding_cumulative_share_equals_threshold(spark):
    rows = (
        (2, 40.0, -2),
        (1, 40.0, 4),
        (3, 15.0),
        (4, 5.0),
        (5, None),
        (6, -3.0),
        (None, 70.0, 1, NEXT_WEEK),
    )
    assert_rows(
        abc_classes(
            create_silver_df_from_tuples(
                spark, "product_card_id sales order_item_quantity order_date", *rows
            )
        ),
        (1, 1, 40.0, "A", 2.0, 1.0),
        (2, 2, 40.0, "A", -1.0, None),
        (3, 3, 15.0, "B", 0.0, None),
        (4, 4, 5.0, "C", 0.0, None),
        (5, 5, 0.0, "C", 0.0, None),
        (6, 6, -3.0, "C", 0.0, None),
    )


def test_discount_band_upper_bounds_are_inclusive(spark):
    silver = create_silver_df_from_tuples(
        spark,
        "order_item_discount_rate order_item_quantity sales order_item_discount order_profit_per_order",
        (0.0, 1, 10.0, 0.0, 0.0),
        (0.05, 1, 1.995, 0.1, -0.495),
        (0.0501, 1, 4.0, None, 1.0),
        (0.15, 2, -4.0, None, None),
        *((rate,) for rate in (1.0, 1.01, -0.01, None)),
    )
    assert_rows(
        discount_bands(silver),
        (None, "none", 1, 0, 1.0, 10.0, 0.0, 0.0, 0.0),
        (None, "low", 1, 1, 1.0, 2.0, 0.1, -0.5, -25.0),
        (None, "medium", 2, 0, 1.5, 0.0, 0.0, 1.0, None),
        (None, "high", 1, 0, None, 0.0, 0.0, 0.0, None),
        (None, "unknown", 3, 0, None, 0.0, 0.0, 0.0, None),
    )


def test_price_history_breaks_daily_ties_by_lowest_price_and_starts_new_period_on_revert(
    spark,
):
    rows = (1, DAY, 9.0), (1, DAY, 5.0), (1, NEXT_DAY, 5.0), (1, NEXT_DAY, None)
    rows += (1, THIRD_DAY, 9.0), (1, NEXT_WEEK, 5.0)
    assert_rows(
        price_history(
            create_silver_df_from_tuples(
                spark,
                "product_card_id order_date product_price",
                *rows,
                (None, DAY, 1.0),
            )
        ),
        (1, 1, 5.0, DAY, THIRD_DAY, 2, 3),
        (1, 2, 9.0, THIRD_DAY, NEXT_WEEK, 1, 1),
        (1, 3, 5.0, NEXT_WEEK, None, 1, 1),
    )


def test_current_records_uses_latest_non_null_value_per_attribute(spark):
    silver = create_silver_df_from_tuples(
        spark,
        "order_date order_id order_item_id customer_segment customer_city customer_zipcode",
        (DAY, 9, 1, "Home", "Zell", "001"),
        (NEXT_DAY, 2, None, None, "York", "002"),
        (NEXT_DAY, 2, 0, None, "", None),
        (NEXT_DAY, 1, 5, None, "Ulm", "003"),
    )
    assert_rows(
        current_records(silver), (1, "Home", "", None, None, "002", 3, DAY, NEXT_DAY, 3)
    )


def test_tied_customers_get_equal_rfm_scores(spark):
    rows = (
        (1, 1, DAY, None),
        (2, 2, DAY, 1.005),
        (3, 3, NEXT_DAY, 1.01),
        (4, 4, THIRD_DAY, -1.0),
        (5, 5, DAY, 1.0),
    )
    assert_rows(
        value_scores(
            create_silver_df_from_tuples(
                spark,
                "customer_id order_id order_date sales",
                *rows,
                (5, 6, THIRD_DAY, 1.0),
            )
        ),
        (1, 2, 1, 0.0, 1, 1, 2),
        (2, 2, 1, 1.01, 1, 1, 3),
        (3, 1, 1, 1.01, 3, 1, 3),
        (4, 0, 1, -1.0, 4, 1, 1),
        (5, 0, 2, 2.0, 4, 5, 5),
    )


def test_cohorts_age_by_calendar_month(spark):
    december = date(2023, 12, 1)
    january = date(2024, 1, 1)
    rows = (
        (1, date(2023, 12, 31), 0.002),
        (2, december, 0.003),
        (1, january, None),
        (3, january, 4.0),
        (3, DAY, 1.0),
    )
    assert_rows(
        cohort_retention(
            create_silver_df_from_tuples(spark, "customer_id order_date sales", *rows)
        ),
        (december, 0, 2, 2, 100.0, 0.01),
        (december, 1, 2, 1, 50.0, 0.0),
        (january, 0, 1, 1, 100.0, 4.0),
        (january, 2, 1, 1, 100.0, 1.0),
    )


def test_accounts_link_transitively_by_email_and_address_but_not_by_missing_values(
    spark,
):
    # All emails and addresses are synthetic test data.
    accounts = [
        (3, "Ann@example.invalid ", None, None),
        (2, "ann@example.invalid", "1 Test Lane", "001"),
        (4, "withheld", " 1 TEST LANE", "001"),
        (5, "withheld", "1 Test Lane", ""),
        (6, None, "1 Test Lane", ""),
        (None, "ann@example.invalid", None, None),
    ]
    columns = "customer_id", "customer_email", "customer_street", "customer_zipcode"
    bronze = create_df(
        spark,
        BRONZE_LINES_SCHEMA,
        [dict(zip(columns, account)) for account in accounts],
    )
    assert_rows(
        identity_clusters(bronze), (2, 2, 3), (3, 2, 3), (4, 2, 3), (5, 5, 1), (6, 6, 1)
    )
