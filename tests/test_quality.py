"""Tests for data quality job output against hand-calculated results. Malformed records and PII are synthetic."""

from collections import Counter

import pytest

from tests.datasets import utc_timestamp
from tests.support import (
    DAY,
    collect_row_counts,
    create_df,
    line,
    make_csv_record,
    collect_rows,
    create_silver_df,
    write_export,
)
from waybill.quality.branches import standardize
from waybill.quality.exports import (
    ACCEPTED,
    QUARANTINED,
    QuarantineReport,
    read_validated_records,
    run_quarantine,
)
from waybill.quality.silver_audit import (
    QualityRule,
    check_rules,
    double_entries,
    label_variants,
)
from waybill.schema import BRANCH_EXPORTS_SCHEMA, EXPORT_LINES_SCHEMA
from waybill.sources.exports import read_exports, read_numbered_lines, stream_exports
from waybill.streaming.runner import start_foreach_batch


def create_archive_df(spark, *records):
    return create_df(
        spark,
        EXPORT_LINES_SCHEMA,
        [
            ("a.csv", line_number, text)
            for line_number, text in enumerate(["header", *records], 1)
        ],
    )


def test_quarantine_stores_invalid_records_as_text_and_parses_valid_records(
    spark, tmp_path
):
    reason_by_record = {
        "CARD,1": "too_few_fields",
        make_csv_record(None) + ",": "too_many_fields",
        make_csv_record(None, sales="NaN"): "bad_number",
        make_csv_record(None, order_date_raw="soon"): "missing_id",
        make_csv_record(
            1, order_date_raw="", shipping_date_raw="soon"
        ): "bad_order_date",
        make_csv_record(1, shipping_date_raw="soon"): "bad_shipping_date",
    }
    valid_record = make_csv_record(2, sales="1e2", product_name="Tea, green")
    report = run_quarantine(
        create_archive_df(spark, *reason_by_record, " ", valid_record, valid_record),
        str(tmp_path),
    )
    assert report == QuarantineReport(accepted=2, rejected=len(reason_by_record))
    assert (
        dict(
            collect_rows(
                read_validated_records(spark, str(tmp_path), QUARANTINED),
                "line_text",
                "reason",
            )
        )
        == reason_by_record
    )
    accepted_df = read_validated_records(spark, str(tmp_path), ACCEPTED)
    assert (
        collect_rows(accepted_df, "Order Id", "Sales", "Product Name")
        == [(2, 100.0, "Tea, green")] * 2
    )


def test_unclosed_quote_does_not_corrupt_next_record(spark, tmp_path):
    archive_df = create_archive_df(spark, 'CARD,"cut off', make_csv_record(2))
    assert run_quarantine(archive_df, str(tmp_path)) == QuarantineReport(
        accepted=1, rejected=1
    )


def test_batch_streaming_and_quarantine_parse_csv_edge_cases_consistently(
    spark, tmp_path
):
    unclosed_quote_record = make_csv_record(3, customer_city="Rome").replace(
        "Rome", '"Rome'
    )
    records = [
        "\t",
        make_csv_record(1) + "," * 21_000,
        make_csv_record(2, customer_city="Ro\rme, Lazio"),
        unclosed_quote_record,
        "  ",
    ]
    export_dir = write_export(tmp_path / "exports" / "a.csv", *records)
    columns = "Order Id", "Customer City"
    expected = Counter([(None, None), (1, None), (2, "Ro\rme, Lazio"), (3, '"Rome')])

    streamed_counts = Counter()
    stream_df = stream_exports(spark, export_dir).select(*columns)
    query = start_foreach_batch(
        stream_df,
        lambda batch_df, _: streamed_counts.update(collect_row_counts(batch_df)),
        f"{tmp_path}/stream",
        None,
    )
    query.awaitTermination()
    assert (
        collect_row_counts(read_exports(spark, export_dir), *columns)
        == streamed_counts
        == expected
    )
    assert run_quarantine(
        read_numbered_lines(spark, export_dir), f"{tmp_path}/checked"
    ) == QuarantineReport(2, 2)
    assert (
        collect_row_counts(
            read_validated_records(spark, f"{tmp_path}/checked", ACCEPTED), *columns
        )
        < expected
    )


def test_standardize_keeps_unknown_columns_and_drops_private_columns(spark):
    csv_text = (
        "Note,Customer Email,Order Id,order id\r\nfragile,ann@example.invalid,7,\r\n"
    )
    standardized_df = standardize(
        create_df(
            spark, BRANCH_EXPORTS_SCHEMA, [("north.csv", utc_timestamp(DAY), csv_text)]
        )
    )
    assert collect_rows(standardized_df, "order_id", "extra_fields") == [
        (7, [{"name": "Note", "value": "fragile"}])
    ]
    assert "example.invalid" not in str(collect_rows(standardized_df))


def test_rules_have_inclusive_half_cent_tolerance_and_can_be_overridden(spark):
    lines = [
        line(1, sales=sales, order_item_product_price=0.1, order_item_quantity=3)
        for sales in (0.305, 0.306)
    ]
    silver_df = create_silver_df(spark, *lines, line(2))
    assert ("gross_amount", 2, 1) in collect_rows(check_rules(silver_df))
    assert collect_rows(
        check_rules(silver_df, [QualityRule("large", ("sales",), "sales > 1")])
    ) == [("large", 2, 2)]


@pytest.mark.parametrize(
    ("amount", "expected", "failed"),
    [
        (0.3050000005, 0.3, 1),
        (0.30500000000000005, 0.3, 1),
        (40_000_000.005, 4e7, 0),
        (4_000_000_000_000.005, 4e12, 0),
        (1e300, 1e300, 0),
    ],
)
def test_half_cent_tolerance_uses_decimal_arithmetic(spark, amount, expected, failed):
    gross_line = line(
        1, sales=amount, order_item_product_price=expected, order_item_quantity=1
    )
    net_line = line(2, order_item_total=amount, sales=expected, order_item_discount=0.0)
    assert collect_rows(check_rules(create_silver_df(spark, gross_line, net_line)))[
        :2
    ] == [
        ("gross_amount", 1, failed),
        ("net_amount", 1, failed),
    ]


def test_detects_duplicate_lines_that_differ_only_by_item_id(spark):
    purchase = {"product_card_id": 5, "order_item_quantity": 2, "sales": 0.1}
    lines = [
        *(line(1, item_id, **purchase) for item_id in (4, 3, None, 9)),
        line(1, 5, **purchase | {"order_item_quantity": 1}),
        line(2, 1, **purchase),
        *(
            line(3, item_id, order_item_cardprod_id=product_id, sales=4.0)
            for item_id, product_id in enumerate((7, 7, 8))
        ),
    ]
    assert collect_row_counts(
        double_entries(create_silver_df(spark, *lines))
    ) == Counter([(1, 3, 5, 4, 0.3), (3, 0, None, 2, 4.0)])


def test_label_variants_normalize_case_whitespace_and_unicode_but_keep_accents(spark):
    regions = [
        "Café",
        "Café",
        "CAFÉ",
        "Café ",
        "Café",
        "Cafe",
        None,
        "Zone ²",
        "Zone 2",
        "ア",
        "あ",
    ]
    silver_df = create_silver_df(
        spark,
        *(
            line(order_id, order_region=region)
            for order_id, region in enumerate(regions)
        ),
    )
    assert collect_row_counts(label_variants(silver_df)) == Counter(
        ("order_region", variant, 1, "Café", 2)
        for variant in ("CAFÉ", "Café ", "Café")
    )
