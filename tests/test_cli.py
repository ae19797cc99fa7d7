"""End-to-end CLI tests, from CSV ingestion to query results."""

import inspect
import json
from datetime import date, timedelta

import pytest

from tests.support import (
    DAY,
    NEXT_DAY,
    make_change,
    create_changes_df,
    make_csv_record,
    collect_rows,
    write_export,
)
from waybill.cli.app import build_parser, main
from waybill.cli.commands import COMMAND_GROUPS
from waybill.plans.gold import SHIPPING
from waybill.schema import LATE


@pytest.fixture
def waybill(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to the test's temporary directory and returns captured stdout."""
    write_export(
        tmp_path / "exports" / "site.csv",
        make_csv_record(1, market="North", delivery_status=LATE),
        make_csv_record(2, market="North", order_date=NEXT_DAY),
        make_csv_record(None),
    )

    def run_cli(command_line: str, *extra_args: str) -> str:
        main([*command_line.replace("~", str(tmp_path)).split(), *extra_args])
        return capsys.readouterr().out

    return run_cli


def test_required_command_parameters_have_cli_options(capsys):
    parser = build_parser()
    for group_name, group in COMMAND_GROUPS.items():
        for name, handler in group.commands.items():
            with pytest.raises(SystemExit):
                parser.parse_args([group_name, name])
            missing_options = capsys.readouterr().err.split("required:")[1]
            for parameter in inspect.signature(handler).parameters.values():
                if parameter.default is parameter.empty and parameter.name not in (
                    "spark",
                    "paths",
                    *group.sources,
                ):
                    assert (
                        parameter.name.removesuffix("_path").replace("_", "-")
                        in missing_options
                    )


def test_options_are_converted_to_parameter_types():
    def parse(command_line):
        return build_parser().parse_args(command_line.split())

    assert parse(
        "run gold --silver s --gold g --gold-tables shipping_analysis"
    ).gold_tables == [SHIPPING]
    assert parse(
        "model fraud --silver s --output o --cutoff 2024-02-01"
    ).cutoff == date(2024, 2, 1)
    daily_args = parse(
        "run daily --exports e --bronze b --silver s --gold g --run-log l --strict --retry-delay 1.5"
    )
    assert (daily_args.strict, daily_args.retry_delay) == (True, timedelta(seconds=1.5))


def test_daily_run_and_downstream_commands(spark, waybill, tmp_path):
    stdout = waybill(
        "run daily --exports ~/exports --bronze ~/bronze --silver ~/silver --gold ~/gold --run-log ~/log"
    )
    assert json.loads(stdout)["silver"]["counts"] == {
        "rows_before": 3,
        "rows_dropped": 1,
        "rows_written": 2,
    }
    assert "|50.0 " in waybill("serve overview --gold ~/gold")
    assert "categories\n" in waybill("serve report --gold ~/gold --output ~/report")
    assert "|North " in waybill(
        "serve sql --gold ~/gold --statement", "SELECT market FROM shipping_analysis"
    )

    waybill(
        f"delivery period --silver ~/silver --first-day {DAY} --last-day {DAY} --save ~/period"
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/period"), "late_delivery_rate_pct"
    ) == [(100.0,)]

    create_changes_df(
        spark, make_change(1, 1, order_id=2, is_deletion=True)
    ).write.parquet(f"{tmp_path}/changes")
    assert (
        json.loads(waybill("maintain merge --changes ~/changes --silver ~/silver"))[
            "deleted"
        ]
        == 1
    )

    # Dummy salt used only for this test.
    (tmp_path / "salt").write_text("made-up salt\n")
    assert "customer_token" in waybill(
        "maintain share --silver ~/silver --output ~/shared --salt @~/salt"
    )


def test_streaming_pipeline_produces_daily_totals_from_csv(spark, waybill, tmp_path):
    waybill("stream bronze --exports ~/exports --bronze ~/bronze --checkpoint ~/one")
    waybill("stream silver --bronze ~/bronze --silver ~/silver --checkpoint ~/two")
    waybill(
        "stream daily-sales --silver ~/silver --totals ~/totals --too-late ~/late --checkpoint ~/three"
    )
    assert sorted(
        collect_rows(spark.read.parquet(f"{tmp_path}/totals"), "order_date")
    ) == [(DAY,), (NEXT_DAY,)]


def test_exports_can_be_validated_before_ingestion(waybill):
    report = json.loads(
        waybill("check quarantine --exports ~/exports --output ~/sorted")
    )
    assert report == {"accepted": 2, "rejected": 1}


def test_rejects_output_path_overlapping_input(waybill):
    with pytest.raises(ValueError, match="equal or nested"):
        waybill("check field-types --exports ~/exports --save ~/exports")
