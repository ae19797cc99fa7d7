"""Test helpers for building small DataFrames and comparing results with reference SQL."""

import math
from collections import Counter
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.datasets import TABLE_SCHEMAS, csv_line, format_export_date, utc_timestamp
from waybill.schema import FIELDS, HEADERS, LINE_CHANGES_SCHEMA, SILVER_LINES_SCHEMA
from waybill.sources.day_table import DayTable
from waybill.sources.state import ORDERS_PER_RANGE

DAY = date(2024, 3, 4)
NEXT_DAY = date(2024, 3, 5)
THIRD_DAY = date(2024, 3, 6)
# Order IDs in three different range partitions of the incremental jobs' state.
OLD = 1
UNRELATED = ORDERS_PER_RANGE
NEW = 2 * ORDERS_PER_RANGE


class PlantedFailure(Exception):
    """Injected failure that simulates a crash at a chosen point in a job."""


def create_df(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Omitted columns are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def line(order_id, order_item_id=1, order_date=DAY, **values) -> dict:
    """Build a silver order line with defaults for the non-null columns."""
    return {
        "order_id": order_id,
        "order_item_id": order_item_id,
        "customer_id": 1,
        "order_date": order_date,
        "order_date_raw": order_date and format_export_date(order_date),
        "ingestion_timestamp": utc_timestamp(DAY),
        "source_file_name": "load.csv",
        "silver_timestamp": utc_timestamp(DAY, 1),
    } | values


def make_change(
    change_id, hour, order_id, order_item_id=1, is_deletion=False, **values
) -> dict:
    """Build a CDC record timestamped ``hour`` hours into the test day."""
    key = {"order_id": order_id, "order_item_id": order_item_id}
    return (key if is_deletion else line(**key, **values)) | {
        "change_id": change_id,
        "changed_at": utc_timestamp(DAY, hour),
        "received_at": utc_timestamp(DAY, hour),
        "is_deletion": is_deletion,
    }


def make_csv_record(order_id, order_item_id=1, **values) -> str:
    """Build an order line and serialize it as a CSV export record."""
    row = line(order_id, order_item_id, **values)
    return csv_line(row.get(field.name) for field in FIELDS)


def write_export(path: Path, *records: str) -> str:
    """Write a CSV export with the standard header and return its parent directory."""
    path.parent.mkdir(exist_ok=True)
    path.write_text("\n".join([csv_line(HEADERS), *records, ""]), encoding="utf-8")
    return str(path.parent)


def write_day_table(df: DataFrame, path: Path) -> DayTable:
    table = DayTable(df.sparkSession, str(path))
    table.overwrite(df)
    return table


def create_silver_df(spark: SparkSession, *lines: dict) -> DataFrame:
    return create_df(spark, SILVER_LINES_SCHEMA, lines)


def create_silver_df_from_tuples(
    spark: SparkSession, columns: str, *rows: tuple
) -> DataFrame:
    """Create a silver DataFrame from tuples of values for the space-separated ``columns``."""
    return create_silver_df(
        spark,
        *(line(**{"order_id": 1} | dict(zip(columns.split(), row))) for row in rows),
    )


def create_changes_df(spark: SparkSession, *changes: dict) -> DataFrame:
    return create_df(spark, LINE_CHANGES_SCHEMA, changes)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame as tuples, preserving row order."""
    return _to_tuples((df.select(*columns) if columns else df).toArrow())


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(collect_rows(df, *columns))


def assert_rows(df: DataFrame, *expected: tuple) -> None:
    """Assert that ``df`` has exactly the expected rows in any order, rounding doubles to six decimal places."""

    def count_rounded_rows(rows):
        return Counter(
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        )

    assert count_rounded_rows(collect_rows(df)) == count_rounded_rows(expected)


def data_files(table: DayTable, day: date | str = "*") -> set[Path]:
    """Return the Parquet files of the table or of one day partition. Rewritten files get new names."""
    return set(Path(table.path).glob(f"{table.day_column}={day}/*.parquet"))


def find_unrelated_state_files(root_dir: Path) -> set[Path]:
    """Return the state files under ``root_dir`` for the range partition containing order ``UNRELATED``."""
    return set(root_dir.rglob("range=1/*/*.parquet"))


def corrupt_files(paths: set[Path]) -> None:
    assert paths
    for path in paths:
        path.write_text("spoiled on purpose, so that reading it would fail")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    return _to_tuples(run_sql(data_dir, statement))


def assert_matches_sql(df: DataFrame, data_dir: str, statement: str) -> None:
    """Assert that column names, types and rows match the SQL result, within floating-point tolerance."""
    actual = df.toArrow()
    expected = run_sql(data_dir, statement)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        *(sorted(_to_tuples(table), key=_sort_key) for table in (actual, expected))
    ):
        diffs = {
            name: pair
            for name, *pair in zip(actual.schema.names, actual_row, expected_row)
            if _values_differ(*pair)
        }
        assert not diffs, f"{diffs} in {actual_row}"


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]


def _values_differ(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return not math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-11)
    return actual != expected
