"""DuckDB equivalents of the shared column expressions, used to build each package's ``sql`` module.

Those modules define the expected query results as reference SQL, which only the tests run.
"""

from pyspark.sql.types import DataType

from waybill.schema import DOUBLE, LATE, TEXT

IS_LATE = f"coalesce(delivery_status = '{LATE}', false)"
IS_COMPLETE = (
    "order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL"
)
INTEGER_PATTERN = r"[+-]?[0-9]+"
NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def count_orders_with_status(status: str) -> str:
    return f"count(DISTINCT order_id) FILTER (delivery_status = '{status}')"


def to_decimal(value: str) -> str:
    return f"CAST(CAST({value} AS VARCHAR) AS DECIMAL(26, 10))"


def money_sum(value: str) -> str:
    """Build a decimal sum rounded to cents; 0 if the group has no values."""
    return f"coalesce(round(sum({to_decimal(value)}), 2), 0)"


def money(value: str) -> str:
    return f"CAST({money_sum(value)} AS DOUBLE)"


def rounded_ratio(numerator: str, denominator: str, scale: int = 2) -> str:
    dividend, divisor = (
        f"CAST(CAST({term} AS DECIMAL(26, 10)) * 10000000000::DECIMAL(11, 0) AS HUGEINT)"
        for term in (numerator, denominator)
    )
    scaled_quotient = f"(2 * abs({dividend}) * {10**scale} + abs({divisor})) // nullif(2 * abs({divisor}), 0)"
    return f"CAST(sign({dividend}) * sign({divisor}) * ({scaled_quotient}) AS DOUBLE) / {10**scale}"


def rounded_percent(numerator: str, denominator: str) -> str:
    return rounded_ratio(f"100 * {numerator}", denominator)


def rounded_mean(value: str, scale: int = 2) -> str:
    return rounded_ratio(f"sum({to_decimal(value)})", f"count({value})", scale)


def row_number(order_by: str, partition_by: str | None = None) -> str:
    partition_clause = f"PARTITION BY {partition_by} " if partition_by else ""
    return f"CAST(row_number() OVER ({partition_clause}ORDER BY {order_by}) AS INTEGER)"


def null_safe_join_condition(left: str, right: str, *join_keys: str) -> str:
    """Build an equi-join condition that treats nulls as equal."""
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in join_keys
    )


def utc_day(timestamp: str) -> str:
    return f"(DATE '1970-01-01' + CAST(floor(epoch({timestamp}) / 86400) AS INTEGER))"


def split_record(line: str) -> str:
    fields = f"""regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)"""
    unquoted = """CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END"""
    return f"[{unquoted} FOR field IN {fields}]"


def parse_value(text: str, data_type: DataType) -> str:
    if data_type == TEXT:
        return f"nullif({text}, '')"
    pattern = NUMBER_PATTERN if data_type == DOUBLE else INTEGER_PATTERN
    is_number = f"regexp_full_match({text}, '{pattern}') AND isfinite(TRY_CAST({text} AS DOUBLE))"
    return (
        f"CASE WHEN {is_number} THEN TRY_CAST({text} AS {data_type.simpleString()}) END"
    )


def parse_day(text: str) -> str:
    pattern = "[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}"
    matches_format = (
        f"regexp_full_match({text}, '{pattern}') AND NOT contains({text}, '/0000 ')"
    )
    return f"CASE WHEN {matches_format} THEN CAST(try_strptime({text}, '%m/%d/%Y %H:%M') AS DATE) END"
