"""Parse string columns in the export's CSV dialect.

Each line is one record of comma-separated fields. Fields may be double-quoted; inside quotes, commas
are literal and a quote is escaped by doubling it. Whitespace is not trimmed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from waybill.schema import DOUBLE, FIELDS, TEXT

INTEGER_PATTERN = r"\A[+-]?\d++\z"
NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Matches one field and its trailing comma. A field that is not properly quoted ends at the next comma.
# Possessive quantifiers avoid backtracking and stack growth on long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def is_blank(line: Column) -> Column:
    """Return whether a line is empty or contains only spaces."""
    return F.trim(line) == ""


def split_record(line: Column) -> Column:
    """Split a line into an array of unquoted strings, without checking the field count."""
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1)
    return F.when(line.contains('"'), F.transform(fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    content = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )


def parse_fields(array_column: str) -> list[Column]:
    """Parse the strings in ``array_column`` by position into typed columns named after the source headers."""
    return [
        parse_value(F.get(array_column, index), field.type).alias(field.header)
        for index, field in enumerate(FIELDS)
    ]


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a string as ``data_type``, returning null if it is empty or invalid for a numeric type.

    A plain cast would accept surrounding spaces, ``NaN``, ``Infinity`` and suffixes like ``1d``.
    """
    if data_type == TEXT:
        return F.when(text != "", text)
    value = text.try_cast(data_type.simpleString())
    if data_type == DOUBLE:
        return F.when(
            text.rlike(NUMBER_PATTERN) & (F.abs(value) != float("inf")), value
        )
    return F.when(text.rlike(INTEGER_PATTERN), value)
