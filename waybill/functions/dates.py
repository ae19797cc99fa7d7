"""Date expressions that do not depend on the session's time zone or parser policy."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The export's date format, and an equivalent regex that captures month, day and year.
DATE_FORMAT = "M/d/yyyy H:mm"
_DATE_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4}) (?:[01]?\d|2[0-3]):[0-5]\d\z"

SECONDS_PER_DAY = 86_400


def parse_day(text: Column, strict: bool = False) -> Column:
    """Parse a ``DATE_FORMAT`` string into a date; null if it is null or not a valid date and time.

    With ``strict``, an invalid non-null value fails the job instead.
    """
    parsed_date = F.when(
        text.rlike(_DATE_PATTERN),
        F.regexp_replace(text, _DATE_PATTERN, "$3-$1-$2").try_cast("date"),
    )
    if not strict:
        return parsed_date
    parse_error = F.raise_error(
        F.concat(F.lit(f"not a valid {DATE_FORMAT} date: "), text)
    )
    return F.coalesce(parsed_date, F.when(text.isNotNull(), parse_error))


def parse_hour(text: Column) -> Column:
    """Extract the hour from a ``DATE_FORMAT`` string; null if it is null or malformed."""
    return F.when(
        text.rlike(_DATE_PATTERN), F.regexp_extract(text, r" (\d+):", 1).try_cast("int")
    )


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before ``date``."""
    return F.trunc(date, "week")


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential month index, so month offsets can use integer arithmetic."""
    return F.year(date) * 12 + F.month(date)
