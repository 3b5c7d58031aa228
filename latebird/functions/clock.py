"""Helpers for year/month/day integer columns and hhmm times. Invalid values return null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from latebird.functions.cells import quoted

DATE_PARTS = ("year", "month", "dayofmonth")


def _make_timestamp(date_parts: tuple[str, str, str], hour: str, minute: str) -> Column:
    year, month, day = map(quoted, date_parts)
    timestamp_sql = (
        f"try_make_timestamp_ntz({year}, {month}, {day}, {hour}, {minute}, 0)"
    )
    return F.expr(f"if({year} BETWEEN 1 AND 9999, {timestamp_sql}, NULL)")


def hhmm_to_hour(time_col: str) -> Column:
    """Extract the hour as ``floor(hhmm / 100)``, without validation: 2400 gives 24 and -5 gives -1."""
    return F.expr(f"floor({quoted(time_col)} / 100)")


def is_valid_hhmm(time_col: str) -> Column:
    """Check whether an hhmm time is between 0000 and 2359 with minutes below 60."""
    return F.expr(
        f"{quoted(time_col)} BETWEEN 0 AND 2359 AND {quoted(time_col)} % 100 < 60"
    )


def make_calendar_date(date_parts: tuple[str, str, str] = DATE_PARTS) -> Column:
    """Build a Gregorian date from the year, month and day columns, for years 1 to 9999."""
    return _make_timestamp(date_parts, "0", "0").cast("date")


def hhmm_to_timestamp(
    time_col: str, date_parts: tuple[str, str, str] = DATE_PARTS
) -> Column:
    """Combine a date and an hhmm time into a ``TIMESTAMP_NTZ``. The date never rolls over, so 2400 gives null."""
    hour = f"int({quoted(time_col)} div 100)"
    minute = f"{quoted(time_col)} % 100"
    return F.when(is_valid_hhmm(time_col), _make_timestamp(date_parts, hour, minute))


def next_date(date: Column) -> Column:
    """Return the next day, or null if it would fall after 9999-12-31."""
    return F.when(date < F.expr("DATE '9999-12-31'"), F.date_add(date, 1))


def make_month_key(year: Column, month: Column) -> Column:
    """Build a yyyymm partition key; null outside years 1 to 9999 or months 1 to 12."""
    return F.when(year.between(1, 9999) & month.between(1, 12), year * 100 + month)


def to_month_key(date: Column) -> Column:
    """Convert a date or timestamp to a yyyymm integer."""
    return F.year(date) * 100 + F.month(date)


def to_date_key(date: Column) -> Column:
    """Convert a date or timestamp to a yyyymmdd integer."""
    return to_month_key(date) * 100 + F.dayofmonth(date)
