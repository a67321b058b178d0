"""Birth date parsing, ages and UTC date arithmetic, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365
MILLIS_PER_DAY = 86_400_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
_NULL_MINUTE_SENTINEL = -(1 << 40)

# Matches month/day/year at the start of a field; trailing text is ignored.
_BIRTH_DATE_PATTERN = "^ *([0-9]{1,2})/([0-9]{1,2})/([0-9]{1,4})"


def today_utc() -> date:
    """Return the current date in UTC."""
    return datetime.now(UTC).date()


def _extract_date_parts(text: Column) -> list[Column]:
    return [
        F.regexp_extract(text, _BIRTH_DATE_PATTERN, group).try_cast("int")
        for group in (1, 2, 3)
    ]


def parse_birth_date(text: Column) -> Column:
    """Parse ``month/day/year`` leniently, rolling over out-of-range months and then days.

    For example, ``02/30/1990`` becomes 1990-03-02. Returns null if the text does not match the
    format or the result is outside the years 1 to 9999.
    """
    month, day, year = _extract_date_parts(text)
    parsed = F.date_add(
        F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1), day - 1
    )
    return F.when(F.year(parsed).between(1, 9999), parsed)


def is_date_rolled_over(text: Column, parsed: Column) -> Column:
    """Check whether the month or day of ``parsed`` differs from the one in ``text``."""
    month, day, _ = _extract_date_parts(text)
    return (F.month(parsed) != month) | (F.dayofmonth(parsed) != day)


def age_days(as_of: date, dob_col: str = "dob") -> Column:
    """Return the age in days on ``as_of``: negative for a later birth date, null if unknown."""
    return F.datediff(F.lit(as_of.isoformat()).cast("date"), dob_col).cast("bigint")


def age_years(as_of: date) -> Column:
    """Return ``age_days`` in fractional 365-day years."""
    return age_days(as_of) / DAYS_PER_YEAR


def age_millis(as_of: date) -> Column:
    """Return ``age_days`` in milliseconds, measured from midnight UTC to midnight UTC."""
    return age_days(as_of) * MILLIS_PER_DAY


def average_age(total_days: Column, user_count: Column) -> Column:
    """Compute the average age used in reports: the *sum* of ages in whole years over the count.

    The sum is truncated toward zero before dividing, so ages of 20.6 and 30.6 years give 25.5.
    Returns null if ``user_count`` is zero.
    """
    return F.try_divide(
        F.call_function("div", total_days, F.lit(DAYS_PER_YEAR)), user_count
    )


def epoch_period(instant: Column | str, period_micros: int) -> Column:
    """Return the index of the time bucket containing ``instant``, using exact integer arithmetic.

    Buckets are ``period_micros`` microseconds long and are counted from the Unix epoch.
    """
    epoch_micros = F.unix_micros(instant)
    return F.call_function(
        "div",
        epoch_micros - F.pmod(epoch_micros, F.lit(period_micros)),
        F.lit(period_micros),
    )


def epoch_minute(instant: str) -> Column:
    """Return ``epoch_period`` in minutes. Null maps to a sentinel earlier than any timestamp."""
    return F.coalesce(
        epoch_period(instant, MICROS_PER_MINUTE), F.lit(_NULL_MINUTE_SENTINEL)
    )


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(epoch_period(instant, MICROS_PER_DAY).cast("int"))
