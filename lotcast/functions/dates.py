"""Date parsing and calendar arithmetic, independent of the session time zone."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotcast.functions.numeric import ColumnLike, column, snap_to_zero
from lotcast.functions.text import is_exactly

DAYS_PER_MONTH = 30.44
SECONDS_PER_DAY = 86_400

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
# Overlapping three-month seasons, ordered by middle month.
SEASONS = (
    "DJF",
    "JFM",
    "FMA",
    "MAM",
    "AMJ",
    "MJJ",
    "JJA",
    "JAS",
    "ASO",
    "SON",
    "OND",
    "NDJ",
)

# Date formats found in landed documents, as (regex, Spark datetime pattern) pairs.
ISO_DATE = (r"\d{4}-\d{2}-\d{2}", "yyyy-MM-dd")
NAMED_MONTH_DATE = (r"\d{2}-[A-Za-z]{3}-\d{4}", "dd-MMM-yyyy")
MONTH_FIRST_DATE = (r"\d{1,2}/\d{1,2}/\d{4}", "M/d/yyyy")

# Days from 1970-01-01 to the first day of year 1 and to the last day of year 9999.
FIRST_EPOCH_DAY = -719_162
LAST_EPOCH_DAY = 2_932_896


def parse_date(text: ColumnLike, *formats: tuple[str, str]) -> Column:
    """Parse a date in any of ``formats`` (ISO by default), returning null for invalid input."""
    text = column(text)
    parsed_dates = [
        F.when(is_exactly(text, f"(?!.*0000){regex}"), F.try_to_date(text, date_format))
        for regex, date_format in formats or (ISO_DATE,)
    ]
    return F.coalesce(*parsed_dates)


def epoch_date(epoch_seconds: ColumnLike) -> Column:
    """Convert Unix epoch seconds to a UTC date, returning null outside the years 1 to 9999."""
    epoch_day = F.floor(column(epoch_seconds) / SECONDS_PER_DAY)
    return F.when(
        epoch_day.between(FIRST_EPOCH_DAY, LAST_EPOCH_DAY),
        F.date_from_unix_date(epoch_day.try_cast("int")),
    )


def is_four_digit_year(year: ColumnLike) -> Column:
    """Return whether an integer is a four-digit year."""
    return column(year).between(1000, 9999)


def period_month_end(year_month: ColumnLike) -> Column:
    """Convert a YYYYMM integer to its month-end date, returning null for invalid input."""
    year_month = column(year_month)
    year = F.floor(year_month / 100).cast("int")
    month = year_month % 100
    return F.when(
        is_four_digit_year(year) & month.between(1, 12),
        F.last_day(F.make_date(year, month, F.lit(1))),
    )


def season_date(year: ColumnLike, season: ColumnLike) -> Column:
    """Return the 15th of a season's middle month, or null for an invalid season or year."""
    month = F.array_position(F.lit(list(SEASONS)), column(season)).cast("int")
    return F.when(
        is_four_digit_year(year) & (month > 0), F.make_date(year, month, F.lit(15))
    )


def week_end(day: ColumnLike) -> Column:
    """Return the last date of the Saturday-to-Friday week containing ``day``."""
    return F.next_day(F.date_sub(day, 1), "FRI")


def month_name(month: ColumnLike) -> Column:
    """Map a month number (1-12) to its abbreviation (Jan-Dec)."""
    return F.element_at(F.lit(list(MONTH_NAMES)), column(month))


def months_since(start_date: ColumnLike, day: ColumnLike) -> Column:
    """Return the number of average-length months from ``start_date`` to ``day``."""
    return F.datediff(day, start_date) / DAYS_PER_MONTH


def add_weekdays(day: ColumnLike, num_days: ColumnLike) -> Column:
    """Add ``num_days`` weekdays (Monday to Friday) to ``day``. ``num_days`` must be at least 1."""
    weekday = F.weekday(day)
    weekdays_since_monday = F.least(weekday, F.lit(4)) + column(num_days)
    weekend_days = 2 * F.floor(weekdays_since_monday / 5)
    return F.date_add(day, (weekdays_since_monday + weekend_days - weekday).cast("int"))


def encode_cyclical(prefix: str, value: ColumnLike, period: int) -> dict[str, Column]:
    """Encode a periodic value as ``<prefix>_sin`` and ``<prefix>_cos``, which stay continuous as it wraps around."""
    angle = column(value) * (2 * math.pi) / period
    return {
        f"{prefix}_sin": snap_to_zero(F.sin(angle)),
        f"{prefix}_cos": snap_to_zero(F.cos(angle)),
    }


def calendar_parts(day: ColumnLike) -> dict[str, Column]:
    """Extract the year, quarter, month, ISO week and weekday (Monday is 0) from a date."""
    return {
        "yr": F.year(day),
        "quarter_no": F.quarter(day),
        "month_no": F.month(day),
        "month_name": F.monthname(day),
        "iso_week": F.weekofyear(day),
        "weekday_no": F.weekday(day),
    }
