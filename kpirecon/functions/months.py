"""Month parsing and period labels as native column expressions."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# English month names, three-letter and full, lower case, with their numbers.
MONTH_NUMBERS = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
    "january": 1, "february": 2, "march": 3, "april": 4, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10, "november": 11, "december": 12,
}

_PERIOD_RE = re.compile(r"^[0-9]{4}(0[1-9]|1[0-2])$")


def _month_map() -> Column:
    return F.create_map(*[x for k, v in MONTH_NUMBERS.items() for x in (F.lit(k), F.lit(v))])


def month_number(name: Column) -> Column:
    """Month number for an English month name in any case, else NULL."""
    return F.try_element_at(_month_map(), F.lower(name))


def month_from_label(label: Column) -> Column:
    """First day of the month for labels like ``Oct-2024`` or ``OCTOBER-2024``.

    Any other shape, white space included, gives NULL.
    """
    pattern = r"^([A-Za-z]+)-([0-9]{4})\z"
    ok = label.rlike(pattern)
    month = month_number(F.regexp_extract(label, pattern, 1))
    year = F.regexp_extract(label, pattern, 2).cast("int")
    return F.when(ok & month.isNotNull(), F.make_date(year, month, F.lit(1)))


def month_from_name_and_year(month_name: Column, year_text: Column) -> Column:
    """First day of the month named by ``month_name`` in the year given by the
    first four characters of ``year_text``; NULL when either is unreadable."""
    year4 = F.substring(year_text, 1, 4)
    month = month_number(month_name)
    return F.when(
        year4.rlike(r"^[0-9]{4}\z") & month_name.rlike(r"^[A-Za-z]+\z") & month.isNotNull(),
        F.make_date(year4.cast("int"), month, F.lit(1)),
    )


def yyyymm(date_col: Column) -> Column:
    return F.date_format(date_col, "yyyyMM")


def month_index(date_col: Column) -> Column:
    """Months since year 0, so calendar-month distance is a subtraction."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def check_period(period: str) -> str:
    if not isinstance(period, str) or not _PERIOD_RE.match(period):
        raise ValueError(f"period must be a yyyyMM string, got {period!r}")
    return period


def period_start(period: str) -> _dt.date:
    check_period(period)
    return _dt.date(int(period[:4]), int(period[4:]), 1)


def period_before(as_of: _dt.date) -> str:
    """The reporting period of a run date: the calendar month before it."""
    first = as_of.replace(day=1)
    prev = first - _dt.timedelta(days=1)
    return f"{prev.year:04d}{prev.month:02d}"


def next_month(period: str) -> str:
    return f"{(period_start(period) + _dt.timedelta(days=31)):%Y%m}"


def months_before(period: str, n: int) -> list[str]:
    """The ``n`` calendar months before a yyyyMM period, latest first."""
    start = period_start(period)
    index = start.year * 12 + start.month - 1
    return [f"{(index - k) // 12:04d}{(index - k) % 12 + 1:02d}" for k in range(1, n + 1)]


def as_date(value) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def periods_frame(spark: SparkSession, periods: list[str]) -> DataFrame:
    """A small DataFrame of reporting periods with their first day and year."""
    rows = [(check_period(p),) for p in sorted(set(periods))]
    return with_period_columns(spark.createDataFrame(rows, "period string"))


def with_period_columns(df: DataFrame, col: str = "period") -> DataFrame:
    """Add ``period_start`` (date) and ``period_year`` (int) to a frame holding
    yyyyMM periods."""
    start = F.to_date(F.col(col), "yyyyMM")
    return df.withColumn("period_start", start).withColumn("period_year", F.year(start))


def period_labels(run_date: Column) -> list[Column]:
    """The reporting period of each run date and its label formats."""
    start = F.add_months(F.trunc(run_date, "MM"), -1)
    return [
        start.alias("period_start"),
        F.date_format(start, "MM").alias("mm"),
        F.date_format(start, "MMM").alias("mon"),
        F.date_format(start, "yyyy").alias("yyyy"),
        F.date_format(start, "yyyyMM").alias("yyyymm"),
        F.date_format(start, "MMyyyy").alias("mmyyyy"),
        F.date_format(start, "yyyy-MM").alias("yyyy_dash_mm"),
        F.date_format(start, "yyyy_MMM").alias("yyyy_mon"),
        F.date_format(start, "MMM-yyyy").alias("mon_yyyy"),
    ]


def yyyy_mon(period: Column) -> Column:
    """``202410`` -> ``2024_Oct``."""
    return F.date_format(F.to_date(period, "yyyyMM"), "yyyy_MMM")


def period_range(periods: DataFrame) -> tuple[_dt.date, _dt.date] | None:
    """January 1 of the earliest period's year and the first day of the
    latest period, from a periods frame (a few hundred rows at most), so the
    range can be written as literal filters that reach the Parquet reader."""
    row = periods.agg(F.min("period_start").alias("lo"), F.max("period_start").alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"].replace(month=1, day=1), row["hi"]
