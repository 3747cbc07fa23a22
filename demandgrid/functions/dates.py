"""Date and week-label column functions.

A week label is ``Semana_<ISO week>_<year>`` with no zero padding. Two year rules
exist: ``"calendar"`` pairs the ISO week with the calendar year of the day (the
labelling the demand samples have always used, so 2024-12-30 is ``Semana_1_2024``
and joins the first days of January 2024), and ``"iso"`` pairs it with the ISO
week-year (true weeks). The Spark expression and the Python label list below must
agree, because a pivot drops values missing from its label list.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandgrid.model import Period

WEEK_YEARS = ("calendar", "iso")
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _check_week_year(week_year: str) -> None:
    if week_year not in WEEK_YEARS:
        raise ValueError(f"week_year must be one of {WEEK_YEARS}, got {week_year!r}")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: Column | str) -> Column:
    """Strict ``yyyy-MM-dd`` text to date; null for anything else (``2024-02-30`` too)."""
    t = F.trim(col_of(text))
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def format_date(day: Column | str) -> Column:
    """Date to zero-padded ISO text, the name a daily matrix column carries."""
    return F.date_format(col_of(day), "yyyy-MM-dd")


def iso_week(day: Column | str) -> Column:
    """ISO 8601 week number: weeks start on Monday, week 1 holds the first Thursday."""
    return F.weekofyear(col_of(day))


def iso_week_year(day: Column | str) -> Column:
    return F.extract(F.lit("YEAROFWEEK"), col_of(day))


def calendar_year(day: Column | str) -> Column:
    return F.year(col_of(day))


def week_label(day: Column | str, week_year: str = "calendar") -> Column:
    """``Semana_<ISO week>_<year>`` for a date column."""
    _check_week_year(week_year)
    d = col_of(day)
    year = calendar_year(d) if week_year == "calendar" else iso_week_year(d)
    return F.concat(F.lit("Semana_"), iso_week(d).cast("string"), F.lit("_"), year.cast("string"))


def label_of(day: date, week_year: str = "calendar") -> str:
    """Python twin of :func:`week_label` for one date."""
    _check_week_year(week_year)
    iso_year, week, _ = day.isocalendar()
    year = day.year if week_year == "calendar" else iso_year
    return f"Semana_{week}_{year}"


def period_labels(period: Period, week_year: str = "calendar") -> list[str]:
    """The week labels of a period in order of their first day.

    Depends only on the period, so it is computed on the driver without a job; its
    length is bounded by the number of weeks in the period.
    """
    labels: list[str] = []
    seen: set[str] = set()
    for day in period.dates():
        label = label_of(day, week_year)
        if label not in seen:
            seen.add(label)
            labels.append(label)
    return labels


def label_conflict_days(period: Period) -> list[date]:
    """Days whose calendar-year label differs from the true ISO label."""
    return [d for d in period.dates() if label_of(d, "calendar") != label_of(d, "iso")]
