"""Date parsing, date ranges and date filters for jobs."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furlong.operators.bounded import collect_bounded

# Number of days from year 1 to year 9999, an upper bound on the number of distinct dates.
MAX_CALENDAR_DAYS = date.max.toordinal()

_RELATIVE_DAY_OFFSETS = {"yesterday": -1, "today": 0, "tomorrow": 1}


def parse_day(text: str, today: date) -> date:
    """Parse a relative date such as ``yesterday``, or ddMMyyyy or ddMMyy (current century) with optional slashes."""
    if text in _RELATIVE_DAY_OFFSETS:
        return today + timedelta(_RELATIVE_DAY_OFFSETS[text])
    match = re.fullmatch(
        r"([0-9]{2})([0-9]{2})([0-9]{2})?([0-9]{2})", text.replace("/", "")
    )
    if match is None:
        raise ValueError(
            f"{text!r} is not a day such as 31012024, 310124 or 31/01/2024"
        )
    day, month, century, year = match.groups(default=str(today.year // 100))
    return date(int(century + year), int(month), int(day))


def day_range(
    start: date,
    end: date | None = None,
    count: int | None = None,
    step: int = 1,
    today: date | None = None,
) -> list[date]:
    """Return every ``step``-th date from ``start`` (inclusive) to ``end`` (exclusive).

    ``end`` defaults to ``count`` days after ``start``, or to yesterday if there is no ``count``. Starting
    today or yesterday therefore gives an empty range unless ``end`` or ``count`` is set.
    """
    if step < 1:
        raise ValueError("the step must be at least one day")
    if end is None:
        end = (
            start + timedelta(count)
            if count is not None
            else (today or date.today()) - timedelta(1)
        )
    return [start + timedelta(offset) for offset in range(0, (end - start).days, step)]


def get_date_span(df: DataFrame) -> list[date]:
    """Return every date from the minimum to the maximum ``race_date``, inclusive."""
    min_date, max_date = df.agg(F.min("race_date"), F.max("race_date")).first()
    return (
        []
        if min_date is None
        else day_range(min_date, count=(max_date - min_date).days + 1)
    )


def get_distinct_dates(df: DataFrame) -> list[date]:
    """Return the distinct ``race_date`` values in ascending order."""
    return sorted(
        day
        for (day,) in collect_bounded(
            df.select("race_date").distinct(), MAX_CALENDAR_DAYS, "days"
        )
    )


def filter_by_days(
    df: DataFrame, days: Sequence[date] | None, date_col: str = "race_date"
) -> DataFrame:
    """Filter to the given days with a predicate that is pushed down to the file scan; None keeps all rows."""
    if days is None:
        return df
    if not days:
        return df.limit(0)
    df = df.filter(F.col(date_col).between(min(days), max(days)))
    if len(set(days)) > (max(days) - min(days)).days:
        return df
    return df.filter(F.col(date_col).isin(list(days)))
