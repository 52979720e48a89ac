"""Date parsing and formatting."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year-month-day with a four-digit year and one- or two-digit month and day.
DAY_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(c: Column | str) -> Column:
    """Read year-month-day text as a DATE; zero padding is optional.

    ``2021-3-7`` and ``2021-03-07`` both give 2021-03-07.  Text that is not
    in that shape, or that names no calendar day (``2020-02-30``), gives
    null instead of an error, so a bad row can be routed to quarantine.
    """
    c = _col(c)
    return F.when(c.rlike(DAY_TEXT_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def day_spellings(day: _dt.date | str) -> list[str]:
    """The texts, at most four, that :func:`parse_day` reads as ``day``."""
    year, month, number = str(day)[:10].split("-")
    months, numbers = ([str(int(x)), f"{int(x):02}"] for x in (month, number))
    return sorted({f"{int(year):04}-{m}-{n}" for m in months for n in numbers})


def day_text_problem(c: Column | str) -> Column:
    """Why a date text cannot be used: 'missing date', 'bad date' or null."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("missing date"))
        .when(parse_day(c).isNull(), F.lit("bad date"))
    )


def to_day(c: Column | str) -> Column:
    """Drop the time of day from a timestamp."""
    return F.to_date(_col(c))


def shift_days(c: Column | str, n: int | Column) -> Column:
    """Add (or, with a negative ``n``, subtract) calendar days."""
    return F.date_add(_col(c), n if isinstance(n, Column) else F.lit(n))


def format_date(c: Column | str, pattern: str = "dd/MM/yyyy") -> Column:
    """Render a date as text, by default day/month/year."""
    return F.date_format(_col(c), pattern)
