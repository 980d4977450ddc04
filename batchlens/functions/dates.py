"""Brew-date parsing.

Brew dates arrive as typed text.  After trimming white space, only
``YYYY-MM-DD`` optionally followed by a space or ``T`` and ``HH:MM:SS``
parses, and only when it names a real calendar date and time of day.
Day/month/year forms, ``0000-00-00``, empty text and words give NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchlens.functions.text import strip_space

# ISO date with an optional time of day, separated by a space or 'T'.
BREW_DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T]([0-9]{2}):([0-9]{2}):([0-9]{2}))?$"


def brew_timestamp(text: Column) -> Column:
    """Brew date text to TIMESTAMP_NTZ (local date-time); NULL if not a date.

    The cast alone takes more forms than the pattern.  It stands in one call,
    so that jobs which derive days and months from the result stay small
    enough for the JVM to compile.
    """
    t = strip_space(text)
    return F.when(t.rlike(BREW_DATE_PATTERN), t.substr(1, 19).try_cast("timestamp_ntz"))


def brew_day(ts: Column) -> Column:
    """Calendar day of a brew timestamp."""
    return F.to_date(ts)


def month_start(day_or_ts: Column) -> Column:
    """First day of the calendar month, as a DATE."""
    return F.trunc(F.to_date(day_or_ts), "month")


def brew_month(ts: Column) -> Column:
    return month_start(ts)
