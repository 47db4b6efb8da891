"""Time conversions for epoch milliseconds and SAS day numbers.

Calendar parts follow the session zone, which jobs pin to UTC; the text forms
are computed from the epoch number alone and never depend on a zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Weekday numberings used by the different star variants.
WEEKDAY_MONDAY_0 = "monday0"   # Monday = 0 ... Sunday = 6
WEEKDAY_SUNDAY_0 = "sunday0"   # Sunday = 0 ... Saturday = 6
WEEKDAY_SUNDAY_1 = "sunday1"   # Sunday = 1 ... Saturday = 7


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ts: str | Column) -> Column:
    """Epoch milliseconds to a timestamp, fraction kept."""
    return F.timestamp_millis(_col(ts))


def epoch_ms_to_second(ts: str | Column) -> Column:
    """Epoch milliseconds to a timestamp of whole seconds (integer division)."""
    return F.timestamp_seconds(F.floor(_col(ts) / 1000))


def epoch_seconds_text(ts: str | Column) -> Column:
    """Whole epoch seconds of epoch milliseconds, as decimal text."""
    return F.floor(_col(ts) / 1000).cast("string")


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(_col(ts) / MS_PER_DAY).cast("int"))


def datetime_text(ts: str | Column, tz: str = "UTC") -> Column:
    """Date-time text: 'yyyy-MM-dd HH:mm:ss', then '.mmm000' unless the milliseconds are 0.

    In UTC (the default) the text is computed from the epoch number alone,
    so no session or machine zone can change it.  Another zone renders the
    wall-clock time there.
    """
    col = _col(ts)
    if tz.upper() != "UTC":
        local = F.from_utc_timestamp(F.timestamp_millis(col), tz)
        base = F.date_format(local, "yyyy-MM-dd HH:mm:ss")
        millis = F.pmod(col, F.lit(1000))
        return F.when(col.isNull(), F.lit(None)).when(millis == 0, base).otherwise(
            F.concat(base, F.format_string(".%03d000", millis)))
    ms_of_day = F.pmod(col, F.lit(MS_PER_DAY))
    millis = F.pmod(col, F.lit(1000))
    base = F.format_string(
        "%s %02d:%02d:%02d",
        utc_date(col).cast("string"),
        F.floor(ms_of_day / 3_600_000),
        F.floor(F.pmod(ms_of_day, F.lit(3_600_000)) / 60_000),
        F.floor(F.pmod(ms_of_day, F.lit(60_000)) / 1000),
    )
    return F.when(col.isNull(), F.lit(None)).when(
        millis == 0, base).otherwise(F.concat(base, F.format_string(".%03d000", millis)))


def sas_date(days: str | Column) -> Column:
    """Days since 1960-01-01 to a date; NULL, NaN and 0 give NULL."""
    col = _col(days)
    valid = col.isNotNull() & ~F.isnan(col) & (col != 0)
    return F.when(valid, F.date_add(F.lit("1960-01-01").cast("date"),
                                    F.floor(col).cast("int")))


def weekday(t: str | Column, numbering: str = WEEKDAY_MONDAY_0) -> Column:
    """Day of week in one of three numberings."""
    col = _col(t)
    if numbering == WEEKDAY_MONDAY_0:
        return F.weekday(col)
    if numbering == WEEKDAY_SUNDAY_0:
        return F.dayofweek(col) - 1
    if numbering == WEEKDAY_SUNDAY_1:
        return F.dayofweek(col)
    raise ValueError(f"unknown weekday numbering {numbering!r}")


def calendar_parts(t: str | Column, numbering: str = WEEKDAY_MONDAY_0,
                   names: tuple[str, ...] = ("hour", "day", "week", "month", "year", "weekday"),
                   with_hour: bool = True) -> list[Column]:
    """Hour, day of month, ISO week, month, calendar year and weekday of a time.

    The year stays the calendar year even where the ISO week belongs to the
    next one (2018-12-31 is week 1 of year 2018).
    """
    col = _col(t)
    parts = [F.dayofmonth(col), F.weekofyear(col), F.month(col), F.year(col),
             weekday(col, numbering)]
    if with_hour:
        parts = [F.hour(col)] + parts
    return [p.cast("int").alias(n) for p, n in zip(parts, names)]
