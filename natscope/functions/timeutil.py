"""Time-zone-explicit date and time expressions.

Spark's ``year``, ``hour`` and ``to_date`` read a timestamp in the *session*
time zone. Flow stores and reports need a fixed zone ``tz`` whatever the
session says, so these helpers shift instants with ``from_utc_timestamp`` /
``to_utc_timestamp`` (which treat their input as a UTC wall clock and are
therefore session independent) and do calendar arithmetic on whole numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natscope.functions.text import WHITESPACE_CLASS, strip_whitespace

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000

# English month abbreviations in calendar order, matched in any letter case.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec"]


def _wall_micros(ts: Column, tz: str) -> Column:
    """Microseconds since the epoch of the wall clock of ``ts`` in ``tz``."""
    return F.unix_micros(F.from_utc_timestamp(ts, tz))


def local_date(ts: Column, tz: str) -> Column:
    """Calendar date of an instant in ``tz``."""
    return F.date_from_unix_date(F.floor(_wall_micros(ts, tz) / MICROS_PER_DAY).cast("int"))


def local_hour(ts: Column, tz: str) -> Column:
    """Hour of the day (0-23) of an instant in ``tz``."""
    return F.pmod(F.floor(_wall_micros(ts, tz) / MICROS_PER_HOUR), F.lit(24)).cast("int")


def hour_start(ts: Column, tz: str) -> Column:
    """The instant at which the ``tz`` hour containing ``ts`` began.

    The local minutes and seconds are taken off the instant itself, so both
    occurrences of a repeated hour keep their own start.
    """
    into_hour = F.pmod(_wall_micros(ts, tz), F.lit(MICROS_PER_HOUR))
    return F.timestamp_micros(F.unix_micros(ts) - into_hour)


def local_text(ts: Column, tz: str, date_pattern: str = "yyyy-MM-dd") -> Column:
    """``<date> HH:mm:ss`` of the wall clock of ``ts`` in ``tz``.

    The date part is a DateType formatted with ``date_pattern`` and the clock
    is built from whole numbers, so neither depends on the session zone.
    """
    wall = _wall_micros(ts, tz)
    day = F.date_from_unix_date(F.floor(wall / MICROS_PER_DAY).cast("int"))
    second_of_day = F.floor(F.pmod(wall, F.lit(MICROS_PER_DAY)) / 1_000_000).cast("int")
    clock = F.format_string(
        "%02d:%02d:%02d",
        F.floor(second_of_day / 3600).cast("int"),
        F.pmod(F.floor(second_of_day / 60), F.lit(60)).cast("int"),
        F.pmod(second_of_day, F.lit(60)),
    )
    return F.when(ts.isNotNull(), F.concat(F.date_format(day, date_pattern), F.lit(" "), clock))


def wall_to_instant(day: Column, seconds_of_day: Column, tz: str) -> Column:
    """Instant of the wall clock ``day + seconds_of_day`` read in ``tz``.

    In a repeated hour the earlier instant is taken; a skipped hour moves
    forward, as with a naive local time converted by the operating system.
    """
    wall_seconds = F.unix_date(day).cast("long") * 86400 + seconds_of_day.cast("long")
    return F.to_utc_timestamp(F.timestamp_seconds(wall_seconds), tz)


# A year-less syslog time: month word, day of one or two digits, HH:mm:ss.
_SYSLOG_TIME = rf"^[A-Za-z0-9_]{{3}}{WHITESPACE_CLASS}+[0-9]{{1,2}}{WHITESPACE_CLASS}+[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}\z"


def with_resolved_time(df: DataFrame, text_col: str, landed_col: str, out_col: str,
                       tz: str = "UTC") -> DataFrame:
    """Add ``out_col``: the full instant of the year-less syslog time in ``text_col``.

    The text must read ``Mon d HH:mm:ss`` once white space runs are collapsed
    (English month abbreviation in any case). The year is the landing year in
    ``tz``, minus one for a December line that landed in January. The result
    is NULL for an unknown month, an impossible date (Feb 29 in a common year,
    day 31 of a 30-day month), an hour above 23, or a minute or second above 59.

    The one regex test runs in a stage of its own; the fields are then cut out of the
    text by their places.
    """
    text = f"_{out_col}_text"
    shaped = df.withColumn(text, F.when(F.col(text_col).rlike(_SYSLOG_TIME), F.col(text_col)))
    months = F.create_map(
        *[x for i, m in enumerate(MONTH_ABBREVIATIONS) for x in (F.lit(m), F.lit(i + 1))]
    )
    stamp = F.col(text)
    month = F.try_element_at(months, F.lower(F.substring(stamp, 1, 3)))
    landed_day = local_date(F.col(landed_col), tz)
    year = F.year(landed_day) - F.when((month == 12) & (F.month(landed_day) == 1), 1).otherwise(0)
    day = strip_whitespace(F.substring(stamp, F.lit(4), F.length(stamp) - 11)).try_cast("int")
    hh, mm, ss = (F.substring(stamp, place, 2).try_cast("int") for place in (-8, -5, -2))
    wall = F.try_make_timestamp(year, month, day, hh, mm, F.when(ss <= 59, ss), F.lit("UTC"))
    return shaped.withColumn(out_col, F.to_utc_timestamp(wall, tz)).drop(text)


__all__ = [
    "WHITESPACE_CLASS",
    "local_date",
    "local_hour",
    "hour_start",
    "local_text",
    "wall_to_instant",
    "with_resolved_time",
]
