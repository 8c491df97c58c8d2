"""Access-log times as column expressions.

A log time is written ``dd/MMM/yyyy:HH:mm:ss`` (``23/May/2017:09:21:57``) with
the month as an English abbreviation in any case, followed by a UTC offset
such as ``+0800``. Parsing builds an ISO text from the parts and reads it with
an explicit ``Z`` zone, so results never depend on the session time zone;
the line's own offset is then applied in integer milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split()

LOG_TIME_SHAPE = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"
OFFSET_SHAPE = r"^[+-][0-9]{4}$"


def _month(text: Column) -> Column:
    """The month of a log time as ``01`` to ``12``, else null."""
    numbers = F.create_map(*[F.lit(x) for i, name in enumerate(MONTHS, 1) for x in (name, f"{i:02d}")])
    return F.try_element_at(numbers, F.upper(F.substring(text, 4, 3)))


def wall_clock_utc(text: Column) -> Column:
    """The log time's wall clock read as UTC; null when the date does not exist.

    A cast reads ISO text faster than a date pattern does.
    """
    iso = F.concat(F.substring(text, 8, 4), F.lit("-"), _month(text), F.lit("-"), F.substring(text, 1, 2),
                   F.lit(" "), F.substring(text, 13, 8), F.lit("Z"))
    return F.when(text.rlike(LOG_TIME_SHAPE), iso).try_cast("timestamp")


def is_valid_log_time(text: Column) -> Column:
    """True for a two-digit day, an English month and an existing calendar date."""
    return F.coalesce(wall_clock_utc(text).isNotNull(), F.lit(False))


def offset_minutes(offset: Column) -> Column:
    """Minutes east of UTC for ``[+-]HHMM``; 0 (UTC) for anything else."""
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = (F.substring(offset, 2, 2).cast("int") * 60 + F.substring(offset, 4, 2).cast("int"))
    return F.when(F.coalesce(offset.rlike(OFFSET_SHAPE), F.lit(False)), sign * minutes) \
        .otherwise(F.lit(0))


def epoch_millis(text: Column, offset: Column) -> Column:
    """Milliseconds since 1970 UTC of a log time written in the given offset."""
    return F.unix_millis(wall_clock_utc(text)) - offset_minutes(offset).cast("bigint") * 60000


def event_time(text: Column, offset: Column) -> Column:
    """The UTC instant of a log time written in the given offset."""
    return F.timestamp_millis(epoch_millis(text, offset))


def compact_time(text: Column) -> Column:
    """The wall clock as ``yyyyMMddHHmmss``, unchanged by the offset."""
    return F.concat(F.substring(text, 8, 4), _month(text), F.substring(text, 1, 2), F.substring(text, 13, 2),
                    F.substring(text, 16, 2), F.substring(text, 19, 2))
