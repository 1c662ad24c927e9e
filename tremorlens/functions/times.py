"""Time expressions: dump file names, epoch milliseconds, hour stamps, ISO text.

The session time zone is UTC (see ``tremorlens.session.use_utc``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hourly dump file names: 'pageviews-' YYYYMMDD '-' HH '0000.gz', anything may follow.
DUMP_NAME_PATTERN = r"^pageviews-[0-9]{8}-[0-9]{2}0000\.gz"


def dump_name_parts(name: Column) -> tuple[Column, Column, Column]:
    """(date, hour, valid) parsed from a dump file name.

    Valid names start with the pattern above, carry a real calendar date and
    an hour from 00 to 23.  Invalid names give NULL date and hour.
    """
    day = F.concat_ws("-", F.substring(name, 11, 4), F.substring(name, 15, 2), F.substring(name, 17, 2)).try_cast("date")
    hour = F.substring(name, 20, 2).try_cast("bigint")
    valid = F.coalesce(name.rlike(DUMP_NAME_PATTERN) & day.isNotNull() & hour.between(0, 23), F.lit(False))
    return (
        F.when(valid, day),
        F.when(valid, hour),
        valid,
    )


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds to a UTC timestamp; NULL or 0 gives NULL."""
    return F.timestamp_millis(F.nullif(ms.cast("bigint"), F.lit(0).cast("bigint")))


def hour_stamp_to_timestamp(stamp: Column) -> Column:
    """'YYYYMMDDHH' to the UTC start of that hour; anything else gives NULL."""
    parsed = F.try_to_timestamp(stamp, F.lit("yyyyMMddHH"))
    return F.when(stamp.rlike("^[0-9]{10}$"), parsed)


def hour_stamp(ts: Column) -> Column:
    """A timestamp as 'YYYYMMDDHH' text."""
    return F.date_format(ts, "yyyyMMddHH")


def hours_between(start: Column, end: Column) -> Column:
    """Elapsed whole hours from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("HOUR", start, end)


def iso_utc_text(ts: Column) -> Column:
    """ISO-8601 text 'YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00'; NULL stays NULL.

    The six-digit fraction is written only when the microseconds are not 0.
    """
    micros = F.pmod(F.unix_micros(ts), F.lit(1_000_000))
    fraction = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(
        F.lit("")
    )
    return F.when(
        ts.isNotNull(),
        F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss"), fraction, F.lit("+00:00")),
    )


def utc_timestamp(value) -> Column:
    """A timestamp literal; a naive datetime is read as UTC, not the machine's zone."""
    if isinstance(value, dt.datetime) and value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def timestamp_from_micros(micros: int) -> Column:
    """A timestamp literal from epoch microseconds (zone-independent)."""
    return F.timestamp_micros(F.lit(int(micros)))
