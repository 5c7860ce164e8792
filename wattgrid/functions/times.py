"""Time helpers on TIMESTAMP_NTZ values in fixed standard time (UTC+1 all year).

Only expressions that do not depend on the session time zone are used: the wall-clock
parser builds timestamps from their parts, and the summer-time test converts between
two named zones explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_CLOCK = r"^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2})$"
SECOND_CLOCK = r"^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])$"

LOCAL_ZONE = "Europe/Madrid"


def parse_wall_clock(text: Column, with_seconds: Column) -> Column:
    """Parse 'yyyy/MM/dd HH:mm' (or with ':ss') into a timestamp, seconds dropped.

    One regular expression checks the shape; the parts then sit at fixed positions.
    Impossible dates and times (hour 24, February 30, minute 60) give null.
    """
    shape_ok = F.when(with_seconds, text.rlike(SECOND_CLOCK)).otherwise(text.rlike(MINUTE_CLOCK))

    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")

    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2),
                                  part(15, 2), F.lit(0))
    return F.when(F.coalesce(shape_ok, F.lit(False)), ts)


def to_standard_time(wall: Column, summer_flag: Column) -> Column:
    """Wall clock with a summer flag (1 = summer time) to standard time."""
    return F.when(summer_flag == 1, wall - F.expr("INTERVAL 1 HOUR")).otherwise(wall)


def summer_flag(dt: Column) -> Column:
    """1 when Madrid is on summer time at the UTC instant ``dt - 1 hour``, else 0."""
    utc = dt - F.expr("INTERVAL 1 HOUR")
    local = F.convert_timezone(F.lit("UTC"), F.lit(LOCAL_ZONE), utc)
    return (local != dt).cast("int")


def hour_of_week(ts: Column) -> Column:
    """0..167: weekday * 24 + hour."""
    return F.weekday(ts) * 24 + F.hour(ts)


def month_start(ts: Column) -> Column:
    return F.trunc(ts.cast("date"), "month")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00 of an NTZ value, read on its own clock.

    ``unix_timestamp`` takes TIMESTAMP_NTZ values as they are, independent of the
    session time zone.
    """
    return F.unix_timestamp(ts)


def format_minutes(ts: Column) -> Column:
    """'yyyy/MM/dd HH:mm' text of a timestamp, built from its parts."""
    return F.format_string("%04d/%02d/%02d %02d:%02d", F.year(ts), F.month(ts),
                           F.dayofmonth(ts), F.hour(ts), F.minute(ts))


def format_seconds(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a timestamp, built from its parts."""
    return F.format_string("%04d-%02d-%02d %02d:%02d:%02d", F.year(ts), F.month(ts),
                           F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                           F.floor(F.second(ts)).cast("int"))
