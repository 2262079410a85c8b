"""UTC timestamp arithmetic that is independent of the Spark session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def to_epoch_micros(dt: datetime) -> int:
    if dt.tzinfo is None:
        raise ValueError(f"{dt} names no time zone, so it is not an instant")
    return to_micros(dt - _EPOCH)


def timestamp_literal(dt: datetime) -> Column:
    return timestamp_micros(lit(to_epoch_micros(dt)))


def shift_timestamp(ts: Column | str, duration: timedelta) -> Column:
    return timestamp_micros(unix_micros(ts) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def floor_to_units(microseconds: Column, unit: timedelta) -> Column:
    """Floor-divide ``microseconds`` by ``unit`` using exact integer arithmetic."""
    unit_micros = lit(to_micros(unit))
    return call_function(
        "div", microseconds - pmod(microseconds, unit_micros), unit_micros
    )


def period_index(ts: Column | str, length: timedelta) -> Column:
    """Return the index of the period containing ``ts``, counted from the epoch."""
    return floor_to_units(unix_micros(ts), length)


def period_start(ts: Column | str, length: timedelta) -> Column:
    return timestamp_micros(period_index(ts, length) * to_micros(length))


def utc_date(ts: Column | str) -> Column:
    return date_from_unix_date(period_index(ts, DAY).cast("int"))
