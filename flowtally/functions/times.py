"""UTC time arithmetic on epoch microseconds, so results are independent of the session time zone."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
# Allowed lateness: how long a window still accepts rows after it ends.
GRACE_PERIOD = timedelta(minutes=10)


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Return a timestamp literal. ``dt`` must be timezone-aware."""
    return F.timestamp_micros(F.lit(to_micros(dt - EPOCH)))


def shift_timestamp(ts: Column | str, delta: timedelta) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(delta))


def window_start(ts: Column | str, duration: timedelta) -> Column:
    """Return the start of the tumbling window of ``duration`` that contains ``ts``."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(to_micros(duration))))


def window_number(ts: Column | str, duration: timedelta) -> Column:
    """Return the index of the tumbling window that contains ``ts``, counted from the epoch; negative before 1970."""
    return F.call_function(
        "div", F.unix_micros(window_start(ts, duration)), F.lit(to_micros(duration))
    )


def utc_day(ts: Column | str) -> Column:
    return F.date_from_unix_date(window_number(ts, DAY).cast("int"))


def is_weekend(day: Column | str) -> Column:
    return F.weekday(day) >= 5


def is_late(
    ts_col: str, arrival_col: str, duration: timedelta, grace_period: timedelta
) -> Column:
    """Return whether a row arrived ``grace_period`` or more after the end of its event-time window."""
    return F.col(arrival_col) >= shift_timestamp(
        window_start(ts_col, duration), duration + grace_period
    )


def record_sort_key() -> Column:
    """Return a numeric sort key with the same ordering as ``(ts, record_id)``.

    ``min`` and ``max`` run as hash aggregates on a number, whereas on a struct they sort their whole input.
    """
    return _sort_key_base("ts") + F.col("record_id")


def record_id_from_sort_key(sort_key_col: str, ts_col: str) -> Column:
    """Extract the record ID from a :func:`record_sort_key` value, given its timestamp in ``ts_col``."""
    return (F.col(sort_key_col) - _sort_key_base(ts_col)).cast("long")


def _sort_key_base(ts_col: str) -> Column:
    return F.unix_micros(ts_col).cast("decimal(19,0)") * F.lit(str(2**64)).cast(
        "decimal(20,0)"
    )
