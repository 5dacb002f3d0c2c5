"""Time parsing that does not depend on the session time zone.

Order times are UTC wall clock text ``yyyy-MM-dd HH:mm:ss`` (a ``T`` is also
accepted between date and time).  Customer, rate and click times are ISO-8601
instants with an offset or ``Z``.  Both become ``timestamp_ntz`` values that
hold the UTC wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

ORDER_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall_clock(instant: Column | str) -> Column:
    """The UTC wall clock of an instant (``timestamp``) as ``timestamp_ntz``."""
    return _utc_from_micros(F.unix_micros(_col(instant)))


def _utc_from_micros(micros: Column) -> Column:
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def parse_order_time(text: Column | str) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss`` (or with ``T``) as UTC wall clock; null if unreadable."""
    spaced = F.regexp_replace(_col(text), r"^(\d{4}-\d{2}-\d{2})T", "$1 ")
    instant = F.try_to_timestamp(F.concat(spaced, F.lit("Z")), F.lit(ORDER_TIME_FORMAT + "X"))
    return utc_wall_clock(instant)


def parse_instant(text: Column | str) -> Column:
    """Read an ISO-8601 instant (offset or ``Z`` applied) as UTC wall clock; null if unreadable."""
    return utc_wall_clock(F.try_to_timestamp(_col(text)))


def format_order_time(ts_ntz: Column | str) -> Column:
    """Write a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(_col(ts_ntz), ORDER_TIME_FORMAT)


def received_second(received_at: Column | str) -> Column:
    """Broker receive time cut to the second, as UTC wall clock."""
    micros = F.unix_micros(_col(received_at))
    return _utc_from_micros(micros - F.pmod(micros, F.lit(1_000_000)))
