"""Report clocks, period bounds and local wall-clock columns.

Period bounds are computed once on the driver from ``as_of`` and the report
zone and enter plans as timestamp literals, so that comparisons stay on the raw
column and reach the Parquet or JDBC scan as pushed filters.

Local times are wall-clock values (``timestamp_ntz``) in the report zone.
The conversion reads the session zone, so results do not depend on it.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

DEFAULT_TZ = "America/Sao_Paulo"
DEFAULT_AS_OF = "2024-02-14 20:30:00"

UTC = timezone.utc


def instant(value) -> datetime:
    """An aware UTC datetime from a datetime, a date or 'YYYY-MM-DD HH:MM:SS[.ffffff]'.

    Naive values are read as UTC.
    """
    if isinstance(value, str):
        value = datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    elif isinstance(value, date) and not isinstance(value, datetime):
        value = datetime.combine(value, time(0), UTC)
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def local_datetime(as_of, tz: str = DEFAULT_TZ) -> datetime:
    """Wall-clock datetime of ``as_of`` in ``tz`` (aware, in ``tz``)."""
    return instant(as_of).astimezone(ZoneInfo(tz))


def local_midnight(day: date, tz: str = DEFAULT_TZ) -> datetime:
    """The UTC instant of local midnight starting ``day``."""
    return datetime.combine(day, time(0), ZoneInfo(tz)).astimezone(UTC)


def at_local_time(day: date, wall: time, tz: str = DEFAULT_TZ) -> datetime:
    """The UTC instant of wall-clock ``wall`` on local ``day``."""
    return datetime.combine(day, wall, ZoneInfo(tz)).astimezone(UTC)


def day_start(as_of, tz: str = DEFAULT_TZ) -> datetime:
    """Start of as_of's local day, as a UTC instant."""
    return local_midnight(local_datetime(as_of, tz).date(), tz)


def month_start(as_of, tz: str = DEFAULT_TZ) -> datetime:
    """Start of as_of's local month, as a UTC instant."""
    return local_midnight(local_datetime(as_of, tz).date().replace(day=1), tz)


def end_of_local_day(day: date, tz: str = DEFAULT_TZ) -> datetime:
    """The last microsecond of local ``day``, as a UTC instant."""
    return local_midnight(day + timedelta(days=1), tz) - timedelta(microseconds=1)


def local_days(first: date, last: date) -> list[date]:
    """Every date from ``first`` to ``last``, inclusive."""
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def format_local(as_of, tz: str = DEFAULT_TZ, fmt: str = "%d/%m/%Y %H:%M:%S") -> str:
    """as_of rendered as local wall-clock text."""
    return local_datetime(as_of, tz).strftime(fmt)


def ts(value) -> Column:
    """A timestamp literal for an instant."""
    return F.lit(instant(value))


def _session_zone() -> str:
    spark = SparkSession.getActiveSession()
    zone = spark.conf.get("spark.sql.session.timeZone") if spark is not None else None
    return zone or "UTC"


UTC_ZONES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "UCT", "Etc/UCT", "Zulu", "Universal"}


def wall_of_shifted(shifted: Column) -> Column:
    """timestamp_ntz whose wall clock is the UTC rendering of a timestamp column.

    Under a UTC session this is a plain cast; otherwise the session zone is
    converted away first, so the result never depends on it.
    """
    zone = _session_zone()
    if zone in UTC_ZONES:
        return shifted.cast("timestamp_ntz")
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), shifted.cast("timestamp_ntz"))


def local_wall(col, tz: str = DEFAULT_TZ) -> Column:
    """Wall-clock time (timestamp_ntz) of an instant column in ``tz``.

    ``from_utc_timestamp`` shifts the instant by the zone's offset at that
    instant (independent of the session zone); the shifted value's UTC
    rendering is the local wall clock.
    """
    c = F.col(col) if isinstance(col, str) else col
    return wall_of_shifted(F.from_utc_timestamp(c, tz))


def local_date(col, tz: str = DEFAULT_TZ) -> Column:
    """Local calendar date of an instant column."""
    return F.to_date(local_wall(col, tz))


def trunc_wall(unit: str, wall) -> Column:
    """A wall-clock (timestamp_ntz) column truncated to 'minute', 'hour', 'day' or 'month'.

    Built field by field, so the result never passes through the session zone.
    """
    w = F.col(wall) if isinstance(wall, str) else wall
    zero = F.lit(0)
    if unit == "month":
        return F.make_timestamp_ntz(F.year(w), F.month(w), F.lit(1), zero, zero, zero)
    fields = {
        "day": (zero, zero),
        "hour": (F.hour(w), zero),
        "minute": (F.hour(w), F.minute(w)),
    }
    if unit not in fields:
        raise ValueError(f"unsupported unit {unit!r}")
    hours, minutes = fields[unit]
    return F.make_timestamp_ntz(F.year(w), F.month(w), F.dayofmonth(w), hours, minutes, zero)


def half_day_wall(wall) -> Column:
    """Start of the half-day (00:00 or 12:00) holding a wall-clock column."""
    w = F.col(wall) if isinstance(wall, str) else wall
    zero = F.lit(0)
    half = F.when(F.hour(w) >= 12, F.lit(12)).otherwise(zero)
    return F.make_timestamp_ntz(F.year(w), F.month(w), F.dayofmonth(w), half, zero, zero)


def local_trunc(unit: str, col, tz: str = DEFAULT_TZ) -> Column:
    """Local wall-clock time of an instant column truncated to ``unit``."""
    return trunc_wall(unit, local_wall(col, tz))


def local_half_day(col, tz: str = DEFAULT_TZ) -> Column:
    """Start of the local half-day (00:00 or 12:00) holding an instant."""
    return half_day_wall(local_wall(col, tz))


def max_instant(df, col: str) -> datetime | None:
    """The greatest instant of a column as an aware UTC datetime (None when empty).

    Read as epoch microseconds, so the Python process's own zone never matters.
    """
    micros = df.agg(F.max(F.unix_micros(F.col(col)))).first()[0]
    if micros is None:
        return None
    return datetime(1970, 1, 1, tzinfo=UTC) + timedelta(microseconds=int(micros))
