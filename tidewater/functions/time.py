"""Time expressions: ISO-8601 event times, hours, weekday labels, archive names, commit instants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Weekday labels, Monday first, numbered so that they sort in week order.
DAY_NAMES = ("1. Mon", "2. Tue", "3. Wed", "4. Thu", "5. Fri", "6. Sat", "7. Sun")


def event_time(created_at: Column) -> Column:
    """Parse ISO-8601 text (``Z``, numeric offset, fractional seconds) to a timestamp; bad text gives null."""
    return created_at.try_cast("timestamp")


def event_date(created_at: Column) -> Column:
    """UTC day ``yyyy-MM-dd`` of an event time; null for a null or unreadable one."""
    return F.date_format(event_time(created_at), "yyyy-MM-dd")


def day_name(ts: Column) -> Column:
    """Weekday label ``1. Mon`` .. ``7. Sun`` of a timestamp in the session zone (UTC)."""
    labels = F.array(*[F.lit(d) for d in DAY_NAMES])
    return F.when(ts.isNotNull(), F.element_at(labels, F.weekday(ts) + 1))


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding a timestamp."""
    return F.date_trunc("hour", ts)


def archive_file_name(ts: Column) -> Column:
    """Hourly archive file name ``yyyy-MM-dd-H.json.gz``; the hour is not zero-padded."""
    return F.concat(F.date_format(ts, "yyyy-MM-dd-H"), F.lit(".json.gz"))


def commit_instant(when: dt.datetime) -> str:
    """Commit instant text ``yyyyMMddHHmmssSSS`` (UTC) of a Python datetime."""
    if when.tzinfo is not None:
        when = when.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return when.strftime("%Y%m%d%H%M%S") + f"{when.microsecond // 1000:03d}"


def to_utc(value: dt.datetime | str) -> dt.datetime:
    """A naive UTC datetime from an aware datetime, a naive UTC one or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def window_hours(now: dt.datetime | str, lag_hours: int = 3, hours: int = 24) -> tuple[dt.datetime, dt.datetime]:
    """The half-open span of ``hours`` whole UTC hours ending with the hour that holds ``now - lag``."""
    last = to_utc(now) - dt.timedelta(hours=lag_hours)
    last = last.replace(minute=0, second=0, microsecond=0)
    start = last - dt.timedelta(hours=hours - 1)
    return start, last + dt.timedelta(hours=1)


def utc_value(df, expr) -> dt.datetime | None:
    """Evaluate a one-row timestamp aggregate and return it as a naive UTC datetime.

    The value is formatted by Spark in the session zone (UTC) before it leaves
    the JVM, so the Python process's own time zone never shifts it.
    """
    text = df.agg(F.date_format(expr, "yyyy-MM-dd'T'HH:mm:ss.SSS")).first()[0]
    return None if text is None else dt.datetime.fromisoformat(text)


def ts_lit(value: dt.datetime | str) -> Column:
    """A timestamp literal for a UTC instant (naive datetimes and ISO text are read as UTC)."""
    return F.lit(to_utc(value).replace(tzinfo=dt.timezone.utc))
