"""Time expressions on epoch values, so results never depend on the
session time zone: every bucket, hour and date is taken in UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000
HOUR = dt.timedelta(hours=1)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_start(ts) -> Column:
    """The timestamp floored to its UTC hour."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(MICROS_PER_HOUR)))


def utc_hour(ts) -> Column:
    """Hour of day, 0-23, in UTC."""
    us = F.unix_micros(_col(ts))
    return F.pmod(F.floor(us / MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_date(ts) -> Column:
    """Calendar date in UTC."""
    us = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(us / MICROS_PER_DAY).cast("int"))


def utc_day_of_month(ts) -> Column:
    return F.dayofmonth(utc_date(ts))


def hour_label(ts) -> Column:
    """Unpadded 24-hour label such as ``9:00``; midnight is ``0:00``."""
    return F.concat(utc_hour(ts).cast("string"), F.lit(":00"))


def epoch_millis_to_ts(ms) -> Column:
    return F.timestamp_millis(_col(ms))


def to_utc(value) -> dt.datetime:
    """Parse a timestamp argument (text or datetime) as a UTC instant."""
    if isinstance(value, dt.datetime):
        stamp = value
    else:
        text = str(value).strip().replace("T", " ")
        if text.endswith("Z"):
            text = text[:-1]
        stamp = dt.datetime.fromisoformat(text)
    if stamp.tzinfo is None:
        return stamp.replace(tzinfo=dt.timezone.utc)
    return stamp.astimezone(dt.timezone.utc)


def floor_hour(value) -> dt.datetime:
    stamp = to_utc(value)
    return stamp.replace(minute=0, second=0, microsecond=0)


def ts_lit(value) -> Column:
    """A UTC instant as a TIMESTAMP literal."""
    return F.lit(to_utc(value)).cast("timestamp")
