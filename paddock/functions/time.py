"""Instants, durations and zoned local times as column expressions."""

from __future__ import annotations

import zoneinfo

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(c: str | Column) -> Column:
    """Microseconds since the epoch of a timestamp."""
    return F.unix_micros(_col(c))


def from_micros(c: Column) -> Column:
    return F.timestamp_micros(c)


def duration_seconds(c: str | Column) -> Column:
    """Seconds of a duration written like ``0 days 00:01:32.512000``.

    Plain numbers are read as seconds; anything else gives null.
    """
    s = F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))
    # One pattern says whether the text is a duration; then its parts stand between known marks, which are quick to find.
    pattern = r"^(?:-?\d+ days? )?\d+:\d{2}:\d{2}(?:\.\d+)?$"
    before = F.substring_index(s, ":", 1)
    days = F.when(before.contains(" "), F.substring_index(before, " ", 1))
    hours = F.substring_index(before, " ", -1)
    mins = F.substring_index(F.substring_index(s, ":", 2), ":", -1)
    secs = F.substring_index(s, ":", -1)
    parsed = (F.coalesce(days.try_cast("double"), F.lit(0.0)) * 86400.0
              + hours.try_cast("double") * 3600.0
              + mins.try_cast("double") * 60.0
              + secs.try_cast("double"))
    plain = s.try_cast("double")
    return F.when(s.rlike(pattern), parsed).otherwise(
        F.when(~F.isnan(plain), plain))


def parse_instant(c: str | Column) -> Column:
    """ISO text to a UTC instant; text without an offset is read as UTC."""
    s = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    s = F.regexp_replace(s, " ", "T")
    return F.coalesce(
        F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS][.SSS][XXX][X]")),
        F.try_to_timestamp(s))


def valid_zones(spark: SparkSession) -> DataFrame:
    """The IANA region zone names known to the tz database (about 600).

    Circuit zones are semi-joined against this bounded list before any
    conversion, so an unknown zone yields null instead of failing the job.
    """
    names = sorted(zoneinfo.available_timezones())
    return spark.createDataFrame([(n,) for n in names], "zone string")


def local_time_text(ts: str | Column, zone: str | Column) -> Column:
    """ISO local time with its UTC offset, ``YYYY-MM-DDTHH:MM:SS+HH:MM``.

    The offset is computed from local minus UTC, so daylight saving is
    honoured; ``zone`` must already be a valid zone or null.
    """
    t = _col(ts)
    local = F.from_utc_timestamp(t, _col(zone))
    offset = F.unix_seconds(local) - F.unix_seconds(t)
    sign = F.when(offset < 0, F.lit("-")).otherwise(F.lit("+"))
    a = F.abs(offset)
    hh = F.lpad((a / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(((a % 3600) / 60).cast("int").cast("string"), 2, "0")
    text = F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), sign, hh, F.lit(":"), mm)
    return F.when(t.isNotNull() & _col(zone).isNotNull(), text)


def local_hour(ts: str | Column, zone: str | Column) -> Column:
    return F.hour(F.from_utc_timestamp(_col(ts), _col(zone)))


def iso_utc_seconds(c: str | Column) -> Column:
    """ISO text of an instant to whole seconds with a ``+00:00`` offset."""
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ssxxx")


def iso_utc_micros(c: str | Column) -> Column:
    return F.date_format(_col(c), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")
