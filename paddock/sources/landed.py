"""Landed files: CSV lines and weather API payloads, parsed as columns.

Landed CSV files arrive as ``(path, line_number, line)`` rows, so a
malformed line is a value to inspect rather than a reader error.  Payload
bodies are JSON text parsed with ``from_json`` against fixed schemas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions import text as T
from paddock.functions import time as TM
from paddock.sources.tables import LAP_COLUMNS, WEATHER_COLUMNS

LAP_FIELDS = 14
WEATHER_FIELDS = 12
HOURLY_SOURCE = "openmeteo.historical"
CURRENT_SOURCE = "openweather.current"

_HOURLY_SCHEMA = ("struct<hourly: struct<time: array<string>, temperature_2m: array<string>, "
                  "relative_humidity_2m: array<string>, precipitation: array<string>, "
                  "wind_speed_10m: array<string>>>")
_CURRENT_SCHEMA = ("struct<main: struct<temp: string, humidity: string>, wind: struct<speed: string>, "
                   "rain: struct<`1h`: string>, weather: array<struct<main: string, description: string>>>")


def field_count(line: str | Column) -> Column:
    """Commas plus one; quotes are not interpreted."""
    c = F.col(line) if isinstance(line, str) else line
    return (F.length(c) - F.length(F.regexp_replace(c, ",", ""))) + 1


def malformed_lines(lines: DataFrame, suffix: str = "laps.csv", n_fields: int = LAP_FIELDS) -> DataFrame:
    """Lines whose field count is not ``n_fields``, with a 200-character
    preview of the stripped line."""
    f = lines.where(F.col("path").endswith(suffix)).withColumn("fields", field_count("line").cast("int"))
    return f.where(F.col("fields") != n_fields).select(
        "path", "line_number", "fields", F.substring(T.strip("line"), 1, 200).alias("preview"))


def _field(parts: Column, i: int, tokens=("", "nan", "None")) -> Column:
    """Field ``i`` (0-based) of a split line, stripped; missing tokens null."""
    return T.null_if_token(F.get(parts, i), tokens)


def lenient_lap_lines(lines: DataFrame, suffix: str = "laps.csv") -> DataFrame:
    """Lap CSV lines parsed leniently: the header and lines with too many
    fields are skipped, short lines are padded with nulls."""
    body = lines.where(F.col("path").endswith(suffix) & (F.col("line_number") > 1))
    body = body.where(field_count("line") <= LAP_FIELDS).withColumn("_p", F.split("line", ",", -1))
    p = F.col("_p")
    names = LAP_COLUMNS
    text = {n: _field(p, i, ("", "nan")) for i, n in enumerate(names)}
    ints = ("year", "stint_number", "tyre_age_laps", "lap_number")
    out = [F.col("path"), F.col("line_number")]
    for n in names:
        v = text[n]
        if n in ints:
            v = T.parse_int(v)
        elif n == "lap_time_s":
            v = T.parse_double(v)
        elif n == "is_pb":
            v = F.when(v == "True", F.lit(True)).when(v == "False", F.lit(False))
        elif n == "timestamp_utc":
            v = TM.parse_instant(v)
        out.append(v.alias(n))
    return body.select(*out)


def realign_weather_lines(lines: DataFrame, suffix: str = "weather_conditions.csv") -> DataFrame:
    """Mixed-layout weather CSV lines realigned to the 12 weather columns.

    Older lines lack the leading circuit column: when the first field
    starts like an ISO date-time, an empty circuit id is put in front.
    """
    body = lines.where(F.col("path").endswith(suffix) & (F.col("line_number") > 1)
                       & (T.strip("line") != ""))
    trimmed = F.regexp_replace(F.col("line"), ",$", "")
    parts = F.split(trimmed, ",", -1)
    legacy = F.get(parts, 0).rlike(r"^\s*\d{4}-\d{2}-\d{2}T")
    aligned = F.when(legacy, F.concat(F.array(F.lit("")), parts)).otherwise(parts)
    body = body.withColumn("_p", aligned)
    p = F.col("_p")
    out = [F.col("path"), F.col("line_number")]
    for i, n in enumerate(WEATHER_COLUMNS):
        v = _field(p, i)
        if n in ("timestamp_utc", "ingested_at"):
            v = TM.parse_instant(v)
        elif n == "local_hour":
            v = T.parse_int(v)
        elif n in ("temp_c", "humidity_pct", "precip_mm", "wind_speed_ms"):
            v = T.parse_double(v)
        out.append(v.alias(n))
    return body.select(*out)


def parses_as_json(body: str | Column) -> Column:
    """True when the text is one complete JSON value."""
    return T.json_value(body).isNotNull()


def accepted_payloads(payloads: DataFrame, source: str | None = None) -> DataFrame:
    """Payloads with HTTP 200 and a body that parses as JSON."""
    ok = (F.col("status") == 200) & parses_as_json("body")
    if source is not None:
        ok = ok & (F.col("source") == source)
    return payloads.where(ok)


def _measure(arr: str, n: Column) -> Column:
    a = F.col(f"_j.hourly.{arr}")
    return F.when(F.size(a) == n, F.expr(f"transform(_j.hourly.{arr}, x -> try_cast(x as double))"))


def hourly_payload_rows(payloads: DataFrame) -> DataFrame:
    """One reading per entry of each accepted hourly payload's time array.

    A measure array that is absent or not as long as the time array gives
    nulls for that measure; wind is km/h divided by 3.6.
    """
    acc = accepted_payloads(payloads, HOURLY_SOURCE).withColumn("_j", F.from_json("body", _HOURLY_SCHEMA))
    n = F.size(F.col("_j.hourly.time"))
    acc = acc.select("run_id", "circuit_id", "anchor_utc", "fetched_at", "_j",
                     _measure("temperature_2m", n).alias("_temp"),
                     _measure("relative_humidity_2m", n).alias("_hum"),
                     _measure("precipitation", n).alias("_pre"),
                     _measure("wind_speed_10m", n).alias("_wind"))
    rows = acc.select("*", F.posexplode(F.col("_j.hourly.time")).alias("pos", "_time"))
    return rows.select(
        "run_id", "circuit_id", "fetched_at", F.col("pos").cast("int").alias("pos"),
        TM.parse_instant("_time").alias("timestamp_utc"),
        T.finite(F.get("_temp", F.col("pos"))).alias("temp_c"),
        T.finite(F.get("_hum", F.col("pos"))).alias("humidity_pct"),
        T.finite(F.get("_pre", F.col("pos"))).alias("precip_mm"),
        (T.finite(F.get("_wind", F.col("pos"))) / 3.6).alias("wind_speed_ms"),
        "anchor_utc")


def current_payload_rows(payloads: DataFrame) -> DataFrame:
    """One reading per accepted current-conditions payload, stamped with
    the time it was fetched for.  Missing rain or wind counts as 0."""
    acc = accepted_payloads(payloads, CURRENT_SOURCE).withColumn("_j", F.from_json("body", _CURRENT_SCHEMA))
    first = F.get(F.col("_j.weather"), 0)
    return acc.select(
        "run_id", "circuit_id", "fetched_at", F.col("anchor_utc").alias("timestamp_utc"),
        T.parse_double(F.col("_j.main.temp")).alias("temp_c"),
        T.parse_double(F.col("_j.main.humidity")).alias("humidity_pct"),
        F.coalesce(T.parse_double(F.col("_j.rain.`1h`")), F.lit(0.0)).alias("precip_mm"),
        F.coalesce(T.parse_double(F.col("_j.wind.speed")), F.lit(0.0)).alias("wind_speed_ms"),
        first["main"].alias("weather_main"), first["description"].alias("weather_desc"),
        "anchor_utc")
