"""Jobs that repair and describe the stored weather table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import text as T
from paddock.operators import quality as Q
from paddock.operators.clean import nulls_last_asc, top_per_key
from paddock.operators.weather import (add_local_time as add_local_op,
                                       consolidate_weather as consolidate_op,
                                       dedupe_latest, fill_key_from_siblings as fill_op)
from paddock.session import prepare_session, work_path
from paddock.sources import landed
from paddock.sources.sinks import write_table
from paddock.sources.tables import WEATHER_COLUMNS, WEATHER_KEY, read_table


def add_local_time(spark: SparkSession, root: str) -> DataFrame:
    """Local time with offset and local hour of every keyed reading."""
    prepare_session(spark)
    wx = read_table(spark, root, "weather_log").where(
        F.col("circuit_id").isNotNull() & F.col("timestamp_utc").isNotNull())
    wx = wx.select("circuit_id", "timestamp_utc", "ingested_at")
    return add_local_op(spark, wx, read_table(spark, root, "circuits")).select(
        "circuit_id", "timestamp_utc", "ingested_at", "local_time", "local_hour")


def dedupe_latest_weather(spark: SparkSession, root: str) -> DataFrame:
    """The most recently ingested row per circuit and hour."""
    prepare_session(spark)
    wx = read_table(spark, root, "weather_log").select(
        "circuit_id", "timestamp_utc", "ingested_at", "temp_c", "humidity_pct", "source")
    return dedupe_latest(wx, WEATHER_KEY, "ingested_at")


def fill_key_from_siblings(spark: SparkSession, root: str) -> DataFrame:
    """Missing circuit ids filled from the unique sibling at the same hour."""
    prepare_session(spark)
    wx = read_table(spark, root, "weather_log")
    return fill_op(wx).select("timestamp_utc", "ingested_at", "circuit_id", "filled", "ambiguous")


def repaired_weather(spark: SparkSession, root: str) -> DataFrame:
    return consolidate_op(spark, read_table(spark, root, "weather_log"), read_table(spark, root, "circuits"))


def consolidate_weather(spark: SparkSession, root: str) -> DataFrame:
    """Repair the stored weather table into a new path.

    Profiles of the table before and after the repair are written beside
    it; the repaired table is returned as written.
    """
    prepare_session(spark)
    raw = read_table(spark, root, "weather_log")
    fixed = consolidate_op(spark, raw, read_table(spark, root, "circuits"))
    path = work_path(spark, "weather_consolidated")
    write_table(fixed, path)
    out = spark.read.parquet(path)
    before = Q.table_profile(raw, "before", WEATHER_KEY, "timestamp_utc", None)
    after = Q.table_profile(out, "after", WEATHER_KEY, "timestamp_utc", None)
    write_table(before.unionByName(after).coalesce(1), path + "_profile", fmt="json")
    return out


def top_null_columns(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` repaired weather columns with the most nulls."""
    prepare_session(spark)
    fixed = repaired_weather(spark, root)
    miss = Q.missingness(fixed, WEATHER_COLUMNS)
    return miss.orderBy(F.col("nulls").desc(), F.col("column").asc()).limit(k).select("column", "nulls")


QUARANTINE_COLUMNS = ["circuit_id", "timestamp_utc", "temp_c", "humidity_pct", "precip_mm",
                      "wind_speed_ms", "weather_main", "source", "ingested_at"]


def quarantine_split(wx: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable rows (first ingested per key) and rows with no circuit or time."""
    base = wx.select(*QUARANTINE_COLUMNS)
    bad = F.col("circuit_id").isNull() | (T.strip("circuit_id") == "") | F.col("timestamp_utc").isNull()
    quarantined = base.where(bad)
    usable = top_per_key(base.where(~bad), ["circuit_id", "timestamp_utc"],
                         nulls_last_asc("ingested_at"), largest=False)
    return usable, quarantined


def quarantine_weather(spark: SparkSession, root: str) -> DataFrame:
    """Write usable and quarantined weather rows separately and return both,
    tagged ``kept`` or ``quarantined``."""
    prepare_session(spark)
    usable, quarantined = quarantine_split(read_table(spark, root, "weather_log"))
    path = work_path(spark, "weather_quarantine")
    write_table(usable, path + "/kept")
    write_table(quarantined, path + "/quarantined")
    kept = spark.read.parquet(path + "/kept").select(F.lit("kept").alias("status"), *QUARANTINE_COLUMNS)
    held = spark.read.parquet(path + "/quarantined").select(
        F.lit("quarantined").alias("status"), *QUARANTINE_COLUMNS)
    return kept.unionByName(held)


def realign_weather_lines(spark: SparkSession, root: str) -> DataFrame:
    """A mixed-layout landed weather CSV as one typed 12-column table."""
    prepare_session(spark)
    return landed.realign_weather_lines(read_table(spark, root, "csv_lines"))


def malformed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of landed lap CSV files whose field count is not 14."""
    prepare_session(spark)
    return landed.malformed_lines(read_table(spark, root, "csv_lines"))


def lenient_lap_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed lap CSV lines parsed leniently."""
    prepare_session(spark)
    return landed.lenient_lap_lines(read_table(spark, root, "csv_lines"))


def hourly_payload_rows(spark: SparkSession, root: str) -> DataFrame:
    """One reading per hour entry of the landed hourly payloads."""
    prepare_session(spark)
    return landed.hourly_payload_rows(read_table(spark, root, "weather_payloads")).drop("anchor_utc")


def current_payload_rows(spark: SparkSession, root: str) -> DataFrame:
    """One reading per landed current-conditions payload."""
    prepare_session(spark)
    return landed.current_payload_rows(read_table(spark, root, "weather_payloads")).drop("anchor_utc")


# Reference SQL (DuckDB dialect, tables as views under their own names).

FILL_KEY_FROM_SIBLINGS_SQL = """
WITH c AS (
  SELECT timestamp_utc, count(DISTINCT circuit_id) AS n, min(circuit_id) AS only
  FROM weather_log WHERE circuit_id IS NOT NULL AND timestamp_utc IS NOT NULL GROUP BY timestamp_utc)
SELECT w.timestamp_utc, w.ingested_at, w.circuit_id,
       CASE WHEN w.circuit_id IS NULL AND w.timestamp_utc IS NOT NULL
            THEN CASE WHEN c.n = 1 THEN c.only END ELSE w.circuit_id END AS filled,
       coalesce(w.circuit_id IS NULL AND w.timestamp_utc IS NOT NULL AND c.n > 1, false) AS ambiguous
FROM weather_log w LEFT JOIN c ON w.timestamp_utc = c.timestamp_utc"""

MALFORMED_LINES_SQL = """
SELECT path, line_number, fields, "left"(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), 200) AS preview
FROM (SELECT path, line_number, line,
             CAST(length(line) - length(replace(line, ',', '')) + 1 AS INTEGER) AS fields
      FROM csv_lines WHERE suffix(path, 'laps.csv'))
WHERE fields <> 14"""

ADD_LOCAL_TIME_SQL = """
WITH zones AS (
  SELECT lower(regexp_replace(c.circuit_id, '^\\s+|\\s+$', '', 'g')) AS ck, max(z.name) AS zone
  FROM circuits c LEFT JOIN pg_timezone_names() z
    ON regexp_replace(c.timezone, '^\\s+|\\s+$', '', 'g') = z.name
  GROUP BY 1),
loc AS (
  SELECT w.circuit_id, w.timestamp_utc, w.ingested_at, z.zone,
         CASE WHEN z.zone IS NOT NULL THEN timezone(z.zone, w.timestamp_utc) END AS local_ts
  FROM weather_log w LEFT JOIN zones z ON lower(regexp_replace(w.circuit_id, '^\\s+|\\s+$', '', 'g')) = z.ck
  WHERE w.circuit_id IS NOT NULL AND w.timestamp_utc IS NOT NULL),
off AS (SELECT *, CAST(epoch(local_ts) - epoch(timestamp_utc) AS BIGINT) AS o FROM loc)
SELECT circuit_id, timestamp_utc, ingested_at,
       CASE WHEN local_ts IS NOT NULL THEN strftime(local_ts, '%Y-%m-%dT%H:%M:%S')
            || CASE WHEN o < 0 THEN '-' ELSE '+' END
            || lpad(CAST(abs(o) // 3600 AS VARCHAR), 2, '0') || ':'
            || lpad(CAST((abs(o) % 3600) // 60 AS VARCHAR), 2, '0') END AS local_time,
       CAST(hour(local_ts) AS INTEGER) AS local_hour
FROM off"""
