"""Streaming ingest jobs over landed tables.

Each job reads the files of its landed table as a stream until every file
present has been processed, and returns the table it has appended.  Name a
``target`` folder to resume: it holds the appended rows and the progress, so
the next run takes up only what has landed since.  Without one, each run
starts anew in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.session import prepare_session, work_path
from paddock.sources.sinks import read_appended
from paddock.sources.tables import LAP_COLUMNS, WEATHER_COLUMNS, read_table
from paddock.streaming.ingest import latest_weather, run_lap_stream, run_weather_stream

FILES = "*.parquet"


def landed_table(root: str, name: str) -> str:
    """Where a stream finds a table that is a single file or a folder; only as a pattern may it be a file."""
    return f"{root.rstrip('/')}/{{{name}}}.parquet"


def ingest_laps_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Landed provider laps read as a stream and appended once per key."""
    prepare_session(spark)
    base = target or work_path(spark, "laps_stream")
    laps = read_table(spark, root, "laps").select(*LAP_COLUMNS)
    run_lap_stream(spark, landed_table(root, "raw_laps"), FILES, read_table(spark, root, "schedule"),
                   laps, base + "/appended", base + "/checkpoint")
    return read_appended(spark, base + "/appended", laps.schema).select(
        "year", "gp_name", "session", "driver", "lap_number", "lap_time_s", "timestamp_utc")


def ingest_weather_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Landed weather payloads read as a stream; one reading per key, the
    latest fetched winning."""
    prepare_session(spark)
    base = target or work_path(spark, "weather_stream")
    log = read_table(spark, root, "weather_log").select(*WEATHER_COLUMNS)
    run_weather_stream(spark, landed_table(root, "weather_payloads"), FILES,
                       read_table(spark, root, "circuits"), log, base + "/appended", base + "/checkpoint")
    out = latest_weather(read_appended(spark, base + "/appended", log.schema))
    return out.select("circuit_id", "timestamp_utc", "temp_c", "humidity_pct", "precip_mm",
                      "wind_speed_ms", "source")
