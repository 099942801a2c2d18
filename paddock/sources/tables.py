"""Stored tables, read as Parquet with their declared schemas."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column lists of the stored tables, in their stored order.
LAP_COLUMNS = [
    "year", "gp_name", "session", "driver", "team", "stint_number",
    "compound_code", "tyre_age_laps", "lap_number", "lap_time_s",
    "track_status", "is_pb", "timestamp_utc", "source",
]
LAP_KEY = ["year", "gp_name", "session", "driver", "lap_number"]

WEATHER_COLUMNS = [
    "circuit_id", "timestamp_utc", "local_time", "local_hour", "temp_c",
    "humidity_pct", "precip_mm", "wind_speed_ms", "weather_main",
    "weather_desc", "source", "ingested_at",
]
WEATHER_KEY = ["circuit_id", "timestamp_utc"]
WEATHER_MEASURES = ["temp_c", "humidity_pct", "precip_mm", "wind_speed_ms"]

FEATURE_COLUMNS = [
    "length_km", "downforce", "traction", "tyre_stress", "asphalt_grip",
    "asphalt_abrasion", "track_evolution",
]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


# Other headers under which lap files carry a column, in order of preference.  Case does not matter.
LAP_HEADERS = {
    "year": ["season"],
    "gp_name": ["grand_prix", "GrandPrix", "race_name", "raceName", "event_name", "gp",
                "circuit_name", "event", "race", "venue", "circuit", "circuit_id"],
    "session": ["session_name", "sessionType", "session_type", "session_code", "type", "sessionid"],
    "lap_time_s": ["laptime_s", "time_s"],
    "timestamp_utc": ["ts_utc", "TimestampUTC"],
}


# Headers above that are used only where no other one is there, since they may name something else.
STAND_INS = {"circuit_id", "circuit_name", "circuit", "venue", "type"}


def with_lap_headers(laps: DataFrame) -> DataFrame:
    """``laps`` with the columns of ``LAP_HEADERS`` under their stored names.

    Where several headers stand for one column, each row takes the first value
    that is there.  A year, event or session without any value counts as absent:
    the year then comes from the timestamp, and event and session get a
    placeholder so that laps can still be grouped.
    """
    present = {c.lower(): c for c in laps.columns}
    merged = {}
    for name, others in LAP_HEADERS.items():
        same = [present[h.lower()] for h in [name, *others] if h.lower() in present]
        same = [c for c in same if c.lower() not in STAND_INS] or same[:1]
        if same and same != [name]:
            one_type = len({laps.schema[c].dataType for c in same}) == 1
            merged[name] = F.coalesce(*[F.col(c) if one_type else F.col(c).cast("string") for c in same])
    laps = laps.withColumns(merged)
    found = {c.lower() for c in laps.columns}
    keys = [k for k in ("year", "gp_name", "session") if k in found]
    filled = [F.col(k).isNotNull() for k in keys]
    if keys and laps.where(reduce(and_, filled)).isEmpty():
        keys = [k for k, there in zip(keys, filled) if not laps.where(there).isEmpty()]
    if "year" not in keys and "timestamp_utc" in found:
        laps = laps.withColumn("year", F.year("timestamp_utc"))
    for name, unknown in (("gp_name", "UNKNOWN_GP"), ("session", "UNKNOWN_SESSION")):
        if name not in keys:
            laps = laps.withColumn(name, F.lit(unknown))
    return laps.withColumn("year", F.col("year").try_cast("int")) if "year" not in present else laps


def read_laps(spark: SparkSession, root: str) -> DataFrame:
    """The stored lap table, whichever headers it was written with."""
    return with_lap_headers(read_table(spark, root, "laps"))
