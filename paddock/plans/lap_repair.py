"""Repair of the stored lap table: one spelling, known session starts, one row per lap."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import text as T
from paddock.operators.quality import table_profile
from paddock.operators.temporal import unpivot_schedule
from paddock.session import prepare_session, work_path
from paddock.sources.sinks import write_table
from paddock.sources.tables import LAP_COLUMNS, LAP_KEY, read_table

SESSION_KEY = ["year", "gp_name", "session"]
MISSING = ("", "none", "nan")


def known(text: Column) -> Column:
    """Text, or null where it only says that a value is missing."""
    return F.when(~F.lower(text).isin(*MISSING), text)


def repair_laps(laps: DataFrame, schedule: DataFrame) -> DataFrame:
    """Stored laps under the scheduled spelling of their event, one row per lap.

    A missing session start is taken from other laps of the session, else from
    the schedule.  Of rows for one lap the fastest stays, then the earliest,
    then the one with the lowest other values.  Nothing else is dropped, and
    repairing the result again changes nothing.
    """
    events = schedule.select(F.col("year").alias("_year"), T.strip("EventName").alias("_event")).groupBy(
        "_year", F.lower("_event").alias("_key")).agg(F.min("_event").alias("_event"))

    def spelled(rows: DataFrame) -> DataFrame:
        same = (F.col("year") == F.col("_year")) & (T.norm_key("gp_name") == F.col("_key"))
        return (rows.join(events, same, "left").withColumn("gp_name", F.coalesce("_event", T.strip("gp_name")))
                .withColumn("session", T.audit_session("session")).drop("_year", "_key", "_event"))

    time = F.col("lap_time_s")
    fixed = spelled(laps.select(*LAP_COLUMNS)).withColumns({
        "compound_code": known(F.upper(T.strip("compound_code"))),
        "track_status": known(F.regexp_replace(T.strip("track_status"), r"(\s*\.0)+$", "")),
        "lap_time_s": F.when(~F.isnan(time), time)})
    starts = (fixed.select(*SESSION_KEY, F.col("timestamp_utc").alias("stored"), F.lit(None).cast("timestamp").alias("planned"))
              .union(spelled(unpivot_schedule(schedule)).select(*SESSION_KEY, F.lit(None).cast("timestamp"), "start_utc"))
              .groupBy(*SESSION_KEY).agg(F.coalesce(F.min("stored"), F.min("planned")).alias("start")))
    fixed = fixed.join(starts, SESSION_KEY, "left").withColumn("timestamp_utc", F.coalesce("timestamp_utc", "start"))
    rest = [c for c in LAP_COLUMNS if c not in LAP_KEY]
    order = ["lap_time_s", "timestamp_utc", *[c for c in rest if c not in ("lap_time_s", "timestamp_utc")]]
    nulls_last = F.struct(*[part for i, c in enumerate(order) for part in (F.col(c).isNull().alias(f"n{i}"), F.col(c).alias(f"v{i}"))])
    return fixed.groupBy(*LAP_KEY).agg(F.min_by(F.struct(*rest), nulls_last).alias("row")).select(*LAP_KEY, "row.*").select(*LAP_COLUMNS)


def consolidate_laps(spark: SparkSession, root: str) -> DataFrame:
    """Repair the stored lap table into a new path, with profiles of both tables beside it."""
    prepare_session(spark)
    laps = read_table(spark, root, "laps")
    path = work_path(spark, "laps_consolidated")
    write_table(repair_laps(laps, read_table(spark, root, "schedule")), path)
    out = spark.read.parquet(path)
    profiles = [table_profile(t, name, LAP_KEY, "timestamp_utc", SESSION_KEY) for t, name in ((laps, "before"), (out, "after"))]
    write_table(profiles[0].unionByName(profiles[1]).coalesce(1), path + "_profile", fmt="json")
    return out
