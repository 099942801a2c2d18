"""Ingest jobs: landed lap files and weather payloads to stored tables.

Each ingest is a batch job over everything landed: derive rows, reduce to
one row per natural key, drop keys already stored (an anti-join, so stored
rows win) and append the rest as a new batch folder.  Rerunning after an
append adds nothing.  The stream variants in ``paddock.streaming`` run the
same row logic per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import text as T
from paddock.functions import time as TM
from paddock.operators.clean import nulls_last_desc, top_per_key
from paddock.operators.weather import add_local_time
from paddock.plans.audit import joinability
from paddock.session import prepare_session, work_path
from paddock.sources import landed
from paddock.sources.sinks import append_new_rows, read_appended
from paddock.sources.tables import LAP_COLUMNS, LAP_KEY, WEATHER_COLUMNS, WEATHER_KEY, read_table

BEST_LAP_DELTA_S = 8.0
WINDOW_BEFORE_S = 2 * 3600
WINDOW_AFTER_S = 3600
LAP_SOURCE = "fastf1.laps"

# Key forms used to compare a new lap with a stored one.
LAP_KEY_FORMS = {"gp_name": T.norm_key, "session": T.audit_session}
WEATHER_KEY_FORMS = {"circuit_id": T.norm_key}


def timed_laps(raw: DataFrame) -> DataFrame:
    """Landed provider laps worth storing, repeated rows included.

    Pit laps go; within each archive file only laps at most 8 s slower than
    the file's fastest stay (all stay when the file has no time).
    """
    parts = F.split(F.col("archive_path"), "/")
    laps = raw.select(
        F.get(parts, 1).try_cast("int").alias("year"), F.get(parts, 2).alias("gp_name"),
        F.get(parts, 3).alias("session"), "archive_path",
        F.col("Driver").alias("driver"), F.col("Team").alias("team"),
        F.col("Stint").try_cast("int").alias("stint_number"), F.col("Compound").alias("compound_code"),
        F.col("TyreLife").try_cast("int").alias("tyre_age_laps"),
        F.col("LapNumber").try_cast("int").alias("lap_number"),
        TM.duration_seconds("LapTime").alias("lap_time_s"),
        F.col("TrackStatus").alias("track_status"), F.col("IsPersonalBest").alias("is_pb"),
        T.null_if_token("PitOutTime", ("",)).alias("_pit_out"),
        T.null_if_token("PitInTime", ("",)).alias("_pit_in"))
    laps = laps.where(F.col("_pit_out").isNull() & F.col("_pit_in").isNull()).drop("_pit_out", "_pit_in")
    best = laps.groupBy("archive_path").agg(F.min("lap_time_s").alias("_best"))
    return laps.join(best, "archive_path").where(
        F.col("_best").isNull() | (F.col("lap_time_s") <= F.col("_best") + BEST_LAP_DELTA_S)).drop("_best", "archive_path")


def raw_lap_rows(raw: DataFrame, schedule: DataFrame) -> DataFrame:
    """``timed_laps`` as stored-lap rows, one per key, each stamped with its session's scheduled start."""
    laps = timed_laps(raw)
    starts = (schedule_starts(schedule)
              .select(F.col("year").alias("_sy"), "_sg", "_ss", F.col("start_utc").alias("timestamp_utc")))
    cond = ((laps["year"] == starts["_sy"]) & (T.norm_key(laps["gp_name"]) == starts["_sg"])
            & (T.audit_session(laps["session"]) == starts["_ss"]))
    laps = laps.join(starts, cond, "left").drop("_sy", "_sg", "_ss")
    laps = laps.withColumn("source", F.lit(LAP_SOURCE)).select(*LAP_COLUMNS)
    keys = [f"_key_{k}" for k in LAP_KEY]
    keyed = laps.select("*", *[(LAP_KEY_FORMS[k](F.col(k)) if k in LAP_KEY_FORMS else F.col(k))
                               .alias(f"_key_{k}") for k in LAP_KEY])
    return top_per_key(keyed, keys, [F.col("timestamp_utc").isNotNull()]).select(*LAP_COLUMNS)


def schedule_starts(schedule: DataFrame) -> DataFrame:
    """Scheduled start per (year, event key, session key)."""
    from paddock.operators.temporal import unpivot_schedule
    u = unpivot_schedule(schedule)
    return (u.groupBy("year", T.norm_key("gp_name").alias("_sg"), T.audit_session("session").alias("_ss"))
            .agg(F.min("start_utc").alias("start_utc")))


def ingest_laps_into(spark: SparkSession, raw: DataFrame, schedule: DataFrame, stored: DataFrame,
                     target: str) -> DataFrame:
    """Append landed laps whose key is neither in ``stored`` nor already
    appended under ``target``; returns the rows appended by this run."""
    rows = raw_lap_rows(raw, schedule)
    already = stored.select(*LAP_COLUMNS).unionByName(read_appended(spark, target, rows.schema))
    return append_new_rows(spark, rows, already, LAP_KEY, target, LAP_KEY_FORMS)


def ingest_laps(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Landed provider laps neither stored nor appended under ``target`` (default: a new folder) before."""
    prepare_session(spark)
    return ingest_laps_into(spark, read_table(spark, root, "raw_laps"), read_table(spark, root, "schedule"),
                            read_table(spark, root, "laps"), target or work_path(spark, "laps_appended"))


def payload_weather_rows(spark: SparkSession, payloads: DataFrame, circuits: DataFrame) -> DataFrame:
    """Valid, in-window, localised readings from accepted payloads, before
    removing repeats (one row per hour entry or current payload), with the
    payload's ``run_id`` and ``fetched_at``."""
    hourly = landed.hourly_payload_rows(payloads).select(
        "run_id", "circuit_id", "fetched_at", "anchor_utc", "timestamp_utc", "temp_c", "humidity_pct",
        "precip_mm", "wind_speed_ms", F.lit(None).cast("string").alias("weather_main"),
        F.lit(None).cast("string").alias("weather_desc"), F.lit(landed.HOURLY_SOURCE).alias("source"))
    current = landed.current_payload_rows(payloads).select(
        "run_id", "circuit_id", "fetched_at", "anchor_utc",
        F.date_trunc("hour", "timestamp_utc").alias("timestamp_utc"), "temp_c", "humidity_pct",
        "precip_mm", "wind_speed_ms", "weather_main", "weather_desc",
        F.lit(landed.CURRENT_SOURCE).alias("source"))
    rows = hourly.unionByName(current)
    t, a = F.unix_micros("timestamp_utc"), F.unix_micros("anchor_utc")
    in_window = (t >= a - WINDOW_BEFORE_S * 1_000_000) & (t <= a + WINDOW_AFTER_S * 1_000_000)

    def ok(c: str, lo: float, hi: float) -> F.Column:
        return F.col(c).isNull() | F.col(c).between(lo, hi)

    valid = ok("temp_c", -60, 60) & ok("humidity_pct", 0, 100) & ok("wind_speed_ms", 0, 100)
    rows = rows.where(F.coalesce(in_window, F.lit(False)) & valid)
    rows = rows.withColumn("ingested_at", F.col("fetched_at"))
    return add_local_time(spark, rows, circuits)


def ingest_weather_into(spark: SparkSession, payloads: DataFrame, circuits: DataFrame,
                        stored: DataFrame, target: str) -> DataFrame:
    """Append readings whose key is not stored or already appended."""
    rows = payload_weather_rows(spark, payloads, circuits)
    one = top_per_key(rows.select(*WEATHER_COLUMNS), WEATHER_KEY, nulls_last_desc("ingested_at"))
    already = stored.select(*WEATHER_COLUMNS).unionByName(read_appended(spark, target, one.schema))
    return append_new_rows(spark, one, already, WEATHER_KEY, target, WEATHER_KEY_FORMS)


def ingest_weather(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Landed weather payloads to valid, localised readings, appended under ``target`` where they are new."""
    prepare_session(spark)
    return ingest_weather_into(spark, read_table(spark, root, "weather_payloads"),
                               read_table(spark, root, "circuits"), read_table(spark, root, "weather_log"),
                               target or work_path(spark, "weather_appended"))


def run_counters(payloads: DataFrame, rows: DataFrame) -> DataFrame:
    """Per run: time span, payload counts, sources and the quality of the
    readings derived from the run's payloads."""
    ok = (F.col("status") == 200) & landed.parses_as_json("body")
    runs = payloads.groupBy("run_id").agg(
        F.min("fetched_at").alias("started"), F.max("fetched_at").alias("ended"),
        F.count(F.lit(1)).alias("total"), F.count_if(ok).alias("successful"),
        F.sort_array(F.collect_set("source")).alias("sources"))
    complete = F.col("temp_c").isNotNull() & F.col("humidity_pct").isNotNull() & F.col("wind_speed_ms").isNotNull()
    per_run = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(complete).alias("_complete"),
        F.count_distinct("circuit_id", "timestamp_utc").alias("_keys"))
    j = runs.join(per_run, "run_id", "left")
    rows_n = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    return j.select(
        "run_id", "started", "ended", "total", "successful",
        (F.col("total") - F.col("successful")).alias("failed"), "sources", rows_n.alias("rows"),
        F.coalesce(F.try_divide(F.col("_complete"), F.col("rows")), F.lit(0.0)).alias("completeness"),
        F.coalesce(F.try_divide(F.col("_keys"), F.col("rows")), F.lit(0.0)).alias("consistency"))


def ingest_report(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """One row per collection run with its counters, row quality and the
    overall lap-weather joinability.

    Runs not yet in the log under ``target`` (default: a new one) are appended;
    returns the whole log.
    """
    prepare_session(spark)
    payloads = read_table(spark, root, "weather_payloads")
    circuits = read_table(spark, root, "circuits")
    rows = payload_weather_rows(spark, payloads, circuits)
    counters = run_counters(payloads, rows)
    j = joinability(read_table(spark, root, "laps"), read_table(spark, root, "weather_log"), circuits)
    report = counters.crossJoin(F.broadcast(j.select(F.col("rate").alias("joinability"))))
    path = target or work_path(spark, "run_log")
    append_new_rows(spark, report, read_appended(spark, path, report.schema), ["run_id"], path)
    return read_appended(spark, path, report.schema)
