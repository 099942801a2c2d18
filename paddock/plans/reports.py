"""Reports on the collectors' runs and on the weather of each session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import text as T
from paddock.functions.time import parse_instant
from paddock.operators.lookup import attach_circuit_contains
from paddock.session import prepare_session, work_path
from paddock.sources.sinks import write_table
from paddock.sources.tables import read_table

SESSION_KEY = ["year", "gp_name", "session"]
MEASURES = ["temp_c", "humidity_pct", "wind_speed_ms"]
MARGIN = "60 minutes"


def run_history_of(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The collection runs in the lines of run logs, and the lines that are not one complete JSON object."""
    parsed = log.withColumn("_run", T.json_value("line"))
    whole = F.coalesce(F.schema_of_variant("_run").startswith("OBJECT"), F.lit(False))

    def field(name: str, kind: str):
        return F.try_variant_get("_run", f"$.{name}", kind)

    seconds = (F.unix_micros("ended_utc") - F.unix_micros("started_utc")) / 1_000_000
    running = F.when(F.col("duration_s") > 0, F.col("duration_s"))
    runs = (parsed.where(whole).select(
        "path", F.col("line_number").cast("long").alias("line_number"),
        parse_instant(field("start_time", "string")).alias("started_utc"),
        parse_instant(field("end_time", "string")).alias("ended_utc"),
        field("total_requests", "bigint").alias("requests"), field("successful_requests", "bigint").alias("successful"),
        field("failed_requests", "bigint").alias("failed"), field("rows", "bigint").alias("rows"),
        field("apis_used", "array<string>").alias("sources"))
        .withColumn("duration_s", seconds)
        .withColumn("requests_per_s", F.col("requests") / running)
        .withColumn("rows_per_s", F.col("rows") / running))
    return runs.select("path", "line_number", "started_utc", "ended_utc", "duration_s", "requests", "successful", "failed",
                       "rows", "sources", "requests_per_s", "rows_per_s"), parsed.where(~whole).drop("_run")


def run_history(spark: SparkSession, root: str) -> DataFrame:
    """Requests, rows, duration and rates per collection run, to follow throughput over time.

    Empty and cut-off log lines are written to a table of their own beside
    the session's other outputs.
    """
    prepare_session(spark)
    runs, rejected = run_history_of(read_table(spark, root, "run_log"))
    write_table(rejected, work_path(spark, "run_log_rejected"))
    return runs


def session_weather(laps: DataFrame, circuits: DataFrame, weather: DataFrame) -> DataFrame:
    """Mean and range of the readings at the circuit of each practice session, an hour either side included."""
    sessions = (laps.withColumn("session", T.audit_session("session")).where(F.col("session").isin("FP1", "FP2", "FP3"))
                .groupBy(F.col("year").cast("int").alias("year"), "gp_name", "session")
                .agg(F.min("timestamp_utc").alias("start_utc"), F.max("timestamp_utc").alias("end_utc")))
    sessions = attach_circuit_contains(sessions, "gp_name", circuits)
    readings = (weather.where(F.col("circuit_id").isNotNull())
                .groupBy(T.norm_key("circuit_id").alias("_circuit"), F.col("timestamp_utc").alias("_at"))
                .agg(F.max_by(F.struct(*MEASURES), F.coalesce(F.unix_micros("ingested_at"), F.lit(-(1 << 62)))).alias("_r"))
                .select("_circuit", "_at", F.to_date("_at").alias("_day"), "_r.*"))
    # Days keep a circuit's sessions from meeting all of its readings.
    margin = F.expr(f"INTERVAL {MARGIN}")
    windows = (sessions.where("start_utc is not null and circuit_id is not null")
               .select(*SESSION_KEY, T.norm_key("circuit_id").alias("_circuit"), (F.col("start_utc") - margin).alias("_from"),
                       (F.col("end_utc") + margin).alias("_to"))
               .withColumn("_day", F.explode(F.sequence(F.to_date("_from"), F.to_date("_to")))))
    values = [f(T.finite(m)).alias(f"{m}_{name}") for m in MEASURES for name, f in (("mean", F.avg), ("min", F.min), ("max", F.max))]
    found = (windows.join(readings, ["_circuit", "_day"]).where(F.col("_at").between(F.col("_from"), F.col("_to")))
             .groupBy(*SESSION_KEY).agg(F.count("*").alias("readings"), *values))
    return sessions.join(found, SESSION_KEY, "left").select(
        *SESSION_KEY, "circuit_id", "start_utc", "end_utc", F.coalesce("readings", F.lit(0)).alias("readings"),
        *[f"{m}_{name}" for m in MEASURES for name in ("mean", "min", "max")])


def session_weather_summary(spark: SparkSession, root: str) -> DataFrame:
    """Temperature, humidity and wind of every practice session, for reporting."""
    prepare_session(spark)
    return session_weather(*(read_table(spark, root, t) for t in ("laps", "circuits", "weather_log")))
