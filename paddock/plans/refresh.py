"""Keeping the stored tables and the lap-weather modelling table up to date.

A run appends what has landed to the lap and weather tables under a target
folder and then brings the modelling table up to date.  Only new laps, and laps
near a new reading of their circuit, are matched again; all others keep their
match.  Each change gives a new version of the modelling table, so readers of
the last one are not disturbed.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import text as T
from paddock.operators.clean import CLEAN_LAP_COLUMNS
from paddock.operators.lookup import resolve_alias
from paddock.plans.ingest import ingest_laps_into, ingest_weather_into
from paddock.plans.joined import JOIN_TOLERANCE_S, JOINED_COLUMNS, laps_on_circuits, unmatched_counts, with_readings
from paddock.session import prepare_session, work_path
from paddock.sources.landed import parses_as_json
from paddock.sources.sinks import read_appended, write_table
from paddock.sources.tables import LAP_COLUMNS, WEATHER_COLUMNS, read_table

LAP_WITH_CIRCUIT = [*CLEAN_LAP_COLUMNS, "circuit_id"]


def batches(spark: SparkSession, folder: str, like: DataFrame) -> DataFrame:
    """Rows appended under ``folder`` with the name of their batch."""
    try:
        return spark.read.schema(like.withColumn("batch", F.lit("")).schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return like.limit(0).withColumn("batch", F.lit(""))


def latest_version(spark: SparkSession, folder: str) -> tuple[int, DataFrame | None]:
    """Number and rows of the newest version under ``folder``; 0 and None if there is none."""
    try:
        versions = spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return 0, None
    number = versions.agg(F.max("version")).first()[0] or 0
    return number, versions.where(F.col("version") == number).drop("version")


def near_new_readings(joined: DataFrame, readings: DataFrame) -> F.Column:
    """Joined laps with a mark on those that one of ``readings`` might match better.

    Compares circuits and stretches of time as long as the tolerance of the
    match, neighbouring ones included.
    """
    def stretch(time: str) -> F.Column:
        return F.floor(F.unix_micros(time) / (JOIN_TOLERANCE_S * 1_000_000)).cast("long")

    reach = F.explode(F.array(*[stretch("timestamp_utc") + d for d in (-1, 0, 1)]))
    touched = (readings.select(T.norm_key("circuit_id").alias("_c"), reach.alias("_s"))
               .where("_c is not null and _s is not null").distinct().withColumn("touched", F.lit(True)))
    same = [T.norm_key("circuit_id") == F.col("_c"), stretch("timestamp_utc_lap") == F.col("_s")]
    return joined.join(touched, same, "left").drop("_c", "_s").withColumn("touched", F.coalesce("touched", F.lit(False)))


def refresh_tables(spark: SparkSession, raw_laps: DataFrame, schedule: DataFrame, laps: DataFrame, payloads: DataFrame,
                   weather_log: DataFrame, circuits: DataFrame, target: str) -> DataFrame:
    """Append new laps and readings under ``target`` and return the modelling table that follows from them.

    Beside each version of the modelling table are the rejected payloads, the
    events without a circuit and the number of laps without a reading per
    circuit.  A run that is cut short is made up for by the next.  A second run
    over the same landed data changes nothing.  Circuits are looked up when a
    lap is first seen; after a change to their aliases, start with a new target.
    """
    ingest_laps_into(spark, raw_laps, schedule, laps, f"{target}/laps")
    ingest_weather_into(spark, payloads, circuits, weather_log, f"{target}/weather")
    laps, weather = laps.select(*LAP_COLUMNS), weather_log.select(*WEATHER_COLUMNS)
    new_laps, new_weather = batches(spark, f"{target}/laps", laps), batches(spark, f"{target}/weather", weather)
    all_laps = laps.union(new_laps.drop("batch"))
    all_weather = weather.union(new_weather.drop("batch"))

    number, joined = latest_version(spark, f"{target}/modelling")
    names = new_laps.select("batch").union(new_weather.select("batch")).distinct()
    if joined is None:
        both = with_readings(laps_on_circuits(all_laps, circuits), all_weather, how="left")
    else:
        done = read_appended(spark, f"{target}/included", names.withColumn("version", F.lit(0).cast("long")).schema)
        done = done.where(F.col("version") <= number)  # later ones are from a run that was cut short
        names = names.join(done, "batch", "left_anti")
        if names.isEmpty():
            return joined.where("matched_weather").select(*JOINED_COLUMNS)
        marked = near_new_readings(joined, new_weather.join(names, "batch", "left_semi"))
        again = marked.where("touched").withColumnRenamed("timestamp_utc_lap", "timestamp_utc").select(*LAP_WITH_CIRCUIT)
        first = laps_on_circuits(new_laps.join(names, "batch", "left_semi"), circuits).select(*LAP_WITH_CIRCUIT)
        both = marked.where("not touched").select(*JOINED_COLUMNS).union(
            with_readings(again.union(first), all_weather, how="left").select(*JOINED_COLUMNS))

    now = time.time_ns() // 1000
    version = f"version={now}"
    accepted = F.coalesce((F.col("status") == 200) & parses_as_json("body"), F.lit(False))
    write_table(payloads.where(~accepted), f"{target}/rejected_payloads/{version}")
    write_table(resolve_alias(all_laps, "gp_name", circuits).where("circuit_id is null"), f"{target}/unmapped_events/{version}")
    write_table(names.withColumn("version", F.lit(now)), f"{target}/included/batch={now}")
    both = both.select(*JOINED_COLUMNS)
    write_table(both, f"{target}/modelling/{version}")
    both = spark.read.parquet(f"{target}/modelling/{version}")
    write_table(unmatched_counts(both), f"{target}/unmatched_by_circuit/{version}")
    return both.where("matched_weather")


def refresh_modelling_table(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """The modelling table after everything landed under ``root`` has been taken in under ``target`` (default: a new folder)."""
    prepare_session(spark)
    names = ("raw_laps", "schedule", "laps", "weather_payloads", "weather_log", "circuits")
    return refresh_tables(spark, *(read_table(spark, root, n) for n in names), target or work_path(spark, "refreshed"))
