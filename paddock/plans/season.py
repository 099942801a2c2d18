"""The calendar of a season: every session with its circuit and its start in UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import text as T
from paddock.functions.time import valid_zones
from paddock.operators.lookup import attach_circuit_contains
from paddock.session import prepare_session, work_path
from paddock.sources.sinks import write_table

SLOTS = 5


def session_calendar(spark: SparkSession, schedule: DataFrame, circuits: DataFrame, event_map: DataFrame) -> DataFrame:
    """One row for each labelled slot of ``schedule``, whose starts are clock times at the circuit.

    The circuit comes from its aliases, else from ``event_map`` (gp_name,
    circuit_id), where the circuit latest in the list wins.  Starts without a
    circuit or a zone are read as UTC; with a zone that doesn't exist they are
    null.
    """
    slots = [F.struct(F.lit(i).alias("slot"), F.col(f"Session{i}").alias("label"),
                      F.col(f"Session{i}DateUtc").alias("start")) for i in range(1, SLOTS + 1)]
    sessions = schedule.select(F.col("year").cast("int").alias("year"), F.col("EventName").alias("gp_name"),
                               F.inline(F.array(*slots))).where("label is not null")
    places = circuits.groupBy("circuit_id").agg(F.max_by("timezone", "list_position").alias("zone"),
                                                F.max("list_position").alias("place"))
    named = (event_map.join(places, "circuit_id", "left").groupBy(F.col("gp_name").alias("event"))
             .agg(F.max_by("circuit_id", F.struct(F.coalesce("place", F.lit(-1)), "circuit_id")).alias("mapped")))
    found = attach_circuit_contains(sessions, "gp_name", circuits)
    found = found.join(named, found["gp_name"] == named["event"], "left").withColumn(
        "circuit_id", F.coalesce("circuit_id", "mapped"))
    zoned = found.join(places, "circuit_id", "left").withColumn("zone", T.strip("zone"))
    known = valid_zones(spark).withColumnRenamed("zone", "known")
    zoned = zoned.join(known, zoned["zone"] == known["known"], "left")
    missing = F.col("zone").isNull() | (F.col("zone") == "")
    start = F.when(missing, F.col("start")).when(F.col("known").isNotNull(), F.to_utc_timestamp("start", F.col("known")))
    session = F.regexp_replace(F.upper("label"), "PRACTICE ", "FP")
    return zoned.select("year", "gp_name", F.col("slot").cast("int").alias("slot"), session.alias("session"), "circuit_id",
                        start.alias("start_utc"))


def season_calendar(spark: SparkSession, schedule: DataFrame, circuits: DataFrame, event_map: DataFrame) -> DataFrame:
    """Write the calendar, and beside it the events that have no circuit; returns the calendar as written."""
    prepare_session(spark)
    path = work_path(spark, "season_calendar")
    write_table(session_calendar(spark, schedule, circuits, event_map), path)
    calendar = spark.read.parquet(path)
    write_table(calendar.where("circuit_id is null").select("year", "gp_name").distinct(), path + "_without_circuit")
    return calendar
