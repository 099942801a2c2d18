"""Races and driving in traffic, from landed provider laps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions import text as T
from paddock.functions.time import duration_seconds
from paddock.plans.ingest import BEST_LAP_DELTA_S
from paddock.session import prepare_session
from paddock.sources.tables import read_table

RACES = ("Race", "Sprint")
TRAFFIC_S = 2.0  # a car this close ahead costs time


def path_parts() -> list[Column]:
    """Year, event and session, which landed laps carry only in their path."""
    parts = F.split("archive_path", "/")
    return [F.get(parts, 1).try_cast("int").alias("year"), F.get(parts, 2).alias("gp_name"), F.get(parts, 3).alias("session")]


def race_results(raw: DataFrame) -> DataFrame:
    """One row per race and driver: place, gap, laps led, stops, time in the pits and tyres.

    Places go by laps driven, then by the time of the last one; equals share a
    place.  A stop is a lap that ends in the pits and is followed by one that
    starts there.  Times that can't be read count as missing and rank last.
    """
    times = [T.finite(duration_seconds(c)).alias(c) for c in ("Time", "PitInTime", "PitOutTime")]
    laps = (raw.where(F.get(F.split("archive_path", "/"), 3).isin(*RACES))
            .select("archive_path", "Driver", F.col("LapNumber").cast("int").alias("lap"), *times,
                    F.when(F.trim("Compound") != "", F.col("Compound")).otherwise("UNKNOWN").alias("tyre"),
                    F.xxhash64(*raw.columns).alias("row")).distinct())
    own = Window.partitionBy("archive_path", "Driver").orderBy("lap", "row")
    follows = F.lead("lap").over(own) == F.col("lap") + 1
    laps = laps.select(
        "*", (F.col("Time") == F.min("Time").over(Window.partitionBy("archive_path", "lap"))).alias("led"),
        F.when(follows, F.lead("PitOutTime").over(own) - F.col("PitInTime")).alias("pit_s"),
        F.lead("tyre").over(own).alias("next_tyre"), F.row_number().over(own).alias("nth"))
    first = F.when(F.col("nth") == 1, F.struct(F.lit(0).alias("at"), F.col("tyre")))
    fitted = F.when(F.col("pit_s").isNotNull(), F.struct(F.col("nth").alias("at"), F.col("next_tyre").alias("tyre")))
    drivers = laps.groupBy("archive_path", "Driver").agg(
        F.max(F.struct("lap", (-F.col("Time")).alias("early"))).alias("last"), F.count_if("led").alias("laps_led"),
        F.count("pit_s").alias("stops"), F.coalesce(F.sum("pit_s"), F.lit(0.0)).alias("pit_s"),
        F.array_sort(F.concat(F.collect_list(first), F.collect_list(fitted))).alias("tyres"))
    finish, driven = -F.col("last.early"), F.col("last.lap")
    order = Window.partitionBy("archive_path").orderBy(driven.desc(), finish.asc_nulls_last())
    gap = F.when(driven == F.first(driven).over(order), finish - F.first(finish).over(order))
    return drivers.select(
        *path_parts(), F.col("Driver").alias("driver"), F.rank().over(order).alias("position"), driven.alias("laps"),
        gap.alias("gap_s"), "laps_led", "stops", "pit_s", F.col("tyres.tyre").alias("compounds"))


def race_report(spark: SparkSession, root: str) -> DataFrame:
    """The result of every landed race, to compare strategies."""
    prepare_session(spark)
    return race_results(read_table(spark, root, "raw_laps"))


def time_lost_in_traffic(raw: DataFrame) -> DataFrame:
    """Clear laps, laps in traffic, and the mean time lost in traffic, for every landed session.

    A lap is in traffic if another car crossed the line at most two seconds
    before it began.  It is compared with the driver's median clear lap of the
    session.  Only flying laps on a clear track count, at most 8 s slower than
    the session's best.
    """
    flying = F.coalesce(T.null_if_token("PitOutTime", ("",)), T.null_if_token("PitInTime", ("",))).isNull()
    time = duration_seconds("LapTime")
    laps = raw.select(
        "archive_path", "Driver", F.col("LapNumber").cast("int").alias("lap"),
        F.round(T.finite(duration_seconds("Time")) * 1_000_000).cast("long").alias("end"),
        F.when(flying, time).alias("time"), (~F.col("Deleted") & F.col("TrackStatus").isin("1", "")).alias("clean"),
        F.xxhash64(*raw.columns).alias("row")).distinct()
    session = Window.partitionBy("archive_path")
    just_before = session.orderBy("end").rangeBetween(-int(TRAFFIC_S * 1_000_000), 0)
    others = (F.min("Driver").over(just_before) != F.col("Driver")) | (F.max("Driver").over(just_before) != F.col("Driver"))
    laps = laps.select("*", F.min("time").over(session).alias("best"), F.when(F.col("end").isNotNull(), others).alias("followed"))
    own = Window.partitionBy("archive_path", "Driver").orderBy("lap", "row")
    behind = F.when(F.lag("lap").over(own) == F.col("lap") - 1, F.lag("followed").over(own))
    judged = F.col("clean") & (F.col("time") <= F.col("best") + BEST_LAP_DELTA_S)
    laps = laps.withColumn("behind", behind).select("archive_path", "Driver", "time", F.when(judged, F.col("behind")).alias("behind"))
    drivers = laps.groupBy("archive_path", "Driver").agg(
        F.count_if(~F.col("behind")).alias("clear"), F.count_if("behind").alias("traffic"),
        F.sum(F.when(F.col("behind"), F.col("time"))).alias("slow"),
        F.percentile(F.when(~F.col("behind"), F.col("time")), 0.5).alias("usual"))
    known = F.when(F.col("usual").isNotNull(), F.col("traffic"))
    lost = F.sum(F.col("slow") - F.col("traffic") * F.col("usual"))
    return drivers.groupBy("archive_path").agg(
        F.sum("clear").alias("clear_laps"), F.sum("traffic").alias("traffic_laps"),
        F.when(F.sum(known) > 0, lost / F.sum(known)).alias("loss_s")).select(
        *path_parts(), "clear_laps", "traffic_laps", "loss_s")


def traffic_loss(spark: SparkSession, root: str) -> DataFrame:
    """How much time drivers lose behind other cars in each landed session."""
    prepare_session(spark)
    return time_lost_in_traffic(read_table(spark, root, "raw_laps"))
