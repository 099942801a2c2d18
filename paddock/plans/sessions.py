"""Sessions lap by lap: timing sheets, checks against landed files, pace in changing weather, tyre wear."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions import text as T
from paddock.functions.time import duration_seconds
from paddock.operators.asof import asof_join
from paddock.operators.clean import clean_laps, near_best
from paddock.operators.lookup import attach_circuit_contains
from paddock.operators.temporal import rebuild_timestamps
from paddock.operators.weather import weather_for_join
from paddock.plans.ingest import timed_laps
from paddock.plans.joined import JOIN_TOLERANCE_S
from paddock.session import prepare_session
from paddock.sources.tables import read_table

SESSION_KEY = ["year", "gp_name", "session"]
SAME_TIME_S = 0.0005


def timing_sheet(raw: DataFrame) -> DataFrame:
    """Each driver's best lap, place, gap and ideal lap in every landed session.

    Deleted laps and times that can't be read don't count for the best times.
    Drivers without a time are listed without a place.
    """
    row = F.xxhash64(*raw.columns).alias("row")  # tells repeated rows from laps with equal times
    parts = F.split("archive_path", "/")
    valid = ~F.col("Deleted")
    times = ["LapTime", "Sector1Time", "Sector2Time", "Sector3Time"]
    # Reading a time is costly, so it is a step of its own: the next one uses its result several times.
    read = raw.select("archive_path", "Driver", F.col("LapNumber").cast("int").alias("LapNumber"),
                      *[F.when(valid, duration_seconds(c)).alias(c) for c in times], row)
    laps = read.withColumns({c: T.finite(c) for c in times}).distinct()
    timed = F.when(F.col("LapTime").isNotNull(), F.struct("LapTime", "LapNumber"))
    ideal = F.min("Sector1Time") + F.min("Sector2Time") + F.min("Sector3Time")
    drivers = laps.groupBy("archive_path", "Driver").agg(
        F.min(timed).alias("best"), ideal.alias("ideal_lap_s"), F.count(F.lit(1)).alias("laps"))
    session = Window.partitionBy("archive_path")
    time = F.col("best.LapTime")
    place = F.rank().over(session.orderBy(time.asc_nulls_last()))
    return drivers.select(
        F.get(parts, 1).try_cast("int").alias("year"), F.get(parts, 2).alias("gp_name"), F.get(parts, 3).alias("session"),
        F.col("Driver").alias("driver"), F.when(time.isNotNull(), place).alias("position"), time.alias("best_lap_s"),
        F.col("best.LapNumber").alias("best_lap"), (time - F.min(time).over(session)).alias("gap_s"), "ideal_lap_s", "laps")


def session_timing_sheet(spark: SparkSession, root: str) -> DataFrame:
    """The timing sheet of every landed session."""
    prepare_session(spark)
    return timing_sheet(read_table(spark, root, "raw_laps"))


def differing_laps(landed: DataFrame, stored: DataFrame) -> DataFrame:
    """Laps that only one of two tables holds, or that differ in time, in sessions that both know.

    Events and session labels compare in their standard forms.  Where a table
    repeats a lap, its shortest time counts.
    """
    def side(laps: DataFrame, is_landed: bool) -> DataFrame:
        return laps.select("year", T.norm_key("gp_name").alias("gp_name"), T.audit_session("session").alias("session"),
                           "driver", F.col("lap_number").cast("int").alias("lap_number"),
                           T.finite("lap_time_s").alias("time"), F.lit(is_landed).alias("landed"))

    landed_s, stored_s = (F.min(F.when(c, F.col("time"))) for c in (F.col("landed"), ~F.col("landed")))
    laps = (side(landed, True).union(side(stored, False)).groupBy(*SESSION_KEY, "driver", "lap_number")
            .agg(F.bool_or("landed").alias("in_landed"), F.bool_or(~F.col("landed")).alias("in_stored"),
                 landed_s.alias("landed_s"), stored_s.alias("stored_s")))
    session = Window.partitionBy(*SESSION_KEY)
    both = F.bool_or("in_landed").over(session) & F.bool_or("in_stored").over(session)
    changed = (F.col("landed_s").isNull() != F.col("stored_s").isNull()) | (
        F.abs(F.col("landed_s") - F.col("stored_s")) > SAME_TIME_S)
    status = (F.when(~F.col("in_stored"), "missing").when(~F.col("in_landed"), "extra").when(changed, "changed"))
    return laps.withColumn("both", both).withColumn("status", status).where("both and status is not null").select(
        *SESSION_KEY, "driver", "lap_number", "status", "landed_s", "stored_s")


def reconcile_laps(spark: SparkSession, root: str) -> DataFrame:
    """Stored laps against landed provider files: missing, extra and changed laps."""
    prepare_session(spark)
    return differing_laps(timed_laps(read_table(spark, root, "raw_laps")), read_table(spark, root, "laps"))


def pace_by_reading(laps: DataFrame, weather: DataFrame, circuits: DataFrame) -> DataFrame:
    """Number and median time of the laps driven at each weather reading of a session.

    Stored laps often carry only their session's start.  Each driver's laps are
    then timed by the sum of that driver's earlier laps, and matched to the
    reading nearest to that time.  Sessions without any stamp are left out.
    """
    stamps = F.count("timestamp_utc").over(Window.partitionBy(*SESSION_KEY))
    known = laps.distinct().withColumn("stamps", stamps).where("stamps > 0").drop("stamps")
    timed = rebuild_timestamps(known, SESSION_KEY, order=("lap_number",), clock_by="driver")
    clean, _ = clean_laps(timed.withColumn("timestamp_utc", F.col("rebuilt_utc")))
    placed = attach_circuit_contains(clean, "gp_name", circuits).withColumn("_ck", T.norm_key("circuit_id"))
    measures = ["temp_c", "precip_mm"]
    matched = asof_join(placed, weather_for_join(weather, measures), ["_ck"], "timestamp_utc", "timestamp_utc", measures,
                        tolerance_s=JOIN_TOLERANCE_S, right_time_col="reading_utc")
    return matched.groupBy(*SESSION_KEY, "reading_utc").agg(
        F.min("circuit_id").alias("circuit_id"), *[F.min(T.finite(m)).alias(m) for m in measures],
        F.count(F.lit(1)).alias("laps"), F.count_distinct("driver").alias("drivers"),
        F.percentile("lap_time_s", 0.5).alias("median_lap_s"))


def pace_through_session(spark: SparkSession, root: str) -> DataFrame:
    """How lap pace moves with the weather during each session."""
    prepare_session(spark)
    return pace_by_reading(*(read_table(spark, root, t) for t in ("laps", "weather_log", "circuits")))


def wear_per_lap(laps: DataFrame) -> DataFrame:
    """Seconds lost per lap of tyre age, for each event and compound.

    The slope is common to all runs (a driver's laps in one session on one set
    of tyres), while each run has its own level, so fast and slow drivers don't
    tilt it.  It is null where no run has laps of different tyre age.
    """
    clean, _ = clean_laps(laps)
    kept = near_best(clean.distinct(), SESSION_KEY).where("compound_code is not null and tyre_age_laps is not null")
    row = ["year", "gp_name", "compound_code"]
    runs = kept.groupBy(*row, "session", "driver", "stint_number").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("tyre_age_laps", "lap_time_s").alias("both"),
        F.var_pop("tyre_age_laps").alias("age"))
    spread = F.sum(F.col("n") * F.col("age"))
    return runs.groupBy(*row).agg(
        F.sum("n").alias("laps"), F.count(F.lit(1)).alias("runs"),
        F.when(spread > 0, F.sum(F.col("n") * F.col("both")) / spread).alias("loss_s_per_lap"))


def tyre_degradation(spark: SparkSession, root: str) -> DataFrame:
    """How fast each compound wears at each event."""
    prepare_session(spark)
    return wear_per_lap(read_table(spark, root, "laps"))
