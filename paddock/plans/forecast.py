"""Forecast of the third practice from the first two."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions import text as T
from paddock.operators.asof import asof_join
from paddock.operators.clean import clean_laps, near_best
from paddock.operators.lookup import attach_circuit
from paddock.operators.weather import weather_for_join
from paddock.plans.joined import JOIN_TOLERANCE_S
from paddock.session import prepare_session, work_path
from paddock.sources.sinks import write_table
from paddock.sources.tables import read_table

EVENT = ["year", "gp_name"]
CONDITIONS = ["tyre_age_laps", "temp_c", "humidity_pct", "wind_speed_ms"]
DRIVER_WEIGHT = 5  # laps at the event's mean that every driver starts from
COMPOUND_WEIGHT = 50
RIDGE = 0.1


def practice_laps(laps: DataFrame) -> DataFrame:
    """Clean, representative laps of the practice sessions; ``stored_session`` keeps the label they were stored under."""
    kept, _ = clean_laps(laps.withColumn("stored_session", F.col("session")), keep=("stored_session",))
    named = kept.withColumn("session", T.audit_session("stored_session"))
    return near_best(named.where(F.col("session").isin("FP1", "FP2", "FP3")), [*EVENT, "session"]).distinct()


def with_conditions(laps: DataFrame, weather: DataFrame, circuits: DataFrame, features: DataFrame) -> DataFrame:
    """All laps with the reading nearest to them and how hard their circuit is on tyres, where known."""
    placed = attach_circuit(laps, "gp_name", circuits).withColumn("_ck", T.norm_key("circuit_id"))
    measures = CONDITIONS[1:]
    matched = asof_join(placed, weather_for_join(weather, measures), ["_ck"], "timestamp_utc", "timestamp_utc", measures,
                        tolerance_s=JOIN_TOLERANCE_S, how="left")
    stress = features.groupBy(F.col("year").alias("_y"), T.norm_key("circuit_id").alias("_c")).agg(
        F.avg(T.finite("tyre_stress")).alias("tyre_stress"))
    return matched.join(stress, [F.col("year") == F.col("_y"), F.col("_ck") == F.col("_c")], "left")


def forecast(laps: DataFrame) -> DataFrame:
    """The FP3 laps of ``laps`` with ``predicted_s``, learnt from FP1 and FP2 laps only.

    A lap time is the mean of the event, plus what the driver is faster or
    slower there, plus the effect of the compound, plus a linear effect of how
    tyre age and weather differ from the event's first two sessions, as far as
    these have seen the like.  Whatever is unknown counts as no difference.  Events without FP1 and FP2 laps have
    no forecast.
    """
    seen = F.col("session") != "FP3"
    event = Window.partitionBy(*EVENT)

    def earlier(value: F.Column) -> F.Column:
        return F.when(seen, value)

    rows = laps.withColumn("event_s", F.avg(earlier(F.col("lap_time_s"))).over(event)).where("event_s is not null")

    def offset(c: str) -> F.Column:
        low, usual, high = (f(earlier(T.finite(c))).over(event) for f in (F.min, F.avg, F.max))
        return F.coalesce(F.when(T.finite(c).isNotNull(), F.least(F.greatest(T.finite(c), low), high) - usual), F.lit(0.0))

    offsets = {f"d_{c}": offset(c) for c in CONDITIONS}
    rows = rows.withColumns(offsets).withColumn("d_wear", F.col("d_tyre_age_laps") * F.coalesce("tyre_stress", F.lit(0.0)))
    driver = Window.partitionBy(*EVENT, "driver")
    ahead = F.sum(earlier(F.col("lap_time_s") - F.col("event_s"))).over(driver)
    driver_s = F.coalesce(ahead / (F.count(earlier(F.lit(1))).over(driver) + DRIVER_WEIGHT), F.lit(0.0))
    rows = rows.withColumn("predicted_s", F.col("event_s") + driver_s)
    left = (F.col("lap_time_s") - F.col("predicted_s")).alias("left_s")
    compounds = (rows.where(seen).select(F.col("compound_code").alias("_code"), left).groupBy("_code")
                 .agg((F.sum("left_s") / (F.count(F.lit(1)) + COMPOUND_WEIGHT)).alias("compound_s")))
    rows = rows.join(compounds, F.col("compound_code").eqNullSafe(F.col("_code")), "left").withColumn(
        "predicted_s", F.col("predicted_s") + F.coalesce("compound_s", F.lit(0.0)))
    rows = VectorAssembler(inputCols=[*offsets, "d_wear"], outputCol="differences").transform(rows)
    learnt = rows.where(seen).select("differences", left)
    if learnt.isEmpty():
        return rows.limit(0)
    model = LinearRegression(featuresCol="differences", labelCol="left_s", predictionCol="conditions_s", regParam=RIDGE,
                             fitIntercept=False, solver="normal").fit(learnt)
    return model.transform(rows.where(~seen)).withColumn("predicted_s", F.col("predicted_s") + F.col("conditions_s"))


def predict_final_practice(spark: SparkSession, root: str) -> DataFrame:
    """Every lap of the third practice with its forecast from the weekend's earlier practice, tyres and weather."""
    prepare_session(spark)
    path = work_path(spark, "practice_laps")
    write_table(practice_laps(read_table(spark, root, "laps")), path)  # the joins below read them several times
    known = with_conditions(spark.read.parquet(path),
                            *(read_table(spark, root, t) for t in ("weather_log", "circuits", "circuit_features")))
    path = work_path(spark, "practice_conditions")
    write_table(known, path)
    return forecast(spark.read.parquet(path)).select("year", "gp_name", F.col("stored_session").alias("session"), "driver", "lap_number",
                                  "lap_time_s", "predicted_s")
