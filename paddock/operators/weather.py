"""Weather readings: reduction to one row per reading, repairs, local time.

Every "one row per key" step here uses ``top_per_key``, an aggregation with
a struct ordering, so repeated readings are collapsed map-side before the
shuffle and a heavily repeated key does not end up in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import text as T
from paddock.functions import time as TM
from paddock.operators.clean import nulls_last_asc, nulls_last_desc, top_per_key
from paddock.sources.tables import WEATHER_COLUMNS


def weather_for_join(wx: DataFrame, cols: list[str]) -> DataFrame:
    """Readings with a circuit key and time, one per ``(_ck, timestamp_utc)``,
    the newest ``ingested_at`` winning (nulls lose)."""
    base = (wx.where(F.col("circuit_id").isNotNull() & F.col("timestamp_utc").isNotNull())
            .select(T.norm_key("circuit_id").alias("_ck"), "timestamp_utc", "ingested_at", *cols))
    return top_per_key(base, ["_ck", "timestamp_utc"], nulls_last_desc("ingested_at"))


def dedupe_latest(wx: DataFrame, keys: list[str], version: str,
                  nulls_win: bool = False) -> DataFrame:
    """Last row per key by ``version``; nulls lose unless ``nulls_win``."""
    base = wx.where(_present(keys))
    order = ([F.col(version).isNull(), F.col(version)] if nulls_win
             else nulls_last_desc(version))
    return top_per_key(base, keys, order)


def dedupe_first(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """First row per key by ``order_col`` ascending, nulls last."""
    return top_per_key(df.where(_present(keys)), keys, nulls_last_asc(order_col), largest=False)


def _present(keys: list[str]) -> F.Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def fill_key_from_siblings(wx: DataFrame, col: str = "circuit_id",
                           by: str = "timestamp_utc") -> DataFrame:
    """Fill a null ``col`` from rows at the same ``by`` value.

    The fill is the sibling value when exactly one distinct non-null value
    exists at that time; with several it stays null and ``ambiguous`` is
    true.  The candidates are computed by an aggregation per time and
    joined back, so no group is materialised in one task.
    """
    cands = (wx.where(F.col(col).isNotNull() & F.col(by).isNotNull())
             .groupBy(by)
             .agg(F.count_distinct(col).alias("_n"), F.min(col).alias("_only")))
    cands = cands.withColumnRenamed(by, "_by")
    j = wx.join(cands, wx[by] == cands["_by"], "left")
    needs = F.col(col).isNull() & F.col(by).isNotNull()
    filled = F.when(needs & (F.col("_n") == 1), F.col("_only")).otherwise(F.col(col))
    ambiguous = F.coalesce(needs & (F.col("_n") > 1), F.lit(False))
    return (j.withColumn("filled", filled).withColumn("ambiguous", ambiguous)
            .drop("_by", "_n", "_only"))


def circuit_zones(spark: SparkSession, circuits: DataFrame) -> DataFrame:
    """``(_ck, zone)`` per circuit, the zone null when it is not a known
    IANA zone."""
    zones = TM.valid_zones(spark)
    c = circuits.select(T.norm_key("circuit_id").alias("_ck"),
                        T.strip("timezone").alias("_tz"))
    c = c.join(zones, c["_tz"] == zones["zone"], "left").select("_ck", "zone")
    return c.groupBy("_ck").agg(F.max("zone").alias("zone"))


def add_local_time(spark: SparkSession, wx: DataFrame, circuits: DataFrame) -> DataFrame:
    """Local ISO time with offset and local hour in each circuit's zone.

    Unknown or invalid zones and unknown circuits give nulls.
    """
    zones = circuit_zones(spark, circuits)
    j = wx.join(zones, T.norm_key(wx["circuit_id"]) == zones["_ck"], "left").drop("_ck")
    return (j.withColumn("local_time", TM.local_time_text("timestamp_utc", "zone"))
            .withColumn("local_hour", TM.local_hour("timestamp_utc", "zone"))
            .drop("zone"))


def repair_local_time(spark: SparkSession, wx: DataFrame, circuits: DataFrame) -> DataFrame:
    """Recompute local time and hour where local time is missing or shows a
    false ``+00:00``; other rows keep theirs."""
    zones = circuit_zones(spark, circuits)
    j = wx.join(zones, T.norm_key(wx["circuit_id"]) == zones["_ck"], "left").drop("_ck")
    lt = F.col("local_time")
    needs = lt.isNull() | lt.endswith("+00:00")
    return (j.withColumn("local_hour", F.when(needs, TM.local_hour("timestamp_utc", "zone"))
                         .otherwise(F.col("local_hour").cast("int")))
            .withColumn("local_time", F.when(needs, TM.local_time_text("timestamp_utc", "zone"))
                        .otherwise(lt))
            .drop("zone"))


def standardize_weather(wx: DataFrame) -> DataFrame:
    """Stored weather with stripped text, missing tokens and NaN as null."""
    text_cols = {"circuit_id", "local_time", "weather_main", "weather_desc", "source"}
    out = []
    for c in WEATHER_COLUMNS:
        if c in text_cols:
            out.append(T.null_if_token(F.col(c).cast("string")).alias(c))
        elif c in ("timestamp_utc", "ingested_at"):
            out.append(F.col(c))
        elif c == "local_hour":
            out.append(F.col(c).cast("int").alias(c))
        else:
            out.append(T.finite(F.col(c)).alias(c))
    return wx.select(*out)


def non_null_score(cols: list[str]) -> F.Column:
    """Number of non-null fields among ``cols``."""
    total = F.lit(0)
    for c in cols:
        total = total + F.col(c).isNotNull().cast("int")
    return total


def consolidate_weather(spark: SparkSession, wx: DataFrame, circuits: DataFrame) -> DataFrame:
    """Repair stored weather.

    Strip text and null the missing tokens; fill a null circuit from its
    unique sibling at the same time; keep one row per reading (newest
    ``ingested_at``, then most non-null fields); recompute missing or false
    ``+00:00`` local times.  Applying it to its own output changes nothing.
    """
    std = standardize_weather(wx)
    filled = (fill_key_from_siblings(std)
              .withColumn("circuit_id", F.col("filled")).drop("filled", "ambiguous"))
    keyed = filled.where(F.col("circuit_id").isNotNull() & F.col("timestamp_utc").isNotNull())
    scored = keyed.withColumn("_score", non_null_score(WEATHER_COLUMNS))
    best = top_per_key(scored, ["circuit_id", "timestamp_utc"],
                       [*nulls_last_desc("ingested_at"), F.col("_score")]).drop("_score")
    return repair_local_time(spark, best, circuits).select(*WEATHER_COLUMNS)
