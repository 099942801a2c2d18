"""Pace of drivers who need never have shared a session."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.clean import clean_laps, near_best
from paddock.session import prepare_session
from paddock.sources.tables import read_table

SESSION_KEY = ["year", "gp_name", "session"]
PRECISION = 1e-13


def groups_of(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes the smallest node that the edges a-b lead to."""
    root = np.arange(size)
    while True:
        new = root.copy()
        np.minimum.at(new, a, root[b])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def least_squares(a: np.ndarray, b: np.ndarray, weight: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solves the symmetric system with the entries (a, b, weight) by conjugate gradients.

    The system may be singular, as levels are only known up to a constant.
    """
    scale = np.bincount(a, np.where(a == b, weight, 0.0), len(right))
    scale = np.where(scale > 0, scale, 1.0)
    x, rest = np.zeros(len(right)), right.copy()
    way = rest / scale
    size = rest @ way
    target = size * PRECISION ** 2
    for _ in range(20 * len(right)):
        if size <= target:
            break
        image = np.bincount(a, weight * way[b], len(right))
        curve = way @ image
        if curve <= 0:  # only rounding errors are left
            break
        step = size / curve
        x, rest = x + step * way, rest - step * image
        new = rest @ (rest / scale)
        way, size = rest / scale + new / size * way, new
    return x


def rate_drivers(laps: DataFrame) -> DataFrame:
    """One row per driver: the lap time to expect had everyone driven every session of the driver's group.

    Each lap time is a level of its driver plus one of its session, fitted by
    least squares.  The sessions are eliminated in Spark, which leaves one
    equation per driver; these are solved on the driver node, so its memory
    grows with the number of competitors and not with laps or sessions.  A
    group holds the drivers linked by shared sessions; different groups can't
    be compared.
    """
    clean, _ = clean_laps(laps)
    kept = near_best(clean.distinct(), SESSION_KEY)
    cells = kept.groupBy(*SESSION_KEY, "driver").agg(F.count(F.lit(1)).alias("n"), F.avg("lap_time_s").alias("mean"))
    fields = cells.groupBy(*SESSION_KEY).agg(
        F.sum("n").alias("all"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("level"),
        F.collect_list(F.struct("driver", "n", "mean")).alias("field"))  # a session has a few dozen drivers at most
    each = fields.select("all", "level", "field", F.inline("field")).persist()
    share = F.col("n") / F.col("all")
    drivers = each.groupBy("driver").agg(
        F.sum("n").alias("laps"), F.count(F.lit(1)).alias("sessions"), F.sum(F.col("n") * (F.col("mean") - F.col("level"))).alias("excess"),
        F.sum(share).alias("share"), F.sum(share * F.col("level")).alias("level")).orderBy("driver").toPandas()
    pairs = (each.select(F.col("driver").alias("a"), share.alias("share"), F.explode("field").alias("other"))
             .groupBy("a", F.col("other.driver").alias("b")).agg(F.sum(F.col("share") * F.col("other.n")).alias("shared")).toPandas())
    each.unpersist()

    names = drivers["driver"].to_numpy()
    number = {name: i for i, name in enumerate(names)}
    a, b = (pairs[c].map(number).to_numpy(dtype=int) for c in "ab")
    count = drivers["laps"].to_numpy(dtype=float)
    own = np.arange(len(names))
    pace = least_squares(np.concatenate([own, a]), np.concatenate([own, b]), np.concatenate([count, -pairs["shared"].to_numpy(dtype=float)]),
                         drivers["excess"].to_numpy(dtype=float))
    group = groups_of(len(names), a, b)
    held, level, part = (np.bincount(group, v, len(names)) for v in (drivers["share"], drivers["level"], drivers["share"] * pace))
    pace = pace + ((level - part) / np.where(held > 0, held, 1.0))[group]
    rows = zip(names.tolist(), names[group].tolist(), drivers["laps"].tolist(), drivers["sessions"].tolist(), pace.tolist())
    return laps.sparkSession.createDataFrame(list(rows), "driver string, driver_group string, laps bigint, sessions bigint, pace_s double")


def driver_pace_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Compare the pace of all drivers, also of those who never shared a session."""
    prepare_session(spark)
    return rate_drivers(read_table(spark, root, "laps"))
