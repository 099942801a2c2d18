"""LOWESS: robust locally weighted linear regression (Cleveland 1979).

For an evaluation point x0 the fit uses the nearest ``ceil(frac * n)``
rows, with tricube weights on distance divided by the largest distance
among them.  Each robustness pass multiplies those weights by the bisquare
of residual / (6 * median absolute residual).

Rows with the same x share the tricube weight, so each pass first reduces
the rows to one line per distinct x holding sums of the robustness weight
and of weight times y.  Those sums are what the local fits read.  The exact
curve needs a line for every distinct x, and its size is checked before it is
broadcast.  On a grid, x is rounded to one of ``PLACES`` evenly spaced places
for the weighting, so the sums have a fixed size for any number of distinct x.
Residuals, their median and the robustness weights are computed over all
rows by Spark.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.order import exact_median

# The fitting functions run inside Python workers, which need not have
# this package installed; ship them by value with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Largest summary of the exact curve shipped to the fitting tasks (rows of 4 doubles).
MAX_DISTINCT_X = 2_000_000
# Places to which x is rounded for the weighting when fitting on a grid.
PLACES = 10_000


def _local_fits(x0: np.ndarray, xs: np.ndarray, cnt: np.ndarray, s0: np.ndarray,
                s1: np.ndarray, r: int) -> np.ndarray:
    """Local linear fits at ``x0`` from per-x sums.

    ``cnt`` counts rows at each sorted distinct ``xs``; ``s0`` and ``s1``
    sum their robustness weights and weight times y.
    """
    out = np.empty(len(x0))
    for i, x in enumerate(x0):
        d = np.abs(xs - x)
        order = np.argsort(d, kind="stable")
        reach = np.cumsum(cnt[order])
        h = d[order][min(int(np.searchsorted(reach, r)), len(order) - 1)]
        if h > 0:
            u = np.clip(d / h, 0.0, 1.0)
            t = (1.0 - u ** 3) ** 3
        else:
            t = (d == 0).astype(float)
        w0 = (t * s0).sum()
        if w0 <= 0:
            out[i] = np.nan
            continue
        w1, wy = (t * s0 * xs).sum(), (t * s1).sum()
        w2, wxy = (t * s0 * xs * xs).sum(), (t * s1 * xs).sum()
        mx, my = w1 / w0, wy / w0
        var = w2 / w0 - mx * mx
        if var <= 1e-12 * max(1.0, mx * mx):
            out[i] = my
        else:
            slope = (wxy / w0 - mx * my) / var
            out[i] = my + slope * (x - mx)
    return out


def _summary(rows: DataFrame, place: Column) -> pd.DataFrame:
    """Per place on the x axis: row count, sum of weights, sum of weight * y."""
    agg = (rows.groupBy(place.alias("_x"))
           .agg(F.count(F.lit(1)).alias("cnt"), F.sum("_w").alias("s0"), F.sum(F.col("_w") * F.col("_y")).alias("s1")))
    found = agg.limit(MAX_DISTINCT_X + 1).toPandas()
    if len(found) > MAX_DISTINCT_X:
        raise ValueError(f"over {MAX_DISTINCT_X} distinct x values; fit on a grid instead")
    return found.sort_values("_x").reset_index(drop=True)


def _fit_points(spark, points: DataFrame, summary: pd.DataFrame, r: int) -> DataFrame:
    """Fit at every ``_x0`` of ``points`` in Spark tasks, with the per-x
    summary broadcast to them."""
    bc = spark.sparkContext.broadcast((summary["_x"].to_numpy(float), summary["cnt"].to_numpy(float),
                                       summary["s0"].to_numpy(float), summary["s1"].to_numpy(float)))

    def fit(batches):
        xs, cnt, s0, s1 = bc.value
        for b in batches:
            x0 = b["_x0"].to_numpy(float)
            yield pd.DataFrame({"_x0": x0, "_fit": _local_fits(x0, xs, cnt, s0, s1, r)})

    return points.mapInPandas(fit, "_x0 double, _fit double")


def _interpolated(fits: pd.DataFrame) -> Column:
    """Linear interpolation at ``_x`` between fits at evenly spaced points."""
    xs, ys = fits["_x0"].tolist(), fits["_fit"].tolist()
    if xs[0] == xs[-1]:
        return F.lit(ys[0])
    place = (F.col("_x") - xs[0]) / ((xs[-1] - xs[0]) / (len(xs) - 1))
    left = F.greatest(F.least(F.floor(place), F.lit(len(xs) - 2)), F.lit(0)).cast("int")
    values = F.array(*map(F.lit, ys))
    return F.get(values, left) + (F.get(values, left + 1) - F.get(values, left)) * (place - left)


def lowess(df: DataFrame, x: str, y: str, frac: float = 2.0 / 3.0, iterations: int = 3,
           grid: int | None = None) -> DataFrame:
    """Fitted LOWESS value at every distinct ``x`` of rows with both present.

    With ``grid`` the fits are made at that many evenly spaced points from
    min to max x and interpolated linearly, which bounds the fitting work
    when x has very many distinct values.
    """
    spark = df.sparkSession
    rows = (df.select(F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
            .where(F.col("_x").isNotNull() & F.col("_y").isNotNull()
                   & ~F.isnan("_x") & ~F.isnan("_y"))
            .persist())
    n = rows.count()
    distinct_x = rows.select("_x").distinct()
    if n == 0:
        rows.unpersist()
        return spark.createDataFrame([], "x double, fitted double")
    r = max(1, min(n, math.ceil(frac * n - 1e-9)))
    place = F.col("_x")
    if grid:
        lo, hi = rows.agg(F.min("_x"), F.max("_x")).first()
        eval_points = spark.createDataFrame(
            [(float(v),) for v in np.linspace(lo, hi, grid)], "_x0 double")
        if lo < hi:
            step = (hi - lo) / PLACES
            place = lo + F.round((place - lo) / step) * step
    else:
        eval_points = distinct_x.select(F.col("_x").alias("_x0"))
    weighted, held = rows.withColumn("_w", F.lit(1.0)), []
    for it in range(iterations + 1):
        fits = _fit_points(spark, eval_points, _summary(weighted, place), r)
        if grid:
            curve = _interpolated(fits.toPandas().sort_values("_x0"))
            fitted, at_rows = distinct_x.withColumn("_fit", curve), rows.withColumn("_fit", curve)
        else:
            fitted = fits.withColumnRenamed("_x0", "_x")
            at_rows = rows.join(fitted, "_x")
        if it == iterations:
            break
        resid = at_rows.select("_x", "_y", F.abs(F.col("_y") - F.col("_fit")).alias("_e")).persist()
        held.append(resid)
        mad = exact_median(resid, "_e")
        if not mad:
            break
        u = F.col("_e") / F.lit(6.0 * mad)
        weighted = resid.withColumn("_w", F.when(u < 1.0, F.pow(1.0 - u * u, 2)).otherwise(F.lit(0.0)))
    for df in (rows, *held):
        df.unpersist()
    return fitted.select(F.col("_x").alias("x"), F.col("_fit").alias("fitted"))
