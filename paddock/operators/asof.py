"""As-of joins: attach to each left row the nearest right row of its key.

Spark has no as-of join, so it is composed from a union and running
windows:

1. The left side is reduced to its distinct probe points ``(key, time)``.
   Laps of one session share a stamp, so the probes are far fewer than the
   laps, and a hot key cannot pile rows into one window partition.
2. Time is cut into buckets at least as wide as the tolerance.  A right
   row is copied into its own bucket and the neighbours it can reach, so a
   probe finds every candidate inside its ``(key, bucket)`` partition.
3. Right rows travel as one struct, so a null measure is never filled from
   an older reading.  A running ``last(ignorenulls)`` in ascending time
   gives the latest reading at or before the probe; the same in
   descending time gives the earliest at or after it.  At equal times,
   right rows sort first, so exact matches count.
4. The probe results are joined back to the left rows on ``(key, time)``.

Without a tolerance, a second level carries each bucket's first and last
reading to probes in buckets with no reading nearby.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_US = 1_000_000


def _not_null(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _bucket(t: Column, width_us: int) -> Column:
    return F.floor(t / F.lit(width_us)).cast("long")


def _nearest_in_buckets(probes: DataFrame, right: DataFrame, by: list[str],
                        width_us: int, reach: list[int], need_next: bool) -> DataFrame:
    """Latest right row at or before and earliest at or after each probe,
    among right rows copied into the probe's bucket from ``reach`` offsets."""
    p = probes.select(*by, "_t", _bucket(F.col("_t"), width_us).alias("_b"),
                      F.lit(0).alias("_is_r"), F.lit(None).cast(right.schema["_p"].dataType).alias("_p"))
    r = (right.withColumn("_b0", _bucket(F.col("_t"), width_us))
         .select(*by, "_t", F.explode(F.array(*[F.col("_b0") + F.lit(k) for k in reach])).alias("_b"),
                 F.lit(1).alias("_is_r"), "_p"))
    u = p.unionByName(r)
    part = [*by, "_b"]
    w_up = (Window.partitionBy(*part).orderBy(F.col("_t").asc(), F.col("_is_r").desc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    u = u.withColumn("_prev", F.last("_p", ignorenulls=True).over(w_up))
    if need_next:
        w_dn = (Window.partitionBy(*part).orderBy(F.col("_t").desc(), F.col("_is_r").desc())
                .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        u = u.withColumn("_next", F.last("_p", ignorenulls=True).over(w_dn))
    else:
        u = u.withColumn("_next", F.lit(None).cast(right.schema["_p"].dataType))
    return u.where(F.col("_is_r") == 0).select(*by, "_t", "_b", "_prev", "_next")


def _far_neighbours(probes_b: DataFrame, right: DataFrame, by: list[str],
                    width_us: int) -> DataFrame:
    """For each probe bucket, the last reading of the nearest earlier
    non-empty bucket and the first reading of the nearest later one.

    Works on one summary row per non-empty ``(key, bucket)``, so its
    windows grow with the time span, not with the rows.
    """
    ptype = right.schema["_p"].dataType
    summ = (right.withColumn("_b", _bucket(F.col("_t"), width_us))
            .groupBy(*by, "_b")
            .agg(F.min_by("_p", "_t").alias("_first"), F.max_by("_p", "_t").alias("_last"))
            .withColumn("_is_s", F.lit(1)))
    pb = (probes_b.select(*by, "_b").distinct()
          .withColumn("_is_s", F.lit(0))
          .withColumn("_first", F.lit(None).cast(ptype))
          .withColumn("_last", F.lit(None).cast(ptype)))
    u = pb.unionByName(summ)
    w_up = (Window.partitionBy(*by).orderBy(F.col("_b").asc(), F.col("_is_s").asc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_dn = (Window.partitionBy(*by).orderBy(F.col("_b").desc(), F.col("_is_s").asc())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (u.withColumn("_prev2", F.last("_last", ignorenulls=True).over(w_up))
            .withColumn("_next2", F.last("_first", ignorenulls=True).over(w_dn))
            .where(F.col("_is_s") == 0)
            .select(*by, "_b", "_prev2", "_next2"))


def asof_probe(probes: DataFrame, right: DataFrame, by: list[str], right_on: str,
               right_cols: list[str], tolerance_s: float | None = None,
               direction: str = "nearest", bucket_s: float = 86400.0) -> DataFrame:
    """Match distinct probe points ``(by..., _t)`` (``_t`` in microseconds).

    Returns one row per probe with ``_match`` (struct of ``_rt`` and the
    right columns, null when nothing qualifies) and ``_gap_us`` =
    probe minus reading.
    """
    if direction not in ("nearest", "backward"):
        raise ValueError("direction must be 'nearest' or 'backward'")
    rsel = (right.where(_not_null([*by, right_on]))
            .select(*by, F.unix_micros(F.col(right_on)).alias("_t"),
                    F.struct(F.unix_micros(F.col(right_on)).alias("_rt"),
                             *[F.col(c) for c in right_cols]).alias("_p")))
    need_next = direction == "nearest"
    if tolerance_s is not None:
        tol_us = int(round(tolerance_s * _US))
        width = max(tol_us, _US)
        reach = [-1, 0, 1] if need_next else [0, 1]
        res = _nearest_in_buckets(probes, rsel, by, width, reach, need_next)
    else:
        tol_us = None
        width = int(bucket_s * _US)
        res = _nearest_in_buckets(probes, rsel, by, width, [0], need_next)
        far = _far_neighbours(res, rsel, by, width)
        res = (res.join(far, [*by, "_b"], "left")
               .withColumn("_prev", F.coalesce("_prev", "_prev2"))
               .withColumn("_next", F.coalesce("_next", "_next2")
                           if need_next else F.col("_next")))
    prev_gap = F.col("_t") - F.col("_prev._rt")
    next_gap = F.col("_next._rt") - F.col("_t")
    pick = (F.when(F.col("_next").isNotNull()
                   & (F.col("_prev").isNull() | (next_gap < prev_gap)), F.col("_next"))
            .otherwise(F.col("_prev")))
    res = res.withColumn("_pick", pick).withColumn("_gap_us", F.col("_t") - F.col("_pick._rt"))
    ok = F.col("_pick").isNotNull()
    if tol_us is not None:
        ok = ok & (F.abs(F.col("_gap_us")) <= tol_us)
    return res.select(*by, "_t",
                      F.when(ok, F.col("_pick")).alias("_match"),
                      F.when(ok, F.col("_gap_us")).alias("_gap_us"))


def asof_join(left: DataFrame, right: DataFrame, by: list[str], left_on: str,
              right_on: str, right_cols: list[str], tolerance_s: float | None = None,
              direction: str = "nearest", how: str = "inner",
              delta_col: str = "delta_sec", matched_col: str = "matched",
              right_time_col: str | None = None) -> DataFrame:
    """Attach the nearest (or latest earlier) right row of the same key.

    ``tolerance_s`` is inclusive; a tie goes to the earlier reading.  The
    right side should hold one row per key and time.  ``how='left'`` keeps
    unmatched left rows with null right columns.  ``delta_col`` is left
    time minus right time in seconds.
    """
    by = list(by)
    probes = (left.where(_not_null([*by, left_on]))
              .select(*by, F.unix_micros(F.col(left_on)).alias("_t"))
              .distinct())
    matched = asof_probe(probes, right, by, right_on, right_cols, tolerance_s, direction)
    extra = [F.col(f"_match.{c}").alias(c) for c in right_cols]
    if right_time_col:
        extra.append(F.timestamp_micros(F.col("_match._rt")).alias(right_time_col))
    matched = matched.select(
        *[F.col(b).alias(f"_k_{b}") for b in by], F.col("_t").alias("_k_t"),
        *extra,
        (F.col("_gap_us") / F.lit(float(_US))).alias(delta_col),
        F.col("_match").isNotNull().alias(matched_col))
    if how == "inner":
        matched = matched.where(F.col(matched_col))
    cond = F.lit(True)
    for b in by:
        cond = cond & (left[b] == matched[f"_k_{b}"])
    cond = cond & (F.unix_micros(left[left_on]) == matched["_k_t"])
    out = left.join(matched, cond, "inner" if how == "inner" else "left")
    out = out.drop(*[f"_k_{b}" for b in by], "_k_t")
    if how != "inner":
        out = out.withColumn(matched_col, F.coalesce(F.col(matched_col), F.lit(False)))
    return out
