"""Positions, running totals and medians over a global order, computed in parallel.

A window with ``orderBy`` and no ``partitionBy`` runs in a single task.
Instead, the rows are range-partitioned by a sort and written with the number
of their partition; each partition computes its local positions or running
sums, and a table of one total per partition (as many rows as partitions)
supplies each partition's offset.  Both start from the written rows, since a
sort that is run twice may cut its partitions differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import text as T
from paddock.session import work_path


def _offsets(local: DataFrame, measure: Column) -> DataFrame:
    totals = local.groupBy("_pid").agg(F.sum(measure).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_pid", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))


def _sorted_parts(df: DataFrame, order: list[Column | str]) -> DataFrame:
    path = work_path(df.sparkSession, "sorted")
    df.sort(*order).withColumn("_pid", F.spark_partition_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_global_position(df: DataFrame, order: list[Column], out: str) -> DataFrame:
    """1-based position of each row in a total sort by ``order``."""
    sorted_df = _sorted_parts(df, order)
    w = Window.partitionBy("_pid").orderBy(*order)
    local = sorted_df.withColumn("_local", F.row_number().over(w))
    offsets = _offsets(local, F.lit(1))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (F.col("_local") + F.col("_off")).cast("long"))
            .drop("_pid", "_local", "_off"))


def running_total(df: DataFrame, order_col: str, value_col: str, out: str) -> DataFrame:
    """Running sum of ``value_col`` in ascending ``order_col`` (inclusive).

    ``order_col`` must be unique per row, as after a group-by on it.
    """
    sorted_df = _sorted_parts(df, [order_col])
    w = (Window.partitionBy("_pid").orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = sorted_df.withColumn("_local", F.sum(value_col).over(w))
    offsets = _offsets(local, F.col(value_col))
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(out, F.col("_local") + F.col("_off"))
            .drop("_pid", "_local", "_off"))


def exact_median(df: DataFrame, value: str, bins: int = 10_000) -> float | None:
    """Median of a numeric column, however many distinct values it has; None without finite values.

    Each pass counts the values in equal-width bins and keeps only the bin
    that holds the middle one, until that bin holds a single value.
    """
    v = F.col(value)
    rows = df.select(T.finite(value).alias(value)).where(v.isNotNull())
    n, low, high = rows.agg(F.count(v), F.min(v), F.max(v)).first()
    if not n:
        return None
    middle, below = (n - 1) // 2, 0
    while low < high:
        place = F.least(F.floor((v - low) / (high - low) * bins), F.lit(bins - 1))
        counts = rows.where(v.between(low, high)).groupBy(place.alias("bin")).agg(F.count(v), F.min(v), F.max(v))
        for _, count, low, high in sorted(counts.collect()):
            if below + count > middle:
                break
            below += count
    upto, above = rows.agg(F.count_if(v <= low), F.min(F.when(v > low, v))).first()
    return low if n % 2 or upto > middle + 1 else (low + above) / 2
