"""Descriptive statistics as aggregations.

Each statistic is one or two passes of built-in aggregates.  Exact
quantiles use ``percentile``, which keeps a count per distinct value of a
group and merges partial results, so it is bounded by the value
resolution of the column rather than by the number of rows; the
``approx`` variants use ``percentile_approx`` for groups with very many
distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import text as T
from paddock.operators.order import running_total


def value_counts(df: DataFrame, col: str, null_label: str | None = None) -> DataFrame:
    """Count and percent of all rows for each value of ``col``."""
    v = F.col(col).cast("string")
    if null_label is not None:
        v = F.coalesce(v, F.lit(null_label))
    counts = df.groupBy(v.alias("value")).agg(F.count(F.lit(1)).alias("count"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .select("value", "count",
                    F.try_divide(F.col("count") * 100.0, F.col("_total")).alias("pct")))


def group_stats(df: DataFrame, keys: list[str], col: str, approx_accuracy: int | None = None) -> DataFrame:
    """n (rows, nulls included), mean, sample std, median, p10 and p90.

    Quantiles interpolate linearly between order statistics; with
    ``approx_accuracy`` they come from ``percentile_approx`` instead, with
    rank error at most 1/accuracy of the group size.
    """
    v = T.finite(col)
    if approx_accuracy is None:
        q = F.percentile(v, F.array(F.lit(0.5), F.lit(0.1), F.lit(0.9)))
    else:
        q = F.percentile_approx(v, F.array(F.lit(0.5), F.lit(0.1), F.lit(0.9)), approx_accuracy)
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.avg(v).alias("mean"),
                 F.stddev_samp(v).alias("std"), q.alias("_q"))
            .select(*keys, "n", F.col("_q")[0].cast("double").alias("median"), "mean", "std",
                    F.col("_q")[1].cast("double").alias("p10"),
                    F.col("_q")[2].cast("double").alias("p90")))


def share_within_group(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Count of each ``col`` value within each group, the group total and
    the share in percent."""
    counts = df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy(*keys)
    return (counts.withColumn("tot", F.sum("count").over(w))
            .withColumn("share_pct", F.col("count") * 100.0 / F.col("tot")))


def describe_columns(df: DataFrame, cols: list[str], places: int = 3) -> DataFrame:
    """Per column: non-null count, mean, sample std and variance, min,
    exact quartiles, IQR and max, rounded half-even."""
    parts = []
    for c in cols:
        v = T.finite(c)
        parts.append(F.struct(
            F.lit(c).alias("column"), F.count(v).alias("count"), F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"), F.var_samp(v).alias("var"), F.min(v).alias("min"),
            F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
            F.max(v).alias("max")).alias(f"_s{len(parts)}"))
    wide = df.agg(*parts)
    long = wide.select(F.explode(F.array(*[F.col(f"_s{i}") for i in range(len(cols))])).alias("s"))

    def r(x: Column) -> Column:
        return F.bround(x.cast("double"), places)

    return long.select(
        F.col("s.column").alias("column"), F.col("s.count").alias("count"),
        r(F.col("s.mean")).alias("mean"), r(F.col("s.std")).alias("std"),
        r(F.col("s.var")).alias("var"), r(F.col("s.min")).alias("min"),
        r(F.col("s.q")[0]).alias("q1"), r(F.col("s.q")[1]).alias("median"),
        r(F.col("s.q")[2]).alias("q3"), r(F.col("s.q")[2] - F.col("s.q")[0]).alias("iqr"),
        r(F.col("s.max")).alias("max"))


def histogram(df: DataFrame, col: str, bins: int = 30) -> DataFrame:
    """Equal-width bins over [min, max]; the last bin is closed.

    Bounds are one aggregate row joined back by broadcast; every bin
    appears, empty ones with count 0.
    """
    v = T.finite(col)
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    bounds = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    idx = F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(
        F.least(F.floor((F.col("v") - F.col("lo")) / width), F.lit(bins - 1)).cast("int"))
    counts = (vals.crossJoin(F.broadcast(bounds)).select(idx.alias("bin"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = bounds.select("lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    lo_i = F.col("lo") + F.col("bin") * width
    hi_i = F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(
        F.col("lo") + (F.col("bin") + 1) * width)
    return (grid.join(counts, "bin", "left")
            .select(F.col("bin").cast("int").alias("bin"), lo_i.alias("lo"), hi_i.alias("hi"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def density_curve(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on an even grid from min to max.

    Bandwidth is Scott's rule, sample std × n^(-1/5).  Values are first
    reduced to (value, count), and the fixed grid of ``points`` rows is
    broadcast against them.
    """
    v = T.finite(col)
    vals = df.select(v.alias("v")).where(F.col("v").isNotNull())
    summary = vals.agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"),
                       F.min("v").alias("lo"), F.max("v").alias("hi"),
                       F.count_distinct("v").alias("nd"))
    summary = summary.where(F.col("nd") >= 2).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    grid = summary.select(
        "n", "h", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"),
        "lo", "hi").withColumn(
        "x", F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("point") / F.lit(float(points - 1)))
    counts = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    z = (F.col("x") - F.col("v")) / F.col("h")
    kern = F.col("c") * F.exp(-0.5 * z * z)
    dens = (counts.crossJoin(F.broadcast(grid.select("point", "x", "n", "h")))
            .groupBy("point", "x", "n", "h").agg(F.sum(kern).alias("_k")))
    norm = F.col("n") * F.col("h") * F.lit((2 * 3.141592653589793) ** 0.5)
    return dens.select(F.col("point").cast("int").alias("point"), "x",
                       (F.col("_k") / norm).alias("density"))


def box_stats(df: DataFrame, col: str, by: str | None = None, all_label: str = "ALL") -> DataFrame:
    """Quartiles, whiskers at the most extreme values within 1.5 IQR of the
    quartiles, and the number of values outside, overall and per group."""
    v = T.finite(col)
    vals = df.select(v.alias("v"), (F.col(by).cast("string") if by else F.lit(None).cast("string")).alias("g")) \
        .where(F.col("v").isNotNull())
    groups = vals.select(F.lit(all_label).alias("group"), "v")
    if by:
        groups = groups.unionByName(vals.where(F.col("g").isNotNull()).select(F.col("g").alias("group"), "v"))
    q = (groups.groupBy("group")
         .agg(F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
         .select("group", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3")))
    fences = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
              .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    inside = F.col("v").between(F.col("_lo"), F.col("_hi"))
    agg = (groups.join(fences, "group")
           .groupBy("group", "q1", "median", "q3")
           .agg(F.min(F.when(inside, F.col("v"))).alias("whisker_lo"),
                F.max(F.when(inside, F.col("v"))).alias("whisker_hi"),
                F.count_if(~inside).alias("outliers")))
    return agg.select("group", "q1", "median", "q3", "whisker_lo", "whisker_hi", "outliers")


def pearson_expr(x: Column, y: Column) -> Column:
    """Pearson r over rows where both are present; null if constant."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def pearson(df: DataFrame, x: str, y: str) -> DataFrame:
    vx, vy = T.finite(x), T.finite(y)
    both = df.select(vx.alias("x"), vy.alias("y")).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    return both.agg(F.count(F.lit(1)).alias("n"),
                    F.when(F.count(F.lit(1)) >= 2, pearson_expr(F.col("x"), F.col("y"))).alias("r"))


def average_ranks(df: DataFrame, col: str, out: str) -> DataFrame:
    """Attach the average (mid) rank of ``col`` to every row.

    Values are reduced to (value, count); the running count over the
    distinct values is computed in parallel over a range-partitioned sort.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    ranks = (running_total(counts, col, "_c", "_cum")
             .select(col, (F.col("_cum") - (F.col("_c") - 1) / 2.0).alias(out)))
    return df.join(ranks, col)


def spearman(df: DataFrame, x: str, y: str) -> DataFrame:
    """Spearman correlation: Pearson on average ranks of complete pairs."""
    both = df.select(T.finite(x).alias("x"), T.finite(y).alias("y")) \
        .where(F.col("x").isNotNull() & F.col("y").isNotNull())
    ranked = average_ranks(average_ranks(both, "x", "rx"), "y", "ry")
    return ranked.agg(F.count(F.lit(1)).alias("n"),
                      F.when(F.count(F.lit(1)) >= 2, pearson_expr(F.col("rx"), F.col("ry"))).alias("r"))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson r for every ordered pair, nulls dropped per pair.

    Each row is unpivoted into its unordered column pairs and the pair
    moments (count and centred sums of squares and products) are
    aggregated per pair, map-side first; the result is mirrored to all
    ordered pairs.  A pair with fewer than two complete rows, or with a
    constant column, has a null r; the diagonal is 1 otherwise.
    """
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    vals = [T.finite(c) for c in cols]
    items = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(j).alias("_j"),
                               vals[i].alias("_a"), vals[j].alias("_b")) for i, j in pairs])
    long = df.select(F.inline(items)).where(F.col("_a").isNotNull() & F.col("_b").isNotNull())
    m = long.groupBy("_i", "_j").agg(
        F.count(F.lit(1)).alias("n"), F.regr_sxx("_b", "_a").alias("_sxx"),
        F.regr_syy("_b", "_a").alias("_syy"), F.regr_sxy("_b", "_a").alias("_sxy"))
    r = F.when((F.col("n") >= 2) & (F.col("_sxx") > 0) & (F.col("_syy") > 0),
               F.when(F.col("_i") == F.col("_j"), F.lit(1.0))
               .otherwise(F.col("_sxy") / F.sqrt(F.col("_sxx") * F.col("_syy"))))
    names = F.array(*[F.lit(c) for c in cols])
    grid = df.sparkSession.createDataFrame(pairs, "_i int, _j int")
    full = (F.broadcast(grid).join(m.select("_i", "_j", "n", r.alias("r")), ["_i", "_j"], "left")
            .select("_i", "_j", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "r"))
    mirrored = full.unionByName(
        full.where(F.col("_i") != F.col("_j")).select(F.col("_j").alias("_i"), F.col("_i").alias("_j"), "n", "r"))
    return mirrored.select(F.get(names, F.col("_i")).alias("col_a"),
                           F.get(names, F.col("_j")).alias("col_b"), "n", "r")


def variance_ranking(df: DataFrame, cols: list[str]) -> DataFrame:
    """Sample variance of each column, ranked ascending (ties by name,
    nulls last)."""
    parts = [F.struct(F.lit(c).alias("feature"), F.count(T.finite(c)).alias("n"),
                      F.var_samp(T.finite(c)).alias("variance")) for c in cols]
    long = df.agg(F.array(*parts).alias("_p")).select(F.inline("_p"))
    w = Window.orderBy(F.col("variance").asc_nulls_last(), F.col("feature"))
    return long.withColumn("rank", F.row_number().over(w).cast("int"))
