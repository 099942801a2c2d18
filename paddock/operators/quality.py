"""Data-quality measures: each one wide aggregation, returned long."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import text as T


def _is_null(df: DataFrame, c: str, tokens=T.NULL_TOKENS) -> Column:
    t = df.schema[c].dataType.simpleString()
    if t == "string":
        return F.col(c).isNull() | T.strip(c).isin(*tokens)
    if t in ("double", "float"):
        return F.col(c).isNull() | F.isnan(c)
    return F.col(c).isNull()


def missingness(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows, null count and null rate per existing column (rate 0.0 when
    the table is empty)."""
    cols = [c for c in cols if c in df.columns]
    parts = [F.struct(F.lit(c).alias("column"), F.count(F.lit(1)).alias("rows"),
                      F.count_if(_is_null(df, c)).alias("nulls")) for c in cols]
    long = df.agg(F.array(*parts).alias("_p")).select(F.inline("_p"))
    return long.withColumn("rate", F.coalesce(F.try_divide(F.col("nulls"), F.col("rows")), F.lit(0.0)))


def numeric_ranges(df: DataFrame, cols: list[tuple[str, str]]) -> DataFrame:
    """Min, max and mean of each ``(label, column)`` over finite values;
    columns with none are left out."""
    parts = []
    for label, c in cols:
        v = T.finite(c)
        parts.append(F.struct(F.lit(label).alias("column"), F.count(v).alias("_n"),
                              F.min(v).alias("min"), F.max(v).alias("max"), F.avg(v).alias("mean")))
    return (df.agg(F.array(*parts).alias("_p")).select(F.inline("_p"))
            .where(F.col("_n") > 0).drop("_n"))


def duplicate_counts(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Groups, surplus rows Σ(n-1) and rows in repeated groups Σn (n>1).

    ``groupBy`` treats null keys as equal, as wanted here.
    """
    g = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return g.agg(F.lit(name).alias("table"), F.count(F.lit(1)).alias("groups"),
                 F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus"),
                 F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long").alias("in_repeated"))


def range_anomalies(df: DataFrame, rule: str, col: str, lo: float, hi: float, k: int = 5) -> DataFrame:
    """Rows with a finite ``col`` outside [lo, hi]: the count and the first
    ``k`` values in value order (rank null when there are none)."""
    v = T.finite(col)
    bad = df.select(v.alias("value"), *[F.col(c) for c in df.columns if c != col]) \
        .where(F.col("value").isNotNull() & ~F.col("value").between(lo, hi))
    total = bad.agg(F.count(F.lit(1)).alias("count"))
    others = [F.col(c).asc_nulls_last() for c in bad.columns if c != "value"
              and bad.schema[c].dataType.simpleString() in ("string", "int", "bigint", "double", "timestamp", "boolean")]
    top = bad.orderBy(F.col("value").asc(), *others).limit(k)
    w = Window.orderBy(F.col("value").asc(), *others)
    ranked = top.select(F.row_number().over(w).cast("int").alias("rank"), "value")
    # A one-row total next to at most k examples.
    with_rows = F.broadcast(total).crossJoin(ranked)
    none = total.where(F.col("count") == 0).select(
        "count", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("double").alias("value"))
    return (with_rows.select("count", "rank", "value").unionByName(none)
            .select(F.lit(rule).alias("rule"), "count", "rank", "value"))


def table_profile(df: DataFrame, name: str, keys: list[str], ts: str,
                  session_keys: list[str] | None) -> DataFrame:
    """Rows, distinct and blank keys, time range, distinct years and
    distinct sessions of one table, in a single aggregation."""
    blank = F.lit(False)
    for k in keys:
        c = F.col(k)
        blank = blank | c.isNull()
        if df.schema[k].dataType.simpleString() == "string":
            blank = blank | (T.strip(c) == "")
    sessions = (F.count_distinct(F.struct(*[F.col(c) for c in session_keys]))
                if session_keys else F.lit(None).cast("long"))
    return df.agg(
        F.lit(name).alias("table"), F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*[F.col(k) for k in keys])).alias("distinct_keys"),
        F.count_if(blank).alias("blank_keys"),
        F.min(ts).alias("min_time"), F.max(ts).alias("max_time"),
        F.count_distinct(F.year(ts)).alias("years"),
        sessions.alias("sessions"))
