"""Standardising and filtering lap tables.

Cleaning is one projection that standardises labels and types, followed by
a ``when`` chain that names the first rule a row fails.  Kept rows and the
per-rule funnel counts come from the same tagged plan, so the funnel costs
one aggregation and no extra scan of the source beyond Spark's reuse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.functions import text as T

CLEAN_LAP_COLUMNS = [
    "year", "gp_name", "session", "driver", "team", "stint_number",
    "compound_code", "tyre_age_laps", "lap_number", "lap_time_s",
    "track_status", "is_pb", "timestamp_utc",
]

# Lap-time windows, in seconds, used by the cleaning steps.
CLEAN_LAP_TIME = (40.0, 200.0)        # closed
VALID_LAP_TIME = (60.0, 120.0)        # closed
REPORT_LAP_TIME = (30.0, 200.0)       # closed, tags instead of dropping
JOINED_LAP_TIME = (10.0, 200.0)       # open


def standardize_laps(laps: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Standard labels and types for stored laps, without dropping rows; ``keep`` names columns carried along."""
    return laps.select(
        F.col("year").cast("int").alias("year"),
        F.col("gp_name"),
        T.clean_session("session").alias("session"),
        F.col("driver"),
        F.col("team"),
        F.col("stint_number").cast("int").alias("stint_number"),
        F.upper(T.strip("compound_code")).alias("compound_code"),
        F.col("tyre_age_laps").cast("int").alias("tyre_age_laps"),
        F.col("lap_number").cast("int").alias("lap_number"),
        T.finite("lap_time_s").alias("lap_time_s"),
        T.status_text(F.col("track_status").cast("string")).alias("track_status"),
        F.col("is_pb").cast("boolean").alias("is_pb"),
        F.col("timestamp_utc"),
        *keep,
    )


def in_range(c: str | Column, lo: float, hi: float, closed: bool = True) -> Column:
    """True when the value is present, finite and inside the bounds."""
    v = T.finite(c)
    inside = v.between(lo, hi) if closed else (v > lo) & (v < hi)
    return F.coalesce(inside, F.lit(False))


def lap_rule_failed(strict: bool = True) -> Column:
    """Name of the first cleaning rule a standardised lap fails, else null."""
    allowed = ("", "1") if strict else ("", "1", "2", "5")
    status = F.col("track_status")
    return (F.when(F.col("compound_code").isin(*T.BAD_COMPOUNDS), F.lit("compound"))
            .when(~in_range("lap_time_s", *CLEAN_LAP_TIME), F.lit("lap_time"))
            .when(status.isNotNull() & ~status.isin(*allowed), F.lit("track_status")))


def clean_laps(laps: DataFrame, strict: bool = True, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Clean stored laps.

    Returns the kept rows (13 lap columns and those named by ``keep``) and a
    funnel: rows in, rows dropped by each rule in order, and rows out.
    """
    tagged = standardize_laps(laps, keep).withColumn("_rule", lap_rule_failed(strict))
    kept = tagged.where(F.col("_rule").isNull()).select(*CLEAN_LAP_COLUMNS, *keep)
    return kept, filter_funnel(tagged, "_rule", ["compound", "lap_time", "track_status"])


def filter_funnel(tagged: DataFrame, rule_col: str, rules: list[str]) -> DataFrame:
    """Rows in, rows dropped per rule (first failure only) and rows out.

    One aggregation over the tagged rows; the result is long, one row per
    step, in funnel order.
    """
    aggs = [F.count(F.lit(1)).alias("rows_in")]
    aggs += [F.count_if(F.col(rule_col) == r).alias(f"dropped_{r}") for r in rules]
    aggs += [F.count_if(F.col(rule_col).isNull()).alias("rows_out")]
    wide = tagged.agg(*aggs)
    names = ["rows_in"] + [f"dropped_{r}" for r in rules] + ["rows_out"]
    steps = ", ".join(
        f"struct({i} as step_order, '{n}' as step, `{n}` as rows)"
        for i, n in enumerate(names))
    return wide.selectExpr(f"inline(array({steps}))")


def conform_columns(df: DataFrame, columns: dict[str, str], add_missing: bool = True) -> DataFrame:
    """Keep, reorder and, if asked, add absent columns as typed nulls."""
    present = set(df.columns)
    out = []
    for name, dtype in columns.items():
        if name in present:
            out.append(F.col(name).cast(dtype).alias(name))
        elif add_missing:
            out.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*out)


def normalize_nulls(df: DataFrame, tokens=T.NULL_TOKENS) -> DataFrame:
    """Strip every string column and turn missing-value tokens into null;
    NaN in double columns becomes null too."""
    out = []
    for f in df.schema.fields:
        t = f.dataType.simpleString()
        if t == "string":
            out.append(T.null_if_token(f.name, tokens).alias(f.name))
        elif t in ("double", "float"):
            out.append(T.finite(f.name).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def near_best(laps: DataFrame, session: list[str], slack_s: float = 8.0) -> DataFrame:
    """Laps at most ``slack_s`` above the shortest of their session, compared to the microsecond.

    The table of shortest laps has one row per session and is broadcast, never the laps.
    """
    time = F.round(F.col("lap_time_s") * 1_000_000)
    best = laps.groupBy(*[F.col(k).alias(f"_{k}") for k in session]).agg((F.min(time) + slack_s * 1_000_000).alias("_most"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in session]
    return laps.join(F.broadcast(best), same).where(time <= F.col("_most")).select(*laps.columns)


def top_per_key(df: DataFrame, keys: list[str], order: list[Column], largest: bool = True) -> DataFrame:
    """One row per key: the row with the greatest (or least) ``order``.

    Built on ``max_by``/``min_by`` with a struct ordering, which aggregates
    partially before the shuffle, so a key holding a large share of all
    rows is reduced on the map side instead of in one task.  Ties on
    ``order`` are broken by the remaining columns, making the choice
    deterministic.
    """
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                        *[F.col(c).alias(f"_r_{c}") for c in rest
                          if df.schema[c].dataType.simpleString() not in ("map",)])
    row = F.struct(*[F.col(c) for c in rest])
    pick = F.max_by(row, ordering) if largest else F.min_by(row, ordering)
    return (df.groupBy(*keys).agg(pick.alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
            .select(*df.columns))


def nulls_last_desc(c: str) -> list[Column]:
    """Ordering parts that make ``max`` prefer present, then larger values."""
    return [F.col(c).isNotNull(), F.col(c)]


def nulls_last_asc(c: str) -> list[Column]:
    """Ordering parts that make ``min`` prefer present, then smaller values."""
    return [F.col(c).isNull(), F.col(c)]
