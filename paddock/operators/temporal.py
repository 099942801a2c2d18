"""Session windows, schedules and interval joins over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import text as T

_US = 1_000_000


def session_bounds(laps: DataFrame, keys: list[str], ts: str = "timestamp_utc") -> DataFrame:
    """Earliest, latest and midpoint stamp per session (null keys left out)."""
    cond = F.col(ts).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    b = laps.where(cond).groupBy(*keys).agg(F.min(ts).alias("start_utc"), F.max(ts).alias("end_utc"))
    s, e = F.unix_micros("start_utc"), F.unix_micros("end_utc")
    mid = F.timestamp_micros(s + F.floor((e - s) / 2).cast("long"))
    return b.withColumn("mid_utc", mid)


def unpivot_schedule(schedule: DataFrame, slots: int = 5) -> DataFrame:
    """Wide schedule to one row per slot with a label: year, trimmed event,
    label, standard label, slot and start."""
    present = [i for i in range(1, slots + 1) if f"Session{i}" in schedule.columns]
    items = [F.struct(F.lit(i).alias("slot"), F.col(f"Session{i}").alias("session"),
                      (F.col(f"Session{i}DateUtc") if f"Session{i}DateUtc" in schedule.columns
                       else F.lit(None).cast("timestamp")).alias("start_utc"))
             for i in present]
    long = schedule.select(F.col("year").cast("int").alias("year"),
                           T.strip("EventName").alias("gp_name"),
                           F.inline(F.array(*items)))
    return (long.where(F.col("session").isNotNull())
            .select("year", "gp_name", "session", T.schedule_label("session").alias("label_std"),
                    F.col("slot").cast("int").alias("slot"), "start_utc")
            .distinct())


def scheduled_practice(schedule: DataFrame) -> DataFrame:
    """Scheduled practice sessions: (year, gp_name, session FPN, start_utc),
    one per year, event and label."""
    u = unpivot_schedule(schedule)
    p = u.where(T.is_scheduled_practice("session"))
    return (p.groupBy("year", "gp_name", F.col("label_std").alias("session"))
            .agg(F.min("start_utc").alias("start_utc")))


def pad_windows(sessions: DataFrame, start: str = "start_utc", before_h: float = 2.0,
                after_h: float = 1.0) -> DataFrame:
    """Fetch window [start - before, start + after] and its UTC dates."""
    s = F.unix_micros(start)
    return (sessions
            .withColumn("window_start", F.timestamp_micros(s - int(before_h * 3600 * _US)))
            .withColumn("window_end", F.timestamp_micros(s + int(after_h * 3600 * _US)))
            .withColumn("start_date", F.to_date("window_start"))
            .withColumn("end_date", F.to_date("window_end")))


def rebuild_timestamps(laps: DataFrame, keys: list[str], ts: str = "timestamp_utc",
                       order: tuple[str, ...] = ("lap_number", "driver"),
                       out: str = "rebuilt_utc", clock_by: str | None = None) -> DataFrame:
    """Per-lap clock for sessions whose stamps are all equal or all null.

    Each lap gets the anchor (the shared stamp, or the epoch) plus the sum
    of lap times of the session's earlier rows in ``order``, null or NaN
    counting as 0.  Other sessions keep their stamps, and rows with a null
    key pass through unchanged.  With ``clock_by``, such as the driver, each
    of its values has a clock of its own, of lap times in whole microseconds.
    """
    w_all = Window.partitionBy(*keys)
    lap_us = F.coalesce(T.finite("lap_time_s") * _US, F.lit(0.0))
    if clock_by:
        lap_us = F.round(lap_us)
    w_run = (Window.partitionBy(*keys, *([clock_by] if clock_by else [])).orderBy(*[F.col(o).asc_nulls_last() for o in order])
             .rowsBetween(Window.unboundedPreceding, -1))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    uniform = (F.count(ts).over(w_all) == 0) | (
        (F.min(ts).over(w_all) == F.max(ts).over(w_all)) & (F.count(ts).over(w_all) == F.count(F.lit(1)).over(w_all)))
    anchor = F.coalesce(F.unix_micros(F.min(ts).over(w_all)), F.lit(0))
    earlier = F.coalesce(F.sum(lap_us).over(w_run), F.lit(0.0))
    rebuilt = F.timestamp_micros(anchor + F.round(earlier).cast("long"))
    return laps.withColumn(out, F.when(~null_key & uniform, rebuilt).otherwise(F.col(ts)))


def count_in_windows(windows: DataFrame, keys: list[str], start: str, end: str,
                     points: DataFrame, ts: str, by: tuple[str, ...] = (),
                     bucket_s: int = 3600) -> DataFrame:
    """Number of ``points`` rows with ``ts`` in [start, end] per window.

    An interval join: points are first reduced to a count per ``by`` value
    and exact time, windows are exploded into the time buckets they span,
    and the two are equi-joined on ``by`` and bucket before the range test.
    Work grows with windows times their length, never with all
    window-point pairs.  Returns ``keys`` and ``_hits`` for windows with at
    least one point.
    """
    b_us = bucket_s * _US
    by = list(by)
    present = F.col(ts).isNotNull()
    for c in by:
        present = present & F.col(c).isNotNull()
    counts = (points.where(present)
              .groupBy(*by, F.unix_micros(ts).alias("_pt")).agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_b", F.floor(F.col("_pt") / b_us).cast("long")))
    w = windows.select(*keys, *[c for c in by if c not in keys],
                       F.unix_micros(start).alias("_s"), F.unix_micros(end).alias("_e"))
    wb = w.withColumn("_b", F.explode(F.sequence(F.floor(F.col("_s") / b_us).cast("long"),
                                                 F.floor(F.col("_e") / b_us).cast("long"))))
    hits = (wb.join(counts, [*by, "_b"])
            .where((F.col("_pt") >= F.col("_s")) & (F.col("_pt") <= F.col("_e")))
            .groupBy(*keys).agg(F.sum("_n").alias("_hits")))
    return hits
