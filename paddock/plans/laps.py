"""Jobs over the stored lap table, the schedule and the circuit list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import text as T
from paddock.operators import stats as S
from paddock.operators.clean import clean_laps as clean_laps_op
from paddock.operators.order import with_global_position
from paddock.operators.lookup import (attach_circuit_contains, resolve_alias as resolve_alias_op,
                                      resolve_alias_contains as resolve_contains_op)
from paddock.plans.joined import CLEAN_LAPS_CTE, STRIP
from paddock.operators.temporal import (rebuild_timestamps as rebuild_op, scheduled_practice,
                                        session_bounds as bounds_op, unpivot_schedule as unpivot_op)
from paddock.session import prepare_session, work_path
from paddock.sources.sinks import write_table
from paddock.sources.tables import read_table

SESSION_KEY = ["year", "gp_name", "session"]


def clean_laps(spark: SparkSession, root: str) -> DataFrame:
    """Clean stored laps, writing the kept rows and the per-rule funnel.

    Returns the cleaned table as written.
    """
    prepare_session(spark)
    kept, funnel = clean_laps_op(read_table(spark, root, "laps"))
    path = work_path(spark, "clean_laps")
    write_table(kept, path)
    write_table(funnel.coalesce(1), path + "_funnel", fmt="json")
    return spark.read.parquet(path)


def session_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Earliest, latest and midpoint lap stamp per stored session."""
    prepare_session(spark)
    return bounds_op(read_table(spark, root, "laps"), SESSION_KEY).select(
        F.col("year").cast("int").alias("year"), "gp_name", "session",
        "start_utc", "end_utc", "mid_utc")


def sort_chronological(spark: SparkSession, root: str) -> DataFrame:
    """All laps in chronological order with a practice rank and position.

    The position comes from a range-partitioned sort with per-partition
    offsets, so no single task sees all rows.
    """
    prepare_session(spark)
    laps = read_table(spark, root, "laps").select(
        F.col("year").cast("int").alias("year"), "gp_name", "session",
        T.session_rank("session").alias("session_rank"), "driver",
        F.col("lap_number").cast("int").alias("lap_number"), "timestamp_utc")
    order = [F.col(c).asc_nulls_last() for c in
             ("year", "timestamp_utc", "session_rank", "gp_name", "driver", "lap_number")]
    return with_global_position(laps, order, "ord").select(
        "ord", "year", "gp_name", "session", "session_rank", "driver", "lap_number", "timestamp_utc")


def normalize_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct stored session label with its standard practice label."""
    prepare_session(spark)
    laps = read_table(spark, root, "laps")
    return (laps.groupBy("session").agg(F.count(F.lit(1)).alias("rows"))
            .select("session", T.audit_session("session").alias("normalized"), "rows"))


def decode_track_status(spark: SparkSession, root: str) -> DataFrame:
    """Laps per stored track status code with its decoded meaning."""
    prepare_session(spark)
    laps = read_table(spark, root, "laps")
    return (laps.groupBy("track_status").agg(F.count(F.lit(1)).alias("rows"))
            .select("track_status", T.decode_track_status("track_status").alias("decoded"), "rows"))


def value_counts(spark: SparkSession, root: str, col: str = "compound_code",
                 null_label: str | None = None) -> DataFrame:
    """Count and percent of all laps for each value of ``col``."""
    prepare_session(spark)
    return S.value_counts(read_table(spark, root, "laps"), col, null_label)


def rebuild_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Per-lap clock rebuilt for sessions stamped only with their start."""
    prepare_session(spark)
    laps = read_table(spark, root, "laps")
    return rebuild_op(laps, SESSION_KEY).select(
        F.col("year").cast("int").alias("year"), "gp_name", "session", "driver",
        F.col("lap_number").cast("int").alias("lap_number"), "timestamp_utc", "rebuilt_utc")


def unpivot_schedule(spark: SparkSession, root: str) -> DataFrame:
    """One row per scheduled session with its standard label."""
    prepare_session(spark)
    return unpivot_op(read_table(spark, root, "schedule"))


def missing_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled practice sessions with no stored laps: the lap work list."""
    prepare_session(spark)
    sched = scheduled_practice(read_table(spark, root, "schedule"))
    laps = read_table(spark, root, "laps")
    have = (laps.select(F.col("year").cast("int").alias("_y"), T.norm_key("gp_name").alias("_g"),
                        T.audit_session("session").alias("_s")).distinct())
    cond = ((sched["year"] == have["_y"]) & (F.lower(sched["gp_name"]) == have["_g"])
            & (sched["session"] == have["_s"]))
    return sched.join(have, cond, "left_anti").select("year", "gp_name", "session", "start_utc")


def resolve_alias(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct lap event name with its circuit by exact alias."""
    prepare_session(spark)
    return resolve_alias_op(read_table(spark, root, "laps"), "gp_name", read_table(spark, root, "circuits"))


def resolve_alias_contains(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct scheduled event name with its circuit by containment."""
    prepare_session(spark)
    return resolve_contains_op(read_table(spark, root, "schedule"), "EventName",
                               read_table(spark, root, "circuits")).withColumnRenamed("EventName", "gp_name")


def session_starts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct practice starts per circuit from the schedule; only if the
    schedule gives none at all, from each practice session's first lap."""
    prepare_session(spark)
    circuits = read_table(spark, root, "circuits")
    sched = unpivot_op(read_table(spark, root, "schedule"))
    sched = sched.where(T.is_scheduled_practice("session") & F.col("start_utc").isNotNull())
    from_sched = (attach_circuit_contains(sched, "gp_name", circuits, use_name=True)
                  .where(F.col("circuit_id").isNotNull())
                  .select("circuit_id", "year", F.col("label_std").alias("session"), "start_utc")
                  .distinct())
    laps = read_table(spark, root, "laps").withColumn("session", T.audit_session("session"))
    laps = laps.where(F.col("session").isin("FP1", "FP2", "FP3"))
    firsts = (laps.where(F.col("timestamp_utc").isNotNull() & F.col("gp_name").isNotNull())
              .groupBy(F.col("year").cast("int").alias("year"), "gp_name", "session")
              .agg(F.min("timestamp_utc").alias("start_utc")))
    from_laps = (attach_circuit_contains(firsts, "gp_name", circuits, use_name=True)
                 .where(F.col("circuit_id").isNotNull())
                 .select("circuit_id", "year", "session", "start_utc").distinct())
    # The fallback is used only when the schedule yields nothing; the gate
    # is a one-row flag joined to every fallback row.
    gate = from_sched.limit(1).agg(F.count(F.lit(1)).alias("_have"))
    fallback = from_laps.crossJoin(F.broadcast(gate)).where(F.col("_have") == 0).drop("_have")
    return from_sched.unionByName(fallback)


# Reference SQL (DuckDB dialect, tables as views under their own names).

CLEAN_LAPS_SQL = f"WITH {CLEAN_LAPS_CTE}\nSELECT * FROM clean"

AUDIT_SESSION = ("CASE WHEN regexp_matches({k}, '^(fp ?|p|practice |free practice )[1-3]$') "
                 "THEN 'FP' || right({k}, 1) ELSE {raw} END")
SESSION_KEY_TEXT = ("regexp_replace(regexp_replace(regexp_replace(lower(" + STRIP.format("{c}") + "), "
                    "'[-_]', ' ', 'g'), '\\s+', ' ', 'g'), '^\\s+|\\s+$', '', 'g')")

SESSION_BOUNDS_SQL = """
SELECT year, gp_name, session, min(timestamp_utc) AS start_utc, max(timestamp_utc) AS end_utc,
       min(timestamp_utc) + to_microseconds((epoch_us(max(timestamp_utc)) - epoch_us(min(timestamp_utc))) // 2) AS mid_utc
FROM laps
WHERE year IS NOT NULL AND gp_name IS NOT NULL AND session IS NOT NULL AND timestamp_utc IS NOT NULL
GROUP BY year, gp_name, session"""

NORMALIZE_SESSIONS_SQL = f"""
WITH s AS (SELECT session, count(*) AS rows FROM laps GROUP BY session),
k AS (SELECT session, rows, {SESSION_KEY_TEXT.format(c='session')} AS key FROM s)
SELECT session, {AUDIT_SESSION.format(k='key', raw='session')} AS normalized, rows FROM k"""

DECODE_TRACK_STATUS_SQL = """
SELECT track_status, CASE regexp_extract(track_status, '([124567])[^124567]*$', 1)
    WHEN '1' THEN 'Track clear' WHEN '2' THEN 'Yellow flag' WHEN '4' THEN 'Safety Car'
    WHEN '5' THEN 'Red flag' WHEN '6' THEN 'VSC deployed' WHEN '7' THEN 'VSC ending'
    ELSE 'Unknown' END AS decoded, count(*) AS rows
FROM laps GROUP BY track_status"""

VALUE_COUNTS_SQL = """
SELECT compound_code AS value, count(*) AS count, 100.0 * count(*) / (SELECT count(*) FROM laps) AS pct
FROM laps GROUP BY compound_code"""

SCHEDULE_SLOTS_CTE = "slots AS (" + "\n  UNION ALL ".join(
    f"SELECT year, {STRIP.format('EventName')} AS gp_name, Session{i} AS session, {i} AS slot, "
    f"Session{i}DateUtc AS start_utc FROM schedule" for i in range(1, 6)) + ")"

UNPIVOT_SCHEDULE_SQL = f"""
WITH {SCHEDULE_SLOTS_CTE}
SELECT DISTINCT year, gp_name, session,
       CASE WHEN regexp_matches(lower(session), 'practice [1-3]')
            THEN 'FP' || regexp_extract(lower(session), 'practice ([1-3])', 1) ELSE session END AS label_std,
       slot, start_utc
FROM slots WHERE session IS NOT NULL"""

PRACTICE_CTE = f"""{SCHEDULE_SLOTS_CTE},
practice AS (
  SELECT year, gp_name, 'FP' || regexp_extract(lower(session), 'practice ([1-3])', 1) AS session,
         min(start_utc) AS start_utc
  FROM slots WHERE session IS NOT NULL AND regexp_matches(lower(session), 'practice [1-3]')
  GROUP BY ALL)"""

MISSING_SESSIONS_SQL = f"""
WITH {PRACTICE_CTE},
have AS (SELECT DISTINCT year, lower({STRIP.format('gp_name')}) AS g,
                {AUDIT_SESSION.format(k=SESSION_KEY_TEXT.format(c='session'), raw='session')} AS s
         FROM laps)
SELECT p.year, p.gp_name, p.session, p.start_utc FROM practice p
WHERE NOT EXISTS (SELECT 1 FROM have h WHERE h.year = p.year AND h.g = lower(p.gp_name) AND h.s = p.session)"""

ALIAS_KEYS_CTE = f"""
alias_keys AS (
  SELECT c.circuit_id, c.list_position, lower({STRIP.format('a.alias')}) AS k
  FROM circuits c, unnest(c.aliases) AS a(alias))"""

RESOLVE_ALIAS_SQL = f"""
WITH {ALIAS_KEYS_CTE},
best AS (SELECT k, arg_max(circuit_id, list_position) AS circuit_id FROM alias_keys WHERE k <> '' GROUP BY k),
names AS (SELECT DISTINCT gp_name FROM laps WHERE gp_name IS NOT NULL)
SELECT n.gp_name, b.circuit_id FROM names n LEFT JOIN best b ON lower({STRIP.format('n.gp_name')}) = b.k"""

RESOLVE_ALIAS_CONTAINS_SQL = f"""
WITH {ALIAS_KEYS_CTE},
names AS (SELECT DISTINCT {STRIP.format('EventName')} AS gp_name FROM schedule),
hits AS (SELECT n.gp_name, arg_min(a.circuit_id, a.list_position) AS circuit_id
         FROM names n JOIN alias_keys a
           ON a.k <> '' AND (contains(lower(n.gp_name), a.k) OR contains(a.k, lower(n.gp_name)))
         GROUP BY n.gp_name)
SELECT n.gp_name, h.circuit_id FROM names n LEFT JOIN hits h ON n.gp_name = h.gp_name"""
