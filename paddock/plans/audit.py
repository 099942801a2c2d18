"""Audits of stored laps and weather: coverage, alignment and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import text as T
from paddock.operators import quality as Q
from paddock.operators.asof import asof_probe
from paddock.operators.lookup import attach_circuit, attach_circuit_contains
from paddock.operators.temporal import (count_in_windows, pad_windows, scheduled_practice,
                                        session_bounds)
from paddock.session import prepare_session
from paddock.sources.tables import LAP_KEY, WEATHER_KEY, WEATHER_MEASURES, read_laps, read_table

SESSION_KEY = ["year", "gp_name", "session"]
COVERAGE_TOLERANCE_S = 3600
ALIGN_TOLERANCE_S = 2700


def coverage(laps: DataFrame, weather: DataFrame, tolerance_s: int = COVERAGE_TOLERANCE_S) -> DataFrame:
    """Per lap session, weather rows (any circuit) within the session's
    stamps widened by the tolerance; sessions with none are kept."""
    b = session_bounds(laps, SESSION_KEY).select(
        F.col("year").cast("int").alias("year"), "gp_name", "session", "start_utc", "end_utc")
    tol = tolerance_s * 1_000_000
    win = b.select(*SESSION_KEY, F.timestamp_micros(F.unix_micros("start_utc") - tol).alias("_ws"),
                   F.timestamp_micros(F.unix_micros("end_utc") + tol).alias("_we"))
    hits = count_in_windows(win, SESSION_KEY, "_ws", "_we", weather, "timestamp_utc")
    return (b.join(hits, SESSION_KEY, "left")
            .withColumn("weather_rows_in_window", F.coalesce(F.col("_hits"), F.lit(0)).cast("long"))
            .withColumn("has_weather", F.col("weather_rows_in_window") > 0)
            .drop("_hits"))


def weather_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Weather rows in each lap session's window widened by 60 minutes."""
    prepare_session(spark)
    return coverage(read_laps(spark, root), read_table(spark, root, "weather_log"))


def coverage_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of lap sessions with any weather in their widened window."""
    cov = weather_coverage(spark, root)
    return cov.agg(F.count(F.lit(1)).alias("sessions_checked"),
                   F.count_if("has_weather").alias("sessions_with_weather")).withColumn(
        "rate", F.coalesce(F.try_divide(F.col("sessions_with_weather"), F.col("sessions_checked")),
                           F.lit(0.0)))


def season_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per season: distinct session labels, sessions and sessions with weather."""
    cov = weather_coverage(spark, root).where(F.col("year").isNotNull())
    return cov.groupBy("year").agg(F.count_distinct("session").alias("session_labels"),
                                   F.count(F.lit(1)).alias("sessions"),
                                   F.count_if("has_weather").alias("sessions_with_weather"))


def session_joinability(spark: SparkSession, root: str) -> DataFrame:
    """Share of distinct lap session stamps with a same-circuit reading
    within 60 minutes; ``(0, 0.0)`` when either input is empty."""
    prepare_session(spark)
    return joinability(read_laps(spark, root), read_table(spark, root, "weather_log"),
                       read_table(spark, root, "circuits"))


def joinability(laps: DataFrame, weather: DataFrame, circuits: DataFrame,
                tolerance_s: int = COVERAGE_TOLERANCE_S) -> DataFrame:
    stamps = (laps.where(F.col("timestamp_utc").isNotNull())
              .select("year", "gp_name", "session", "timestamp_utc").distinct())
    mapped = attach_circuit_contains(stamps, "gp_name", circuits).withColumn(
        "_ck", T.norm_key("circuit_id"))
    wx = weather.select(T.norm_key("circuit_id").alias("_ck"), "timestamp_utc")
    probes = (mapped.where(F.col("_ck").isNotNull())
              .select("_ck", F.unix_micros("timestamp_utc").alias("_t")).distinct())
    hits = asof_probe(probes, wx, ["_ck"], "timestamp_utc", [], tolerance_s=tolerance_s)
    hits = hits.where(F.col("_match").isNotNull()).select("_ck", "_t", F.lit(True).alias("_hit"))
    j = mapped.withColumn("_t", F.unix_micros("timestamp_utc")).join(hits, ["_ck", "_t"], "left")
    wx_rows = weather.agg(F.count(F.lit(1)).alias("_wx"))
    res = j.agg(F.count(F.lit(1)).alias("_checked"), F.count_if(F.col("_hit")).alias("_matched"))
    return res.crossJoin(wx_rows).select(
        F.when(F.col("_wx") > 0, F.col("_checked")).otherwise(F.lit(0)).cast("long").alias("checked"),
        F.when(F.col("_wx") > 0, F.coalesce(F.try_divide(F.col("_matched"), F.col("_checked")),
                                            F.lit(0.0))).otherwise(F.lit(0.0)).alias("rate"))


def coverage_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Scheduled practice sessions against circuit-days with weather."""
    prepare_session(spark)
    sched = scheduled_practice(read_table(spark, root, "schedule"))
    wx = read_table(spark, root, "weather_log")
    expected = sched.agg(F.count(F.lit(1)).alias("sessions_expected"))
    days = (wx.where(F.col("circuit_id").isNotNull() & F.col("timestamp_utc").isNotNull())
            .agg(F.count_distinct("circuit_id", F.to_date("timestamp_utc")).alias("circuit_days_with_weather")))
    return expected.crossJoin(days).withColumn(
        "ratio", F.try_divide(F.col("circuit_days_with_weather"), F.col("sessions_expected")))


def pending_windows(spark: SparkSession, root: str) -> DataFrame:
    """Practice sessions with a known circuit and no stored reading in their
    padded window: the weather fetch work list."""
    prepare_session(spark)
    sched = scheduled_practice(read_table(spark, root, "schedule")).where(F.col("start_utc").isNotNull())
    circuits = read_table(spark, root, "circuits")
    mapped = attach_circuit_contains(sched, "gp_name", circuits).where(F.col("circuit_id").isNotNull())
    win = pad_windows(mapped).withColumn("_ck", T.norm_key("circuit_id"))
    wx = read_table(spark, root, "weather_log").select(T.norm_key("circuit_id").alias("_ck"), "timestamp_utc")
    hits = count_in_windows(win, SESSION_KEY, "window_start", "window_end", wx, "timestamp_utc", by=("_ck",))
    return (win.join(hits, SESSION_KEY, "left_anti")
            .select("year", "gp_name", "session", "circuit_id", "start_utc", "window_start",
                    "window_end", "start_date", "end_date"))


def alignment_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per practice session, whether its circuit's weather covers it and has
    readings near its start and end."""
    prepare_session(spark)
    laps = read_laps(spark, root).withColumn("session", T.audit_session("session"))
    laps = laps.where(F.col("session").isin("FP1", "FP2", "FP3")
                      & F.col("year").isNotNull() & F.col("gp_name").isNotNull())
    sessions = (laps.groupBy(F.col("year").cast("int").alias("year"), "gp_name", "session")
                .agg(F.min("timestamp_utc").alias("session_start_utc"),
                     F.max("timestamp_utc").alias("session_end_utc")))
    circuits = read_table(spark, root, "circuits")
    sessions = attach_circuit(sessions, "gp_name", circuits).withColumn("_ck", T.norm_key("circuit_id"))
    wx = (read_table(spark, root, "weather_log")
          .where(F.col("circuit_id").isNotNull() & F.col("timestamp_utc").isNotNull())
          .select(T.norm_key("circuit_id").alias("_ck"), "timestamp_utc"))
    span = wx.groupBy("_ck").agg(F.min("timestamp_utc").alias("wx_min_utc"),
                                 F.max("timestamp_utc").alias("wx_max_utc"))
    bounds = sessions.where(F.col("_ck").isNotNull()).select(
        "_ck", F.explode(F.array(F.unix_micros("session_start_utc"),
                                 F.unix_micros("session_end_utc"))).alias("_t")) \
        .where(F.col("_t").isNotNull()).distinct()
    near = asof_probe(bounds, wx, ["_ck"], "timestamp_utc", [], tolerance_s=None)
    near = near.select("_ck", "_t", F.timestamp_micros(F.col("_match._rt")).alias("_near"))
    ns = near.select("_ck", F.col("_t").alias("_ts"), F.col("_near").alias("nearest_wx_at_start_utc"))
    ne = near.select("_ck", F.col("_t").alias("_te"), F.col("_near").alias("nearest_wx_at_end_utc"))
    s = (sessions.withColumn("_ts", F.unix_micros("session_start_utc"))
         .withColumn("_te", F.unix_micros("session_end_utc"))
         .join(span, "_ck", "left").join(ns, ["_ck", "_ts"], "left").join(ne, ["_ck", "_te"], "left"))
    gap_s = F.abs(F.unix_micros("session_start_utc") - F.unix_micros("nearest_wx_at_start_utc")) / 1e6
    gap_e = F.abs(F.unix_micros("session_end_utc") - F.unix_micros("nearest_wx_at_end_utc")) / 1e6
    overlap = F.coalesce((F.col("wx_min_utc") <= F.col("session_end_utc"))
                         & (F.col("wx_max_utc") >= F.col("session_start_utc")), F.lit(False))
    ok_s = F.coalesce(gap_s <= ALIGN_TOLERANCE_S, F.lit(False))
    ok_e = F.coalesce(gap_e <= ALIGN_TOLERANCE_S, F.lit(False))
    return s.select(
        F.concat_ws("|", F.col("year").cast("string"), "gp_name", "session").alias("event_key"),
        "year", "gp_name", "session", "circuit_id", "session_start_utc", "session_end_utc",
        "wx_min_utc", "wx_max_utc", "nearest_wx_at_start_utc",
        F.floor(gap_s).cast("long").alias("delta_start_sec"), "nearest_wx_at_end_utc",
        F.floor(gap_e).cast("long").alias("delta_end_sec"),
        overlap.alias("has_overlap"), ok_s.alias("ok_start"), ok_e.alias("ok_end"),
        (overlap & ok_s & ok_e).alias("passes_all_checks"))


def missingness(spark: SparkSession, root: str) -> DataFrame:
    """Null count and rate of the weather measures and condition."""
    prepare_session(spark)
    return Q.missingness(read_table(spark, root, "weather_log"), [*WEATHER_MEASURES, "weather_main"])


def numeric_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Minimum, maximum and mean of lap times and weather measures."""
    prepare_session(spark)
    laps = Q.numeric_ranges(read_laps(spark, root), [("lap_time_s", "lap_time_s")])
    wx = Q.numeric_ranges(read_table(spark, root, "weather_log"), [(c, c) for c in WEATHER_MEASURES])
    return laps.unionByName(wx)


def duplicate_counts(spark: SparkSession, root: str) -> DataFrame:
    """Surplus rows and rows in repeated groups on each natural key."""
    prepare_session(spark)
    return (Q.duplicate_counts(read_laps(spark, root), LAP_KEY, "laps")
            .unionByName(Q.duplicate_counts(read_table(spark, root, "weather_log"), WEATHER_KEY, "weather_log")))


def range_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Lap times outside 30-200 s and humidity outside 0-100, with the first
    five examples of each."""
    prepare_session(spark)
    return (Q.range_anomalies(read_laps(spark, root), "lap_time", "lap_time_s", 30.0, 200.0)
            .unionByName(Q.range_anomalies(read_table(spark, root, "weather_log"), "humidity",
                                           "humidity_pct", 0.0, 100.0)))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row count, keys, time range, years and sessions of laps and weather."""
    prepare_session(spark)
    return (Q.table_profile(read_laps(spark, root), "laps", LAP_KEY, "timestamp_utc", SESSION_KEY)
            .unionByName(Q.table_profile(read_table(spark, root, "weather_log"), "weather_log",
                                         WEATHER_KEY, "timestamp_utc", None)))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One nested report row auditing laps and weather together.

    Sections: table summary, session coverage, joinability, completeness
    (missingness), distributions, duplicates and anomalies.  Each section
    is a small aggregate; the report is their one-row combination, with
    per-column metrics as maps and the anomaly examples as an array.
    """
    prepare_session(spark)
    laps = read_laps(spark, root)
    wx = read_table(spark, root, "weather_log")
    circuits = read_table(spark, root, "circuits")
    summary = table_profile(spark, root).agg(
        F.map_from_entries(F.collect_list(F.struct("table", F.struct(
            "rows", "distinct_keys", "blank_keys", "min_time", "max_time", "years", "sessions"))))
        .alias("summary"))
    cov = coverage(laps, wx).agg(
        F.struct(F.count(F.lit(1)).alias("sessions_checked"),
                 F.count_if("has_weather").alias("sessions_with_weather"),
                 F.coalesce(F.avg(F.col("has_weather").cast("double")), F.lit(0.0)).alias("rate"))
        .alias("coverage"))
    joinab = joinability(laps, wx, circuits).select(F.struct("checked", "rate").alias("joinability"))
    miss = Q.missingness(wx, [*WEATHER_MEASURES, "weather_main"]).agg(
        F.map_from_entries(F.collect_list(F.struct("column", F.struct("rows", "nulls", "rate"))))
        .alias("completeness"))
    dist = numeric_ranges(spark, root).agg(
        F.map_from_entries(F.collect_list(F.struct("column", F.struct("min", "max", "mean"))))
        .alias("distributions"))
    dups = duplicate_counts(spark, root).agg(
        F.map_from_entries(F.collect_list(F.struct("table", F.struct("groups", "surplus", "in_repeated"))))
        .alias("duplicates"))
    anom = range_anomalies(spark, root).agg(
        F.sort_array(F.collect_list(F.struct("rule", "rank", "count", "value"))).alias("anomalies"))
    parts = [summary, cov, joinab, miss, dist, dups, anom]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out.withColumn("joinability_target_met", F.col("joinability.rate") >= 0.95)


# Reference SQL (DuckDB dialect, tables as views under their own names).

STRIP = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"

COVERAGE_CTE = """
sessions AS (
  SELECT year, gp_name, session, min(timestamp_utc) AS start_utc, max(timestamp_utc) AS end_utc
  FROM laps
  WHERE year IS NOT NULL AND gp_name IS NOT NULL AND session IS NOT NULL AND timestamp_utc IS NOT NULL
  GROUP BY year, gp_name, session),
coverage AS (
  SELECT s.*, (SELECT count(*) FROM weather_log w
               WHERE w.timestamp_utc BETWEEN s.start_utc - INTERVAL 60 MINUTE
                                         AND s.end_utc + INTERVAL 60 MINUTE) AS weather_rows_in_window
  FROM sessions s)"""

WEATHER_COVERAGE_SQL = f"""WITH {COVERAGE_CTE}
SELECT year, gp_name, session, start_utc, end_utc, weather_rows_in_window,
       weather_rows_in_window > 0 AS has_weather FROM coverage"""

COVERAGE_RATE_SQL = f"""WITH {COVERAGE_CTE}
SELECT count(*) AS sessions_checked, count_if(weather_rows_in_window > 0) AS sessions_with_weather,
       coalesce(count_if(weather_rows_in_window > 0) / nullif(count(*), 0), 0.0) AS rate
FROM coverage"""

SEASON_COVERAGE_SQL = f"""WITH {COVERAGE_CTE}
SELECT year, count(DISTINCT session) AS session_labels, count(*) AS sessions,
       count_if(weather_rows_in_window > 0) AS sessions_with_weather
FROM coverage WHERE year IS NOT NULL GROUP BY year"""

COVERAGE_ESTIMATE_SQL = """
WITH slots AS (""" + "\n  UNION ALL ".join(
    f"SELECT year, {STRIP.format('EventName')} AS gp_name, Session{i} AS session FROM schedule"
    for i in range(1, 6)) + """),
expected AS (SELECT count(*) AS n FROM (
  SELECT DISTINCT year, gp_name, regexp_extract(lower(session), 'practice ([1-3])', 1)
  FROM slots WHERE regexp_matches(lower(session), 'practice [1-3]'))),
days AS (SELECT count(*) AS n FROM (
  SELECT DISTINCT circuit_id, CAST(timezone('UTC', timestamp_utc) AS DATE)
  FROM weather_log WHERE circuit_id IS NOT NULL AND timestamp_utc IS NOT NULL))
SELECT expected.n AS sessions_expected, days.n AS circuit_days_with_weather,
       CASE WHEN expected.n > 0 THEN days.n / expected.n END AS ratio
FROM expected, days"""

MEASURES = ["temp_c", "humidity_pct", "precip_mm", "wind_speed_ms"]

MISSINGNESS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS \"column\", count(*) AS rows, count_if({c} IS NULL OR isnan({c})) AS nulls, "
     f"coalesce(count_if({c} IS NULL OR isnan({c})) / nullif(count(*), 0), 0.0) AS rate FROM weather_log"
     for c in MEASURES]
    + ["SELECT 'weather_main', count(*), count_if(weather_main IS NULL OR "
       f"{STRIP.format('weather_main')} IN ('', 'None', 'nan')), "
       "coalesce(count_if(weather_main IS NULL OR "
       f"{STRIP.format('weather_main')} IN ('', 'None', 'nan')) / nullif(count(*), 0), 0.0) FROM weather_log"])

NUMERIC_RANGES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS \"column\", min(v) AS min, max(v) AS max, avg(v) AS mean FROM "
    f"(SELECT {c} AS v FROM {t} WHERE {c} IS NOT NULL AND NOT isnan({c}) AND NOT isinf({c})) HAVING count(*) > 0"
    for t, c in [("laps", "lap_time_s")] + [("weather_log", m) for m in MEASURES])

DUPLICATE_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", count(*) AS groups, coalesce(sum(n - 1), 0)::BIGINT AS surplus, "
    f"coalesce(sum(CASE WHEN n > 1 THEN n END), 0)::BIGINT AS in_repeated "
    f"FROM (SELECT count(*) AS n FROM {t} GROUP BY {keys})"
    for t, keys in [("laps", "year, gp_name, session, driver, lap_number"),
                    ("weather_log", "circuit_id, timestamp_utc")])

TABLE_PROFILE_SQL = f"""
SELECT 'laps' AS "table", count(*) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT year, gp_name, session, driver, lap_number FROM laps)) AS distinct_keys,
       count_if(year IS NULL OR gp_name IS NULL OR session IS NULL OR driver IS NULL OR lap_number IS NULL
                OR {STRIP.format('gp_name')} = '' OR {STRIP.format('session')} = '' OR {STRIP.format('driver')} = '') AS blank_keys,
       min(timestamp_utc) AS min_time, max(timestamp_utc) AS max_time,
       count(DISTINCT year(timestamp_utc)) AS years,
       (SELECT count(*) FROM (SELECT DISTINCT year, gp_name, session FROM laps)) AS sessions
FROM laps
UNION ALL
SELECT 'weather_log', count(*),
       (SELECT count(*) FROM (SELECT DISTINCT circuit_id, timestamp_utc FROM weather_log)),
       count_if(circuit_id IS NULL OR timestamp_utc IS NULL OR {STRIP.format('circuit_id')} = ''),
       min(timestamp_utc), max(timestamp_utc), count(DISTINCT year(timestamp_utc)), NULL
FROM weather_log"""

ALIAS_KEYS_CTE = f"""
alias_keys AS (
  SELECT c.circuit_id, c.list_position, lower({STRIP.format('a.alias')}) AS k
  FROM circuits c, unnest(c.aliases) AS a(alias))"""

SESSION_JOINABILITY_SQL = f"""
WITH {ALIAS_KEYS_CTE},
stamps AS (SELECT DISTINCT year, gp_name, session, timestamp_utc FROM laps WHERE timestamp_utc IS NOT NULL),
names AS (SELECT DISTINCT gp_name FROM stamps WHERE gp_name IS NOT NULL),
hits AS (SELECT n.gp_name, arg_min(a.circuit_id, a.list_position) AS circuit_id
         FROM names n JOIN alias_keys a ON a.k <> ''
          AND (contains(lower({STRIP.format('n.gp_name')}), a.k) OR contains(a.k, lower({STRIP.format('n.gp_name')})))
         GROUP BY n.gp_name),
keyed AS (SELECT s.timestamp_utc, lower({STRIP.format('h.circuit_id')}) AS ck
          FROM stamps s LEFT JOIN hits h ON s.gp_name = h.gp_name),
marked AS (SELECT EXISTS (SELECT 1 FROM weather_log w
                          WHERE lower({STRIP.format('w.circuit_id')}) = keyed.ck
                            AND w.timestamp_utc BETWEEN keyed.timestamp_utc - INTERVAL 60 MINUTE
                                                    AND keyed.timestamp_utc + INTERVAL 60 MINUTE) AS hit
           FROM keyed)
SELECT CASE WHEN (SELECT count(*) FROM weather_log) > 0 THEN count(*) ELSE 0 END::BIGINT AS checked,
       CASE WHEN (SELECT count(*) FROM weather_log) > 0 AND count(*) > 0
            THEN count_if(hit) / count(*) ELSE 0.0 END AS rate
FROM marked"""

PENDING_WINDOWS_SQL = f"""
WITH {ALIAS_KEYS_CTE},
slots AS (""" + "\n  UNION ALL ".join(
    f"SELECT year, {STRIP.format('EventName')} AS gp_name, Session{i} AS session, Session{i}DateUtc AS start_utc FROM schedule"
    for i in range(1, 6)) + f"""),
practice AS (
  SELECT year, gp_name, 'FP' || regexp_extract(lower(session), 'practice ([1-3])', 1) AS session,
         min(start_utc) AS start_utc
  FROM slots WHERE session IS NOT NULL AND regexp_matches(lower(session), 'practice [1-3]')
  GROUP BY ALL),
hits AS (SELECT p.gp_name, arg_min(a.circuit_id, a.list_position) AS circuit_id
         FROM (SELECT DISTINCT gp_name FROM practice) p JOIN alias_keys a ON a.k <> ''
          AND (contains(lower(p.gp_name), a.k) OR contains(a.k, lower(p.gp_name)))
         GROUP BY p.gp_name),
win AS (SELECT p.year, p.gp_name, p.session, h.circuit_id, p.start_utc,
               p.start_utc - INTERVAL 2 HOUR AS window_start, p.start_utc + INTERVAL 1 HOUR AS window_end
        FROM practice p JOIN hits h ON p.gp_name = h.gp_name
        WHERE p.start_utc IS NOT NULL AND h.circuit_id IS NOT NULL)
SELECT year, gp_name, session, circuit_id, start_utc, window_start, window_end,
       CAST(timezone('UTC', window_start) AS DATE) AS start_date,
       CAST(timezone('UTC', window_end) AS DATE) AS end_date
FROM win
WHERE NOT EXISTS (SELECT 1 FROM weather_log w
                  WHERE lower({STRIP.format('w.circuit_id')}) = lower({STRIP.format('win.circuit_id')})
                    AND w.timestamp_utc BETWEEN win.window_start AND win.window_end)"""

RANGE_ANOMALIES_SQL = """
WITH lap AS (SELECT lap_time_s AS v FROM laps
             WHERE lap_time_s IS NOT NULL AND NOT isnan(lap_time_s) AND NOT isinf(lap_time_s)
               AND (lap_time_s < 30 OR lap_time_s > 200)),
hum AS (SELECT humidity_pct AS v FROM weather_log
        WHERE humidity_pct IS NOT NULL AND NOT isnan(humidity_pct) AND NOT isinf(humidity_pct)
          AND (humidity_pct < 0 OR humidity_pct > 100))
SELECT 'lap_time' AS rule, (SELECT count(*) FROM lap) AS count, CAST(rk AS INTEGER) AS rank, v AS value
FROM (SELECT v, row_number() OVER (ORDER BY v) AS rk FROM lap) WHERE rk <= 5
UNION ALL SELECT 'lap_time', 0, NULL, NULL WHERE (SELECT count(*) FROM lap) = 0
UNION ALL
SELECT 'humidity', (SELECT count(*) FROM hum), CAST(rk AS INTEGER), v
FROM (SELECT v, row_number() OVER (ORDER BY v) AS rk FROM hum) WHERE rk <= 5
UNION ALL SELECT 'humidity', 0, NULL, NULL WHERE (SELECT count(*) FROM hum) = 0"""

AUDIT_SESSION_TEXT = (
    "CASE WHEN regexp_matches(k, '^(fp ?|p|practice |free practice )[1-3]$') THEN 'FP' || right(k, 1) "
    "ELSE session END")

ALIGNMENT_AUDIT_SQL = f"""
WITH {ALIAS_KEYS_CTE},
alias_last AS (SELECT k, arg_max(circuit_id, list_position) AS circuit_id FROM alias_keys WHERE k <> '' GROUP BY k),
keyed AS (
  SELECT year, gp_name, session, timestamp_utc,
         regexp_replace(regexp_replace(regexp_replace(lower({STRIP.format('session')}), '[-_]', ' ', 'g'),
                        '\\s+', ' ', 'g'), '^\\s+|\\s+$', '', 'g') AS k
  FROM laps WHERE year IS NOT NULL AND gp_name IS NOT NULL),
sessions AS (
  SELECT year, gp_name, {AUDIT_SESSION_TEXT} AS session, min(timestamp_utc) AS s, max(timestamp_utc) AS e
  FROM keyed GROUP BY ALL HAVING {AUDIT_SESSION_TEXT} IN ('FP1', 'FP2', 'FP3')),
mapped AS (
  SELECT s.*, a.circuit_id, lower({STRIP.format('a.circuit_id')}) AS ck
  FROM sessions s LEFT JOIN alias_last a ON lower({STRIP.format('s.gp_name')}) = a.k),
wx AS (SELECT lower({STRIP.format('circuit_id')}) AS ck, timestamp_utc AS ts FROM weather_log
       WHERE circuit_id IS NOT NULL AND timestamp_utc IS NOT NULL),
span AS (SELECT ck, min(ts) AS mn, max(ts) AS mx FROM wx GROUP BY ck),
near_s AS (
  SELECT * FROM (
    SELECT m.year, m.gp_name, m.session, w.ts,
           row_number() OVER (PARTITION BY m.year, m.gp_name, m.session
                              ORDER BY abs(epoch_us(w.ts) - epoch_us(m.s)), w.ts) AS rk
    FROM mapped m JOIN wx w ON m.ck = w.ck WHERE m.s IS NOT NULL) WHERE rk = 1),
near_e AS (
  SELECT * FROM (
    SELECT m.year, m.gp_name, m.session, w.ts,
           row_number() OVER (PARTITION BY m.year, m.gp_name, m.session
                              ORDER BY abs(epoch_us(w.ts) - epoch_us(m.e)), w.ts) AS rk
    FROM mapped m JOIN wx w ON m.ck = w.ck WHERE m.e IS NOT NULL) WHERE rk = 1),
joined AS (
  SELECT m.*, sp.mn, sp.mx, ns.ts AS ns_ts, ne.ts AS ne_ts,
         abs(epoch_us(m.s) - epoch_us(ns.ts)) / 1e6 AS gs, abs(epoch_us(m.e) - epoch_us(ne.ts)) / 1e6 AS ge
  FROM mapped m LEFT JOIN span sp ON m.ck = sp.ck
  LEFT JOIN near_s ns ON m.year = ns.year AND m.gp_name = ns.gp_name AND m.session = ns.session
  LEFT JOIN near_e ne ON m.year = ne.year AND m.gp_name = ne.gp_name AND m.session = ne.session)
SELECT concat_ws('|', CAST(year AS VARCHAR), gp_name, session) AS event_key, year, gp_name, session,
       circuit_id, s AS session_start_utc, e AS session_end_utc, mn AS wx_min_utc, mx AS wx_max_utc,
       ns_ts AS nearest_wx_at_start_utc, CAST(floor(gs) AS BIGINT) AS delta_start_sec,
       ne_ts AS nearest_wx_at_end_utc, CAST(floor(ge) AS BIGINT) AS delta_end_sec,
       coalesce(mn <= e AND mx >= s, false) AS has_overlap,
       coalesce(gs <= 2700, false) AS ok_start, coalesce(ge <= 2700, false) AS ok_end,
       coalesce(mn <= e AND mx >= s, false) AND coalesce(gs <= 2700, false) AND coalesce(ge <= 2700, false)
         AS passes_all_checks
FROM joined"""
