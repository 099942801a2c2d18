"""The lap-weather modelling table and the jobs that read it.

``joined_laps`` is the core: clean laps, map each event to its circuit by
exact alias, and attach the nearest same-circuit reading within 90
minutes.  The as-of join probes distinct ``(circuit, stamp)`` points, so
laps are shuffled once, to be joined back to their matched reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import text as T
from paddock.operators import stats as S
from paddock.operators.asof import asof_join
from paddock.operators.clean import JOINED_LAP_TIME, VALID_LAP_TIME, clean_laps, in_range
from paddock.operators.lookup import attach_circuit, enrich_features, resolve_alias
from paddock.operators.weather import weather_for_join
from paddock.session import prepare_session, work_path
from paddock.sources.sinks import write_table, write_with_manifest
from paddock.sources.tables import FEATURE_COLUMNS, read_table

JOIN_TOLERANCE_S = 90 * 60
MATCH_QUALITY_S = 2700.0

JOINED_COLUMNS = [
    "year", "gp_name", "session", "circuit_id", "driver", "team", "stint_number",
    "compound_code", "tyre_age_laps", "lap_number", "lap_time_s", "track_status",
    "is_pb", "timestamp_utc_lap", "temp_c", "humidity_pct", "precip_mm",
    "wind_speed_ms", "local_hour", "weather_main", "weather_time_delta_sec",
    "matched_weather",
]
WEATHER_JOIN_COLS = ["temp_c", "humidity_pct", "precip_mm", "wind_speed_ms",
                     "local_hour", "weather_main"]


def laps_with_weather(laps: DataFrame, weather: DataFrame, circuits: DataFrame,
                      how: str = "inner", direction: str = "nearest",
                      tolerance_s: float = JOIN_TOLERANCE_S) -> DataFrame:
    """Clean laps with a circuit, each with its as-of weather reading."""
    return with_readings(laps_on_circuits(laps, circuits), weather, how, direction, tolerance_s)


def laps_on_circuits(laps: DataFrame, circuits: DataFrame) -> DataFrame:
    """Clean laps whose event has a circuit, with its id."""
    clean, _ = clean_laps(laps)
    return attach_circuit(clean, "gp_name", circuits).where(F.col("circuit_id").isNotNull())


def with_readings(laps: DataFrame, weather: DataFrame, how: str = "inner", direction: str = "nearest",
                  tolerance_s: float = JOIN_TOLERANCE_S) -> DataFrame:
    """Laps with a ``circuit_id``, each with its as-of weather reading."""
    mapped = laps.withColumn("_ck", T.norm_key("circuit_id"))
    wx = weather_for_join(weather, WEATHER_JOIN_COLS)
    out = asof_join(mapped, wx, ["_ck"], "timestamp_utc", "timestamp_utc", WEATHER_JOIN_COLS,
                    tolerance_s=tolerance_s, direction=direction, how=how,
                    delta_col="weather_time_delta_sec", matched_col="matched_weather")
    return (out.withColumnRenamed("timestamp_utc", "timestamp_utc_lap")
            .select(*JOINED_COLUMNS))


def joined_laps(spark: SparkSession, root: str) -> DataFrame:
    """The modelling table: one row per clean lap matched within 90 min."""
    prepare_session(spark)
    return laps_with_weather(read_table(spark, root, "laps"), read_table(spark, root, "weather_log"),
                             read_table(spark, root, "circuits"))


def join_laps_weather(spark: SparkSession, root: str) -> DataFrame:
    """Build and write the modelling table, with its side reports.

    Writes the joined table, the events with no circuit and the per-circuit
    count of laps without a reading; returns the joined table as written.
    """
    prepare_session(spark)
    laps = read_table(spark, root, "laps")
    circuits = read_table(spark, root, "circuits")
    both = laps_with_weather(laps, read_table(spark, root, "weather_log"), circuits, how="left").persist()
    path = work_path(spark, "joined_laps_weather")
    write_table(both.where("matched_weather"), path)
    unmapped = resolve_alias(laps, "gp_name", circuits).where(F.col("circuit_id").isNull())
    write_table(unmapped, path + "_unmapped_events")
    write_table(unmatched_counts(both), path + "_unmatched_by_circuit")
    both.unpersist()
    return spark.read.parquet(path)


def asof_backward_join(spark: SparkSession, root: str) -> DataFrame:
    """Every clean lap with a circuit and the latest reading at or before
    its stamp within 90 minutes (a causal, left as-of join)."""
    prepare_session(spark)
    out = laps_with_weather(read_table(spark, root, "laps"), read_table(spark, root, "weather_log"),
                            read_table(spark, root, "circuits"), how="left", direction="backward")
    return out.select("year", "gp_name", "session", "circuit_id", "driver", "lap_number",
                      "timestamp_utc_lap", "temp_c", "humidity_pct", "weather_time_delta_sec",
                      "matched_weather")


def unmatched_counts(laps: DataFrame) -> DataFrame:
    """Per circuit, all laps and those without a reading, where there are any."""
    return (laps.groupBy("circuit_id")
            .agg(F.count(F.lit(1)).alias("laps"), F.count_if(~F.col("matched_weather")).alias("unmatched"))
            .where(F.col("unmatched") > 0))


def unmatched_by_circuit(spark: SparkSession, root: str) -> DataFrame:
    """Per circuit, clean laps with no reading within the tolerance."""
    prepare_session(spark)
    return unmatched_counts(laps_with_weather(
        read_table(spark, root, "laps"), read_table(spark, root, "weather_log"),
        read_table(spark, root, "circuits"), how="left"))


def pace_by_compound_weather(spark: SparkSession, root: str) -> DataFrame:
    """Lap-time statistics per tyre compound and weather condition of the
    matched clean laps; a missing condition shows as ``Unknown``."""
    j = joined_laps(spark, root).where(F.col("compound_code").isNotNull())
    j = j.withColumn("condition", F.coalesce(F.col("weather_main"), F.lit("Unknown")))
    return S.group_stats(j, ["compound_code", "condition"], "lap_time_s").select(
        "compound_code", "condition", "n", "median", "mean", "std", "p10", "p90")


def curated_clean(joined: DataFrame) -> DataFrame:
    """Well-matched laps with a decoded status and a sane lap time."""
    keep = (in_range("lap_time_s", *JOINED_LAP_TIME, closed=False)
            & F.coalesce(F.col("matched_weather"), F.lit(False))
            & F.coalesce(F.abs(F.col("weather_time_delta_sec")) <= MATCH_QUALITY_S, F.lit(False)))
    return (joined.withColumn("track_status_clean", T.decode_track_status("track_status"))
            .where(keep)
            .select("year", "gp_name", "session", "circuit_id", "driver", "lap_number",
                    "compound_code", "lap_time_s", "track_status", "is_pb", "timestamp_utc_lap",
                    "temp_c", "humidity_pct", "wind_speed_ms", "weather_main",
                    "weather_time_delta_sec", "track_status_clean"))


def curate_joined_clean(spark: SparkSession, root: str) -> DataFrame:
    """Write the curated joined table with a manifest of its filters."""
    prepare_session(spark)
    settings = {"lap_time_open_interval_s": list(JOINED_LAP_TIME), "require_matched": True,
                "max_abs_weather_gap_s": MATCH_QUALITY_S}
    path = work_path(spark, "joined_clean")
    write_with_manifest(spark, joined_laps(spark, root), curated_clean, path, "join_laps_weather", settings)
    return spark.read.parquet(path)


def valid_laps(curated: DataFrame) -> DataFrame:
    """Representative laps: clear track, dry compound, 60-120 s."""
    return curated.where(
        (F.col("track_status_clean") == "Track clear")
        & F.col("compound_code").isin("SOFT", "MEDIUM", "HARD")
        & in_range("lap_time_s", *VALID_LAP_TIME)).select(
        "year", "gp_name", "session", "circuit_id", "driver", "lap_number", "compound_code",
        "lap_time_s", "temp_c", "humidity_pct", "wind_speed_ms", "weather_main",
        "track_status_clean")


def curate_valid_laps(spark: SparkSession, root: str) -> DataFrame:
    """Write the representative-lap table, with its kept count alongside."""
    prepare_session(spark)
    curated = curated_clean(joined_laps(spark, root))
    path = work_path(spark, "valid_laps")
    write_with_manifest(spark, curated, valid_laps, path, "curate_joined_clean",
                        {"track_status_clean": "Track clear", "compounds": ["SOFT", "MEDIUM", "HARD"],
                         "lap_time_closed_interval_s": list(VALID_LAP_TIME)})
    return spark.read.parquet(path)


def best_laps_under_flags(spark: SparkSession, root: str) -> DataFrame:
    """Personal-best laps set while the track was not clear."""
    prepare_session(spark)
    c = curated_clean(joined_laps(spark, root))
    return c.where(F.col("is_pb") & ~F.col("track_status_clean").eqNullSafe("Track clear")).select(
        "year", "gp_name", "session", "driver", "lap_number", "lap_time_s", "track_status",
        "track_status_clean")


def status_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Lap-time statistics per session, compound and decoded status."""
    prepare_session(spark)
    c = curated_clean(joined_laps(spark, root))
    keys = ["session", "compound_code", "track_status_clean"]
    c = c.where(F.col("session").isNotNull() & F.col("compound_code").isNotNull())
    return S.group_stats(c, keys, "lap_time_s").select(*keys, "n", "median", "mean", "std", "p10", "p90")


def approx_status_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """As ``status_snapshots`` with quantiles of bounded rank error (1%)."""
    prepare_session(spark)
    c = curated_clean(joined_laps(spark, root))
    keys = ["session", "compound_code", "track_status_clean"]
    c = c.where(F.col("session").isNotNull() & F.col("compound_code").isNotNull())
    return S.group_stats(c, keys, "lap_time_s", approx_accuracy=1000).select(
        *keys, "n", "mean", "std", "median", "p10", "p90")


def status_share_by_session(spark: SparkSession, root: str) -> DataFrame:
    """Share of each decoded status within each session."""
    prepare_session(spark)
    c = curated_clean(joined_laps(spark, root)).where(F.col("session").isNotNull())
    return S.share_within_group(c, ["session"], "track_status_clean").select(
        "session", "track_status_clean", "count", "tot", "share_pct")


def enriched_laps(spark: SparkSession, root: str) -> DataFrame:
    """Joined laps with their circuit-year features."""
    feats = read_table(spark, root, "circuit_features")
    return enrich_features(joined_laps(spark, root), feats, FEATURE_COLUMNS).select(
        "year", "gp_name", "session", "circuit_id", "driver", "lap_number", "compound_code",
        "tyre_age_laps", "lap_time_s", "track_status", "temp_c", "humidity_pct", "wind_speed_ms",
        *FEATURE_COLUMNS)


def enrich_features_job(spark: SparkSession, root: str) -> DataFrame:
    """Enriched laps; circuit-years without features are written alongside."""
    prepare_session(spark)
    enriched = enriched_laps(spark, root)
    path = work_path(spark, "enriched_laps")
    write_table(enriched, path)
    out = spark.read.parquet(path)
    write_table(out.where(F.col("length_km").isNull()).select("year", "circuit_id").distinct(),
                path + "_without_features")
    return out


def unmatched_keys(spark: SparkSession, root: str) -> DataFrame:
    """Events with no circuit, and circuit-years of joined laps with no
    feature row."""
    prepare_session(spark)
    laps = read_table(spark, root, "laps")
    circuits = read_table(spark, root, "circuits")
    no_circuit = (laps.select("year", "gp_name").where(F.col("gp_name").isNotNull()).distinct()
                  .join(resolve_alias(laps, "gp_name", circuits), "gp_name")
                  .where(F.col("circuit_id").isNull())
                  .select(F.lit("no_circuit").alias("kind"), "year", "gp_name",
                          F.lit(None).cast("string").alias("circuit_id")))
    no_features = (enriched_laps(spark, root).where(F.col("length_km").isNull())
                   .select(F.lit("no_features").alias("kind"), "year",
                           F.lit(None).cast("string").alias("gp_name"), "circuit_id").distinct())
    return no_circuit.unionByName(no_features)


def sample_rows(spark: SparkSession, root: str, n: int = 3000, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly min(n, rows) joined laps.

    Rows are ranked by a seeded hash of all their columns plus their
    position among identical rows, so the same input gives the same rows.
    """
    prepare_session(spark)
    j = joined_laps(spark, root).select("year", "gp_name", "session", "driver", "lap_number",
                                        "lap_time_s", "temp_c")
    return seeded_sample(j, n, seed)


def seeded_sample(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows chosen by a seeded hash order.

    The limit is the feature: a top-n by hash, which Spark runs as a
    bounded per-partition heap and a final merge.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    return df.withColumn("_h", h).orderBy("_h", *df.columns).limit(n).drop("_h")


# Reference SQL (DuckDB dialect, tables as views under their own names),
# written independently of the DataFrame jobs: the as-of match is a range
# join ranked by distance instead of running windows.

STRIP = "regexp_replace({}, '^\\s+|\\s+$', '', 'g')"

CLEAN_LAPS_CTE = f"""
std AS (
  SELECT year, gp_name,
         CASE WHEN regexp_matches(lower({STRIP.format('session')}), '^(practice |fp)[1-3]$')
              THEN 'FP' || right(lower({STRIP.format('session')}), 1)
              ELSE upper(lower({STRIP.format('session')})) END AS session,
         driver, team, stint_number, upper({STRIP.format('compound_code')}) AS compound_code,
         tyre_age_laps, lap_number,
         CASE WHEN isnan(lap_time_s) OR isinf(lap_time_s) THEN NULL ELSE lap_time_s END AS lap_time_s,
         regexp_replace({STRIP.format('track_status')}, '\\.0$', '') AS track_status,
         is_pb, timestamp_utc
  FROM laps),
clean AS (
  SELECT * FROM std
  WHERE (compound_code IS NULL OR compound_code NOT IN ('TEST_UNKNOWN', 'UNKNOWN', 'PROTOTYPE', 'NAN', ''))
    AND coalesce(lap_time_s BETWEEN 40 AND 200, false)
    AND (track_status IS NULL OR track_status IN ('', '1')))"""

ALIAS_LAST_CTE = f"""
alias_keys AS (
  SELECT c.circuit_id, c.list_position, lower({STRIP.format('a.alias')}) AS k
  FROM circuits c, unnest(c.aliases) AS a(alias)),
alias_last AS (
  SELECT k, arg_max(circuit_id, list_position) AS circuit_id
  FROM alias_keys WHERE k <> '' GROUP BY k)"""

WEATHER_ONE_CTE = f"""
wx_ranked AS (
  SELECT lower({STRIP.format('circuit_id')}) AS ck, timestamp_utc AS wts, temp_c, humidity_pct,
         precip_mm, wind_speed_ms, local_hour, weather_main,
         row_number() OVER (PARTITION BY lower({STRIP.format('circuit_id')}), timestamp_utc
                            ORDER BY ingested_at IS NOT NULL DESC, ingested_at DESC,
                                     temp_c DESC NULLS LAST, humidity_pct DESC NULLS LAST,
                                     precip_mm DESC NULLS LAST, wind_speed_ms DESC NULLS LAST,
                                     local_hour DESC NULLS LAST, weather_main DESC NULLS LAST) AS rk
  FROM weather_log WHERE circuit_id IS NOT NULL AND timestamp_utc IS NOT NULL),
wx AS (SELECT * EXCLUDE (rk) FROM wx_ranked WHERE rk = 1)"""

MAPPED_LAPS_CTE = f"""
mapped AS (
  SELECT clean.*, alias_last.circuit_id, lower({STRIP.format('alias_last.circuit_id')}) AS ck,
         row_number() OVER () AS rid
  FROM clean JOIN alias_last ON lower({STRIP.format('clean.gp_name')}) = alias_last.k)"""

NEAREST_CTE = """
cand AS (
  SELECT m.*, w.wts, w.temp_c, w.humidity_pct, w.precip_mm, w.wind_speed_ms, w.local_hour,
         w.weather_main, epoch_us(m.timestamp_utc) - epoch_us(w.wts) AS gap_us,
         row_number() OVER (PARTITION BY m.rid ORDER BY abs(epoch_us(m.timestamp_utc) - epoch_us(w.wts)), w.wts) AS rk
  FROM mapped m JOIN wx w ON m.ck = w.ck
   AND w.wts BETWEEN m.timestamp_utc - INTERVAL 90 MINUTE AND m.timestamp_utc + INTERVAL 90 MINUTE),
nearest AS (SELECT * FROM cand WHERE rk = 1)"""

JOINED_CTE = f"""
{CLEAN_LAPS_CTE},
{ALIAS_LAST_CTE},
{WEATHER_ONE_CTE},
{MAPPED_LAPS_CTE},
{NEAREST_CTE},
joined AS (
  SELECT year, gp_name, session, circuit_id, driver, team, stint_number, compound_code,
         tyre_age_laps, lap_number, lap_time_s, track_status, is_pb,
         timestamp_utc AS timestamp_utc_lap, temp_c, humidity_pct, precip_mm, wind_speed_ms,
         local_hour, weather_main, gap_us / 1e6 AS weather_time_delta_sec, true AS matched_weather
  FROM nearest)"""

DECODED_STATUS = """CASE regexp_extract(track_status, '([124567])[^124567]*$', 1)
    WHEN '1' THEN 'Track clear' WHEN '2' THEN 'Yellow flag' WHEN '4' THEN 'Safety Car'
    WHEN '5' THEN 'Red flag' WHEN '6' THEN 'VSC deployed' WHEN '7' THEN 'VSC ending'
    ELSE 'Unknown' END"""

CURATED_CTE = f"""{JOINED_CTE},
curated AS (
  SELECT year, gp_name, session, circuit_id, driver, lap_number, compound_code, lap_time_s,
         track_status, is_pb, timestamp_utc_lap, temp_c, humidity_pct, wind_speed_ms,
         weather_main, weather_time_delta_sec, {DECODED_STATUS} AS track_status_clean
  FROM joined
  WHERE lap_time_s > 10 AND lap_time_s < 200 AND matched_weather
    AND abs(weather_time_delta_sec) <= 2700)"""

JOIN_LAPS_WEATHER_SQL = f"WITH {JOINED_CTE}\nSELECT * FROM joined"

PACE_BY_COMPOUND_WEATHER_SQL = f"""WITH {JOINED_CTE}
SELECT compound_code, coalesce(weather_main, 'Unknown') AS condition, count(*) AS n,
       quantile_cont(lap_time_s, 0.5) AS median, avg(lap_time_s) AS mean,
       stddev_samp(lap_time_s) AS std, quantile_cont(lap_time_s, 0.1) AS p10,
       quantile_cont(lap_time_s, 0.9) AS p90
FROM joined WHERE compound_code IS NOT NULL
GROUP BY compound_code, coalesce(weather_main, 'Unknown')"""

CURATE_JOINED_CLEAN_SQL = f"WITH {CURATED_CTE}\nSELECT * FROM curated"

CURATE_VALID_LAPS_SQL = f"""WITH {CURATED_CTE}
SELECT year, gp_name, session, circuit_id, driver, lap_number, compound_code, lap_time_s,
       temp_c, humidity_pct, wind_speed_ms, weather_main, track_status_clean
FROM curated
WHERE track_status_clean = 'Track clear' AND compound_code IN ('SOFT', 'MEDIUM', 'HARD')
  AND lap_time_s BETWEEN 60 AND 120"""

BEST_LAPS_UNDER_FLAGS_SQL = f"""WITH {CURATED_CTE}
SELECT year, gp_name, session, driver, lap_number, lap_time_s, track_status, track_status_clean
FROM curated WHERE is_pb AND track_status_clean IS DISTINCT FROM 'Track clear'"""

STATUS_SNAPSHOTS_SQL = f"""WITH {CURATED_CTE}
SELECT session, compound_code, track_status_clean, count(*) AS n,
       quantile_cont(lap_time_s, 0.5) AS median, avg(lap_time_s) AS mean,
       stddev_samp(lap_time_s) AS std, quantile_cont(lap_time_s, 0.1) AS p10,
       quantile_cont(lap_time_s, 0.9) AS p90
FROM curated
WHERE session IS NOT NULL AND compound_code IS NOT NULL AND track_status_clean IS NOT NULL
GROUP BY session, compound_code, track_status_clean"""

STATUS_SHARE_BY_SESSION_SQL = f"""WITH {CURATED_CTE},
counts AS (SELECT session, track_status_clean, count(*) AS count FROM curated
           WHERE session IS NOT NULL GROUP BY session, track_status_clean)
SELECT session, track_status_clean, count, sum(count) OVER (PARTITION BY session) AS tot,
       100.0 * count / sum(count) OVER (PARTITION BY session) AS share_pct
FROM counts"""

UNMATCHED_BY_CIRCUIT_SQL = f"""WITH {CLEAN_LAPS_CTE},
{ALIAS_LAST_CTE},
{WEATHER_ONE_CTE},
{MAPPED_LAPS_CTE},
{NEAREST_CTE}
SELECT m.circuit_id, count(*) AS laps, count(*) - count(n.rid) AS unmatched
FROM mapped m LEFT JOIN nearest n ON m.rid = n.rid
GROUP BY m.circuit_id HAVING count(*) - count(n.rid) > 0"""

ASOF_BACKWARD_JOIN_SQL = f"""WITH {CLEAN_LAPS_CTE},
{ALIAS_LAST_CTE},
{WEATHER_ONE_CTE},
{MAPPED_LAPS_CTE},
latest AS (
  SELECT m.rid, w.temp_c, w.humidity_pct, epoch_us(m.timestamp_utc) - epoch_us(w.wts) AS gap_us,
         row_number() OVER (PARTITION BY m.rid ORDER BY w.wts DESC) AS rk
  FROM mapped m JOIN wx w ON m.ck = w.ck
   AND w.wts BETWEEN m.timestamp_utc - INTERVAL 90 MINUTE AND m.timestamp_utc)
SELECT m.year, m.gp_name, m.session, m.circuit_id, m.driver, m.lap_number,
       m.timestamp_utc AS timestamp_utc_lap, l.temp_c, l.humidity_pct,
       l.gap_us / 1e6 AS weather_time_delta_sec, l.rid IS NOT NULL AS matched_weather
FROM mapped m LEFT JOIN (SELECT * FROM latest WHERE rk = 1) l ON m.rid = l.rid"""

ENRICHED_CTE = f"""{JOINED_CTE},
enriched AS (
  SELECT j.year, j.gp_name, j.session, j.circuit_id, j.driver, j.lap_number, j.compound_code,
         j.tyre_age_laps, j.lap_time_s, j.track_status, j.temp_c, j.humidity_pct, j.wind_speed_ms,
         f.length_km, f.downforce, f.traction, f.tyre_stress, f.asphalt_grip,
         f.asphalt_abrasion, f.track_evolution
  FROM joined j LEFT JOIN circuit_features f
    ON j.year = f.year AND lower({STRIP.format('j.circuit_id')}) = lower({STRIP.format('f.circuit_id')}))"""

ENRICHED_LAPS_SQL = f"WITH {ENRICHED_CTE}\nSELECT * FROM enriched"
