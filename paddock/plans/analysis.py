"""Descriptive statistics and models over the lap-weather tables.

The feature table is the joined laps enriched with circuit-year ratings
plus derived features.  Iterative models (k-means restarts, silhouette,
LOWESS passes) read a checkpointed copy of their input, so each restart
rescans a short lineage instead of recomputing the as-of join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import text as T
from paddock.operators import models as M
from paddock.operators import stats as S
from paddock.operators.lowess import lowess
from paddock.plans.joined import enriched_laps, joined_laps
from paddock.session import prepare_session, shared_dir
from paddock.sources.tables import FEATURE_COLUMNS

LAP_ID = ["year", "gp_name", "session", "driver", "lap_number"]
DESCRIBE_COLUMNS = ["lap_time_s", "tyre_age_laps", "temp_c", "humidity_pct", "wind_speed_ms",
                    *FEATURE_COLUMNS]
KMEANS_K = 6
KMEANS_RESTARTS = 20
SEED = 42
SAMPLE_ROWS = 3000


def with_derived_features(enriched: DataFrame) -> DataFrame:
    """Add lap_time_ratio, aero_efficiency, surface_quality and is_green.

    A null operand or a zero divisor gives null.
    """
    return enriched.withColumns({
        "lap_time_ratio": F.try_divide(T.finite("lap_time_s"), T.finite("length_km")),
        "aero_efficiency": T.finite("downforce") * T.finite("length_km"),
        "surface_quality": T.finite("track_evolution") * T.finite("asphalt_grip"),
        "is_green": T.decode_track_status("track_status") == "Track clear",
    })


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Enriched joined laps with the derived model features."""
    return with_derived_features(enriched_laps(spark, root))


def derive_features(spark: SparkSession, root: str) -> DataFrame:
    """The derived model features of every enriched lap."""
    prepare_session(spark)
    return feature_table(spark, root).select(
        "year", "gp_name", "session", "circuit_id", "driver", "lap_number", "lap_time_s",
        "lap_time_ratio", "aero_efficiency", "surface_quality", "is_green")


def standardized_features(spark: SparkSession, root: str) -> DataFrame:
    feats = feature_table(spark, root).select(*LAP_ID, *[T.finite(c).alias(c) for c in M.MODEL_FEATURES])
    return M.standardize(feats, M.MODEL_FEATURES)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Z-scores of the eleven model features on complete laps."""
    prepare_session(spark)
    return standardized_features(spark, root).select(*LAP_ID, *[f"z_{c}" for c in M.MODEL_FEATURES])


def scored_laps(spark: SparkSession, root: str) -> DataFrame:
    """Complete laps with their unscaled features, z-scores and the three
    principal-component scores, checkpointed for the iterative models."""
    z = standardized_features(spark, root).checkpoint()
    return M.pca_scores(z, [f"z_{c}" for c in M.MODEL_FEATURES], k=3)


def pca_scores(spark: SparkSession, root: str) -> DataFrame:
    """Three principal-component scores per complete lap."""
    prepare_session(spark)
    shared_dir(spark)
    return scored_laps(spark, root).select(*LAP_ID, "pc1", "pc2", "pc3", "evr1", "evr2", "evr3")


PC_COLS = ["pc1", "pc2", "pc3"]


def clustered_laps(spark: SparkSession, root: str, k: int = KMEANS_K,
                   restarts: int = KMEANS_RESTARTS) -> tuple[DataFrame, float]:
    """Scored laps with their k-means cluster (best of ``restarts``), and a
    unique point id, materialised; plus the labelling's inertia."""
    shared_dir(spark)
    scores = scored_laps(spark, root).checkpoint()
    labelled, inertia = M.kmeans_labels(scores, PC_COLS, k, restarts=restarts, seed=SEED)
    labelled = labelled.withColumn("_pid", F.monotonically_increasing_id()).checkpoint()
    return labelled, inertia


def kmeans_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Six clusters of laps on their component scores, best of 20 restarts."""
    prepare_session(spark)
    labelled, inertia = clustered_laps(spark, root)
    return labelled.select(*LAP_ID, "cluster", F.lit(inertia).alias("inertia"))


def cluster_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size and mean of each unscaled model feature per cluster."""
    prepare_session(spark)
    labelled, _ = clustered_laps(spark, root)
    return labelled.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        *[F.bround(F.avg(c), 2).alias(c) for c in M.MODEL_FEATURES])


def _content_sample(df: DataFrame, content: list[str], n: int, seed: int) -> DataFrame:
    """Exactly min(n, rows) rows by a seeded hash of their content; rows
    equal in content are interchangeable, so the choice is repeatable."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in content])
    return df.withColumn("_h", h).orderBy("_h", *content, "_pid").limit(n).drop("_h")


def silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Exact mean silhouette of the six-cluster labelling."""
    prepare_session(spark)
    labelled, _ = clustered_laps(spark, root)
    s = M.silhouette_scores(labelled, labelled, PC_COLS, "cluster")
    return s.agg(F.count(F.lit(1)).alias("n"), F.avg("silhouette").alias("silhouette"))


def silhouette_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Mean silhouette of a repeatable sample of 3000 laps, each scored
    against all laps."""
    prepare_session(spark)
    labelled, _ = clustered_laps(spark, root)
    sample = _content_sample(labelled, [*LAP_ID, *PC_COLS, "cluster"], SAMPLE_ROWS, SEED)
    s = M.sample_silhouettes(labelled, sample, PC_COLS, "cluster")
    return s.agg(F.count(F.lit(1)).alias("sampled"), F.avg("silhouette").alias("silhouette"))


def k_sweep(spark: SparkSession, root: str, ks: range = range(2, 9), restarts: int = 12) -> DataFrame:
    """Inertia and exact silhouette of the best of ``restarts`` k-means runs per k."""
    prepare_session(spark)
    shared_dir(spark)
    scores = scored_laps(spark, root).select(*PC_COLS).withColumn("_pid", F.monotonically_increasing_id()).checkpoint()
    labelled, inertias = scores, []
    for k in ks:
        labelled, inertia = M.kmeans_labels(labelled, PC_COLS, k, restarts=restarts, seed=SEED, label=f"cluster_{k}")
        inertias.append(inertia)
    silhouettes = M.mean_silhouettes(labelled.checkpoint(), PC_COLS, {f"cluster_{k}": k for k in ks})
    out = list(zip(ks, inertias, silhouettes))
    return spark.createDataFrame(out, "k int, inertia double, silhouette double")


def ols_fit(spark: SparkSession, root: str) -> dict:
    rows = enriched_laps(spark, root).select("lap_time_s", *M.OLS_PREDICTORS).persist()  # read twice by the fit
    fit = M.ols_hc3(rows, "lap_time_s", M.OLS_PREDICTORS)
    rows.unpersist()
    return fit


def ols_hc3(spark: SparkSession, root: str) -> DataFrame:
    """Lap time on weather and circuit ratings with HC3 standard errors."""
    prepare_session(spark)
    fit = ols_fit(spark, root)
    return spark.createDataFrame(
        M.coefficient_rows(fit),
        "term string, coef double, se double, z double, p double, ci_lo double, ci_hi double, "
        "n bigint, r2 double, adj_r2 double")


DIAGNOSTIC_SCHEMA = (
    "n bigint, df_model bigint, df_resid bigint, r2 double, adj_r2 double, f_stat double, "
    "f_pvalue double, llf double, aic double, bic double, ssr double, resid_skew double, "
    "resid_kurtosis double, jarque_bera double, jarque_bera_p double, max_leverage double, "
    "condition_number double")


def ols_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Fit diagnostics of the HC3 regression in one row."""
    prepare_session(spark)
    d = M.diagnostics(ols_fit(spark, root))
    names = [f.split()[0] for f in DIAGNOSTIC_SCHEMA.split(", ")]

    def val(name):
        v = d.get(name)
        if v is None:
            return None
        if name in ("n", "df_model", "df_resid"):
            return int(v)
        v = float(v)
        return None if math.isnan(v) or math.isinf(v) else v

    return spark.createDataFrame([tuple(val(n) for n in names)], DIAGNOSTIC_SCHEMA)


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics of the numeric enriched-lap columns."""
    prepare_session(spark)
    return S.describe_columns(enriched_laps(spark, root), DESCRIBE_COLUMNS)


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise Pearson correlations of the model features."""
    prepare_session(spark)
    return S.correlation_matrix(feature_table(spark, root), M.MODEL_FEATURES)


def variance_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Sample variance of each unscaled model feature, ascending."""
    prepare_session(spark)
    return S.variance_ranking(feature_table(spark, root), M.MODEL_FEATURES)


def histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of joined lap times."""
    prepare_session(spark)
    return S.histogram(joined_laps(spark, root), "lap_time_s", bins)


def density_curve(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of joined lap times on an even grid."""
    prepare_session(spark)
    return S.density_curve(joined_laps(spark, root), "lap_time_s", points)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of lap time overall and per compound."""
    prepare_session(spark)
    return S.box_stats(joined_laps(spark, root), "lap_time_s", by="compound_code")


def pearson(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of temperature and lap time."""
    prepare_session(spark)
    return S.pearson(joined_laps(spark, root), "temp_c", "lap_time_s")


def spearman(spark: SparkSession, root: str) -> DataFrame:
    """Spearman rank correlation of temperature and lap time."""
    prepare_session(spark)
    return S.spearman(joined_laps(spark, root), "temp_c", "lap_time_s")


def lowess_curve(spark: SparkSession, root: str) -> DataFrame:
    """Robust LOWESS of lap time on temperature at every distinct temperature."""
    prepare_session(spark)
    return lowess(joined_laps(spark, root), "temp_c", "lap_time_s")


def lowess_grid(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    """LOWESS of lap time on temperature fitted on a grid and interpolated."""
    prepare_session(spark)
    return lowess(joined_laps(spark, root), "temp_c", "lap_time_s", grid=points)
