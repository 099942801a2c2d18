"""Models and statistics against brute-force NumPy versions on small,
made-up tables that include nulls, NaN, ties and repeated rows."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pandas as pd
import pytest
from paddock.operators import stats as S
from paddock.operators.lowess import lowess


def _frame(spark, data: dict) -> "object":
    pdf = pd.DataFrame(data)
    return spark.createDataFrame(pdf)


def _blobs(seed=3):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0, 0], [10, 0, 0], [0, 10, 0]], dtype=float)
    pts = np.concatenate([c + rng.normal(scale=0.5, size=(40, 3)) for c in centres])
    return pts, np.repeat([0, 1, 2], 40)


def _silhouette_brute(pts, labels):
    d = np.sqrt(((pts[:, None, :] - pts[None]) ** 2).sum(axis=2))
    out = []
    for i in range(len(pts)):
        own = labels == labels[i]
        if own.sum() <= 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, labels == c].mean() for c in set(labels) if c != labels[i])
        out.append((b - a) / max(a, b))
    return np.array(out)


def _lowess_brute(x, y, frac=2 / 3, iterations=3):
    n = len(x)
    r = math.ceil(frac * n - 1e-9)
    xs = np.unique(x)
    rw = np.ones(n)
    fit = None
    for it in range(iterations + 1):
        fit = {}
        for x0 in xs:
            d = np.abs(x - x0)
            h = np.sort(d)[r - 1]
            w = (1 - np.clip(d / h, 0, 1) ** 3) ** 3 if h > 0 else (d == 0).astype(float)
            w = w * rw
            mx, my = (w * x).sum() / w.sum(), (w * y).sum() / w.sum()
            var = (w * (x - mx) ** 2).sum() / w.sum()
            slope = (w * (x - mx) * (y - my)).sum() / w.sum() / var if var > 1e-12 else 0.0
            fit[x0] = my + slope * (x0 - mx)
        if it == iterations:
            break
        e = np.abs(y - np.array([fit[v] for v in x]))
        c = 6 * np.median(e)
        u = e / c
        rw = np.where(u < 1, (1 - u ** 2) ** 2, 0.0)
    return fit


def test_lowess_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    x = np.round(rng.uniform(10, 35, size=150), 1)
    y = 90 - 0.3 * x + 0.01 * (x - 20) ** 2 + rng.normal(scale=0.8, size=150)
    y[::17] += 15
    data = {"t": list(x) + [None, 20.0], "v": list(y) + [80.0, None]}
    got = lowess(_frame(spark, data), "t", "v").toPandas()
    want = _lowess_brute(x, y)
    assert len(got) == len(np.unique(x))
    for row in got.itertuples():
        assert row.fitted == pytest.approx(want[row.x], rel=1e-9, abs=1e-9)


def test_lowess_grid_close_to_exact(spark):
    rng = np.random.default_rng(6)
    x = rng.uniform(10, 35, size=400)
    y = 90 - 0.3 * x + rng.normal(scale=0.5, size=400)
    df = _frame(spark, {"t": x, "v": y})
    exact = lowess(df, "t", "v").toPandas().set_index("x")["fitted"]
    grid = lowess(df, "t", "v", grid=200).toPandas().set_index("x")["fitted"]
    rel = (grid - exact.loc[grid.index]).abs() / exact.loc[grid.index].abs()
    assert rel.max() < 0.005


def test_spearman_and_pearson(spark):
    x = [1.0, 2.0, 2.0, 3.0, 5.0, None, float("nan"), 4.0]
    y = [2.0, 1.0, 4.0, 4.0, 6.0, 3.0, 1.0, None]
    df = _frame(spark, {"x": x, "y": y})
    pdf = pd.DataFrame({"x": x, "y": y}).dropna()
    sp = S.spearman(df, "x", "y").first()
    assert sp["n"] == len(pdf)
    assert sp["r"] == pytest.approx(pdf["x"].rank().corr(pdf["y"].rank()), rel=1e-12)
    pe = S.pearson(df, "x", "y").first()
    assert pe["r"] == pytest.approx(pdf["x"].corr(pdf["y"]), rel=1e-12)
    const = S.pearson(_frame(spark, {"x": [1.0, 1.0, 1.0], "y": [1.0, 2.0, 3.0]}), "x", "y").first()
    assert const["r"] is None


def test_correlation_matrix_pairwise(spark):
    rng = np.random.default_rng(7)
    a = rng.normal(size=50)
    b = a + rng.normal(size=50)
    c = np.full(50, 2.0)
    b[::7] = np.nan
    pdf = pd.DataFrame({"a": a, "b": b, "c": c})
    got = S.correlation_matrix(_frame(spark, pdf.to_dict("list")), ["a", "b", "c"]).toPandas()
    want = pdf.corr()
    assert len(got) == 9
    for row in got.itertuples():
        w = want.loc[row.col_a, row.col_b]
        if row.col_a == "c" or row.col_b == "c":
            assert row.r is None or math.isnan(row.r)
        else:
            assert row.r == pytest.approx(w, rel=1e-9)
    assert int(got[(got.col_a == "a") & (got.col_b == "b")]["n"].iloc[0]) == int(pdf["b"].notna().sum())


def test_histogram_density_box(spark):
    v = [60.0, 61.5, 62.0, 70.0, 90.0, 90.0, 150.0, None]
    df = _frame(spark, {"v": v, "g": ["A", "A", "B", "B", "A", "B", None, "A"]})
    hist = S.histogram(df, "v", 30).toPandas().sort_values("bin")
    counts, edges = np.histogram([x for x in v if x is not None], bins=30)
    assert list(hist["count"]) == list(counts)
    np.testing.assert_allclose(hist["lo"], edges[:-1], rtol=1e-12)
    dens = S.density_curve(df, "v", 200).toPandas().sort_values("point")
    vals = np.array([x for x in v if x is not None])
    h = vals.std(ddof=1) * len(vals) ** -0.2
    grid = np.linspace(vals.min(), vals.max(), 200)
    want = np.exp(-0.5 * ((grid[:, None] - vals[None]) / h) ** 2).sum(axis=1) / (len(vals) * h * math.sqrt(2 * math.pi))
    np.testing.assert_allclose(dens["density"], want, rtol=1e-9)
    box = S.box_stats(df, "v", by="g").toPandas().set_index("group")
    q1, q3 = np.percentile(vals, [25, 75])
    assert box.loc["ALL", "q1"] == pytest.approx(q1)
    assert box.loc["ALL", "outliers"] == int(((vals < q1 - 1.5 * (q3 - q1)) | (vals > q3 + 1.5 * (q3 - q1))).sum())
    assert set(box.index) == {"ALL", "A", "B"}


def test_lowess_grid_takes_any_number_of_distinct_values(spark, monkeypatch):
    monkeypatch.setattr("paddock.operators.lowess.PLACES", 300)
    monkeypatch.setattr("paddock.operators.lowess.MAX_DISTINCT_X", 400)
    rng = np.random.default_rng(7)
    x = rng.uniform(10, 35, size=1000)
    df = _frame(spark, {"t": x, "v": 90 - 0.3 * x})
    got = lowess(df, "t", "v", grid=50).toPandas()
    assert len(got) == 1000
    np.testing.assert_allclose(got["fitted"], 90 - 0.3 * got["x"], rtol=5e-3)
    with pytest.raises(ValueError):
        lowess(df, "t", "v")
