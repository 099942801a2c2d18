"""As-of joins on hand-built rows: exact matches, ties, tolerance edges,
null measures, other keys, causal direction and far-away readings."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from paddock.operators.asof import asof_join

T0 = datetime(2024, 3, 1, 12, 0, tzinfo=timezone.utc)


def _t(minutes: float) -> datetime:
    return T0 + timedelta(minutes=minutes)


def _right(spark):
    rows = [
        ("a", _t(0), 20.0), ("a", _t(60), None), ("a", _t(120), 22.0),
        ("b", _t(10), 30.0), ("a", _t(10_000), 25.0),
    ]
    return spark.createDataFrame(rows, "k string, ts timestamp, temp double")


def _left(spark):
    rows = [
        (1, "a", _t(0)),      # exact match
        (2, "a", _t(30)),     # tie between 0 and 60: the earlier wins
        (3, "a", _t(70)),     # nearest is 60, whose temp is null: stays null
        (4, "a", _t(210)),    # 90 min after 120: inclusive edge
        (5, "a", _t(211)),    # beyond tolerance
        (6, "b", _t(0)),      # other key
        (7, "c", _t(0)),      # key with no readings
        (8, "a", None),       # no time
        (9, "a", _t(9_000)),  # far from everything
    ]
    return spark.createDataFrame(rows, "id int, k string, ts timestamp")


def _by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_nearest_with_tolerance(spark):
    out = _by_id(asof_join(_left(spark), _right(spark), ["k"], "ts", "ts", ["temp"],
                           tolerance_s=5400, how="left", right_time_col="wx_ts"))
    assert len(out) == 9
    assert out[1]["temp"] == 20.0 and out[1]["delta_sec"] == 0.0
    assert out[2]["delta_sec"] == 1800.0
    assert out[3]["matched"] and out[3]["temp"] is None and out[3]["delta_sec"] == 600.0
    assert out[4]["matched"] and out[4]["temp"] == 22.0 and out[4]["delta_sec"] == 5400.0
    assert not out[5]["matched"] and out[5]["temp"] is None
    assert out[6]["temp"] == 30.0 and out[6]["delta_sec"] == -600.0
    assert not out[7]["matched"] and not out[8]["matched"] and not out[9]["matched"]


def test_inner_keeps_only_matches(spark):
    out = asof_join(_left(spark), _right(spark), ["k"], "ts", "ts", ["temp"], tolerance_s=5400)
    assert sorted(r["id"] for r in out.collect()) == [1, 2, 3, 4, 6]


def test_backward_takes_latest_not_after(spark):
    out = _by_id(asof_join(_left(spark), _right(spark), ["k"], "ts", "ts", ["temp"],
                           tolerance_s=5400, direction="backward", how="left"))
    assert out[2]["delta_sec"] == 1800.0 and out[2]["temp"] == 20.0
    assert out[3]["delta_sec"] == 600.0
    assert out[6]["matched"] is False
    assert all(r["delta_sec"] is None or r["delta_sec"] >= 0 for r in out.values())


def test_without_tolerance_reaches_far_readings(spark):
    out = _by_id(asof_join(_left(spark), _right(spark), ["k"], "ts", "ts", ["temp"],
                           tolerance_s=None, how="left"))
    assert out[9]["temp"] == 25.0 and out[9]["delta_sec"] == -60_000.0
    assert out[5]["temp"] == 22.0
    assert not out[7]["matched"]


def test_repeated_left_rows_all_kept(spark):
    left = _left(spark).unionByName(_left(spark))
    out = asof_join(left, _right(spark), ["k"], "ts", "ts", ["temp"], tolerance_s=5400, how="left")
    assert out.count() == 18
