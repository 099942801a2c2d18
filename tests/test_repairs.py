"""Repairs and parsers: idempotent weather repair, payload flattening and
the lap clock rebuild, on stored tables and small made-up rows."""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pandas as pd
import pytest

from paddock.operators.temporal import rebuild_timestamps
from paddock.operators.weather import consolidate_weather
from paddock.sources import landed
from paddock.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_consolidate_weather_is_idempotent(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    circuits = read_table(spark, root, "circuits")
    once = consolidate_weather(spark, read_table(spark, root, "weather_log"), circuits).cache()
    twice = consolidate_weather(spark, once, circuits)
    assert once.count() == twice.count()
    assert once.exceptAll(twice).count() == 0
    assert once.groupBy("circuit_id", "timestamp_utc").count().where("count > 1").count() == 0


def _payloads(spark):
    t = datetime(2024, 5, 1, 12, 0, tzinfo=timezone.utc)
    hourly = {"hourly": {"time": ["2024-05-01T11:00", "2024-05-01T12:00", "2024-05-01T13:00"],
                         "temperature_2m": [20.5, None, 22.0],
                         "relative_humidity_2m": [50, 55],
                         "wind_speed_10m": [36.0, 18.0, 0.0]}}
    current = {"main": {"temp": 18.0}, "weather": [{"main": "Clouds", "description": "few clouds"}]}
    # Made-up API responses, including broken and rejected ones.
    rows = [
        ("r1", "c1", t, "openmeteo.historical", 200, t, json.dumps(hourly)),
        ("r1", "c1", t, "openmeteo.historical", 200, t, '{"hourly": {"time": ["2024-05-01T1'),
        ("r1", "c1", t, "openmeteo.historical", 429, t, '{"error": "rate limited"}'),
        ("r2", "c2", t, "openweather.current", 200, t, json.dumps(current)),
        ("r2", "c2", t, "openweather.current", 200, t, "{}"),
        ("r2", "c2", t, "openweather.current", 502, t, "<html>bad gateway</html>"),
    ]
    return spark.createDataFrame(rows, "run_id string, circuit_id string, anchor_utc timestamp, "
                                       "source string, status int, fetched_at timestamp, body string")


def test_hourly_payload_rows(spark):
    out = landed.hourly_payload_rows(_payloads(spark)).orderBy("pos").collect()
    assert [r["pos"] for r in out] == [0, 1, 2]
    assert [r["temp_c"] for r in out] == [20.5, None, 22.0]
    assert all(r["humidity_pct"] is None for r in out)
    assert all(r["precip_mm"] is None for r in out)
    assert [r["wind_speed_ms"] for r in out] == pytest.approx([10.0, 5.0, 0.0])
    assert out[1]["timestamp_utc"] == datetime(2024, 5, 1, 12, 0)


def test_current_payload_rows(spark):
    out = landed.current_payload_rows(_payloads(spark)).collect()
    assert len(out) == 2
    full = [r for r in out if r["temp_c"] is not None][0]
    assert full["humidity_pct"] is None and full["precip_mm"] == 0.0 and full["wind_speed_ms"] == 0.0
    assert full["weather_main"] == "Clouds" and full["weather_desc"] == "few clouds"
    empty = [r for r in out if r["temp_c"] is None][0]
    assert empty["precip_mm"] == 0.0 and empty["weather_main"] is None


def test_rebuild_timestamps_matches_running_sum(spark):
    s0 = datetime(2024, 5, 1, 12, 0, tzinfo=timezone.utc)
    s1 = datetime(2024, 5, 2, 12, 0, tzinfo=timezone.utc)
    rows = [
        (2024, "A", "FP1", "AAA", 1, 90.0, s0), (2024, "A", "FP1", "BBB", 1, 91.0, s0),
        (2024, "A", "FP1", "AAA", 2, None, s0), (2024, "A", "FP1", "AAA", 3, 89.5, s0),
        (2024, "B", "FP1", "AAA", 1, 80.0, s0), (2024, "B", "FP1", "AAA", 2, 80.0, s1),
        (2024, "C", "FP2", "AAA", 1, 70.0, None), (2024, "C", "FP2", "AAA", 2, 71.0, None),
        (None, "D", "FP1", "AAA", 1, 60.0, s0),
    ]
    df = spark.createDataFrame(rows, "year int, gp_name string, session string, driver string, "
                                     "lap_number int, lap_time_s double, timestamp_utc timestamp")
    out = rebuild_timestamps(df, ["year", "gp_name", "session"]).toPandas()
    got = {(r.gp_name, r.driver, r.lap_number): r.rebuilt_utc for r in out.itertuples()}
    base = pd.Timestamp("2024-05-01 12:00")
    assert got[("A", "AAA", 1)] == base
    assert got[("A", "BBB", 1)] == base + pd.Timedelta(seconds=90)
    assert got[("A", "AAA", 2)] == base + pd.Timedelta(seconds=181)
    assert got[("A", "AAA", 3)] == base + pd.Timedelta(seconds=181)
    assert got[("B", "AAA", 2)] == pd.Timestamp("2024-05-02 12:00")
    assert got[("C", "AAA", 2)] == pd.Timestamp("1970-01-01 00:01:10")
    assert got[("D", "AAA", 1)] == base
