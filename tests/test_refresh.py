"""The modelling table follows what lands, and forecasts never see the session they predict."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from paddock.plans import forecast as plan
from paddock.plans.forecast import forecast, practice_laps, with_conditions
from paddock.plans.joined import JOINED_COLUMNS, laps_with_weather
from paddock.plans.refresh import refresh_tables
from paddock.sources.exports import import_lap_exports
from paddock.sources.sinks import read_appended
from paddock.sources.tables import LAP_COLUMNS, WEATHER_COLUMNS, read_table, with_lap_headers

NAMES = ("raw_laps", "schedule", "laps", "weather_payloads", "weather_log", "circuits")


def same(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_later_landings_give_the_same_table_as_one_run(spark, medium, tmp_path):
    raw, schedule, laps, payloads, log, circuits = (read_table(spark, medium, n) for n in NAMES)
    log = log.where(F.pmod(F.hash("circuit_id", "timestamp_utc"), F.lit(3)) > 0)  # readings left for the payloads to fill in
    early_laps = raw.where(F.pmod(F.hash("archive_path"), F.lit(2)) == 0)
    early_payloads = payloads.where(F.pmod(F.hash("run_id"), F.lit(2)) == 0)
    target = str(tmp_path / "kept")
    before = refresh_tables(spark, early_laps, schedule, laps, early_payloads, log, circuits, target)
    after = refresh_tables(spark, raw, schedule, laps, payloads, log, circuits, target)
    all_laps = laps.select(*LAP_COLUMNS).union(read_appended(spark, f"{target}/laps", laps.select(*LAP_COLUMNS).schema))
    all_weather = log.select(*WEATHER_COLUMNS).union(
        read_appended(spark, f"{target}/weather", log.select(*WEATHER_COLUMNS).schema))
    assert after.count() > before.count()
    assert same(after, laps_with_weather(all_laps, all_weather, circuits).select(*JOINED_COLUMNS))
    versions = os.listdir(f"{target}/modelling")
    assert same(refresh_tables(spark, raw, schedule, laps, payloads, log, circuits, target), after)
    assert os.listdir(f"{target}/modelling") == versions


def test_forecast_ignores_the_times_it_predicts(spark, small):
    laps = practice_laps(read_table(spark, small, "laps"))
    known = with_conditions(laps, *(read_table(spark, small, t) for t in ("weather_log", "circuits", "circuit_features")))
    key = ["year", "gp_name", "session", "driver", "lap_number"]
    other = known.withColumn("lap_time_s", F.when(F.col("session") == "FP3", 500.0).otherwise(F.col("lap_time_s")))
    guesses = [{tuple(r)[:5]: r["predicted_s"] for r in forecast(k).select(*key, "predicted_s").collect()} for k in (known, other)]
    assert guesses[0].keys() == guesses[1].keys() and len(guesses[0]) > 0
    assert all(g is not None and abs(g - guesses[1][k]) < 1e-6 for k, g in guesses[0].items())


def test_exports_are_read_by_heading(spark, tmp_path):
    (tmp_path / "a.csv").write_text('﻿season , laptime_s,race_name,driver,lap_number,session_type,Session\n'
                                    '2022,91.5,"Alpha, ""the"" GP\nround 2", AB ,3,,FP1\n2022,nan,,CD,4,FP2,\n')
    (tmp_path / "b.csv").write_text("TimestampUTC,Year,gp,driver,time_s\n2023-01-01T00:30:00+01:00,,Beta,EF,80\n")
    found = {tuple(r)[:6] for r in import_lap_exports(spark, str(tmp_path)).collect()}
    assert found == {(2022, 'Alpha, "the" GP\nround 2', "FP1", " AB ", 3, 91.5), (2022, None, "FP2", "CD", 4, None),
                     (2022, "Beta", "UNKNOWN_SESSION", "EF", None, 80.0)}


def test_key_columns_without_values_are_derived(spark):
    laps = spark.createDataFrame([(None, "2022-03-01 00:00:00", None, "Alpha")], "year int, t string, session string, event string")
    row = with_lap_headers(laps.withColumn("timestamp_utc", F.to_timestamp("t"))).first()
    assert (row["year"], row["gp_name"], row["session"]) == (2022, "Alpha", "UNKNOWN_SESSION")


def test_practice_laps_are_cleaned_once(spark, small, monkeypatch):
    given = []

    def matched(laps, *tables):
        given.append(laps)
        return with_conditions(laps, *tables)

    monkeypatch.setattr(plan, "with_conditions", matched)
    assert plan.predict_final_practice(spark, small).count() > 0
    files = given[0].inputFiles()
    assert files and all("/practice_laps-" in f for f in files)
