"""Repair of stored laps, and the stages that laps pass, on small made-up tables."""

from __future__ import annotations

import datetime

from paddock.plans.funnel import count_stages, session_funnel
from paddock.plans.joined import joined_laps
from paddock.plans.lap_repair import repair_laps
from paddock.sources.tables import LAP_COLUMNS

LAPS = ("year int, gp_name string, session string, driver string, team string, stint_number int, compound_code string, "
        "tyre_age_laps int, lap_number int, lap_time_s double, track_status string, is_pb boolean, timestamp_utc timestamp, source string")
SCHEDULE = "year int, EventName string, Session1 string, Session1DateUtc timestamp, Session2 string, Session2DateUtc timestamp"
START = datetime.datetime(2023, 5, 5, 10, 0)
LATER = START + datetime.timedelta(hours=4)


def lap(event, session, driver, number, time=90.0, compound="SOFT", status="1", stamp=START, team="T"):
    return (2023, event, session, driver, team, 1, compound, 1, number, time, status, False, stamp, "s")


def test_repaired_laps(spark):
    schedule = spark.createDataFrame([(2023, "Alpha GP ", "Practice 1", START, "Practice 2", LATER), (2022, "ALPHA gp", "Race", START, None, None)], SCHEDULE)
    rows = [lap("ALPHA GP", "fp1", "A", 1, 91.0, " soft "), lap("Alpha GP", "P1", "A", 1, 90.0, "nan", "12.0.0", None),
            lap("alpha gp", "Practice 1", "A", 1, float("nan")), lap("Alpha GP", "FP-2", "A", 1, None, "None", " 1.0", None),
            lap("Alpha GP", "FP-2", "A", 1, None, "HARD", "", None), lap(" Other ", "Race", "B", 2, 5.0, None, None, None),
            lap("Alpha GP", "FP1", "B", 1, 80.0, team=None), lap("Alpha GP", "FP1", "B", 1, 80.0, team="Z")]
    once = repair_laps(spark.createDataFrame(rows, LAPS), schedule)
    assert once.columns == LAP_COLUMNS
    found = sorted((r.gp_name, r.session, r.driver, r.lap_number, r.lap_time_s, r.compound_code, r.track_status, r.timestamp_utc, r.team)
                   for r in once.collect())
    assert found == [("Alpha GP", "FP1", "A", 1, 90.0, None, "12", START, "T"), ("Alpha GP", "FP1", "B", 1, 80.0, "SOFT", "1", START, "Z"),
                     ("Alpha GP", "FP2", "A", 1, None, "HARD", None, LATER, "T"), ("Other", "Race", "B", 2, 5.0, None, None, None, "T")]
    assert sorted(map(str, repair_laps(once, schedule).collect())) == sorted(map(str, once.collect()))


def test_status_names_the_first_stage_that_stopped_a_session(spark):
    events = ["No Laps", "Landed", "Dirty", "Nowhere", "Timeless", "Dry", "Full"]
    schedule = spark.createDataFrame([(2023, e, "Practice 1", START, None, None) for e in events[:-1]], SCHEDULE)
    raw = spark.createDataFrame(
        [(f"fastf1/2023/{e}/Practice 1/laps.json", "A", float(n), t, None, None, "SOFT", "1", False, "T", 1.0, 1.0)
         for e in ("Landed", "FULL") for n, t in ((1, "90"), (2, "99"), (1, "90"))],
        "archive_path string, Driver string, LapNumber double, LapTime string, PitInTime string, PitOutTime string, Compound string, "
        "TrackStatus string, IsPersonalBest boolean, Team string, Stint double, TyreLife double")
    laps = spark.createDataFrame([lap("Dirty", "fp1", "A", 1, 5.0), lap("Nowhere", "FP1", "A", 1), lap("Timeless", "FP1", "A", 1, stamp=None),
                                  lap("Dry", "FP1", "A", 1), lap("Full", "FP1", "A", 1), lap("full ", "P1", "A", 1), lap("Full", "FP1", "A", 2, 5.0)], LAPS)
    circuits = spark.createDataFrame([(c, [c], i) for i, c in enumerate(("timeless", "dry", "full"))],
                                     "circuit_id string, aliases array<string>, list_position long")
    weather = spark.createDataFrame([("full", START, 20.0, 50.0, 0.0, 1.0, 10, "Clear", START)],
                                    "circuit_id string, timestamp_utc timestamp, temp_c double, humidity_pct double, precip_mm double, "
                                    "wind_speed_ms double, local_hour int, weather_main string, ingested_at timestamp")
    found = {r["gp_name"]: tuple(r)[2:] for r in count_stages(schedule, raw, laps, weather, circuits).collect()}
    assert found == {
        "no laps": ("FP1", True, 0, 0, 0, 0, 0, "not landed"), "landed": ("FP1", True, 2, 1, 0, 0, 0, "not stored"),
        "dirty": ("FP1", True, 0, 0, 1, 0, 0, "not clean"), "nowhere": ("FP1", True, 0, 0, 1, 1, 0, "no circuit"),
        "timeless": ("FP1", True, 0, 0, 1, 1, 0, "no start time"), "dry": ("FP1", True, 0, 0, 1, 1, 0, "no weather"),
        "full": ("FP1", False, 2, 1, 2, 1, 1, "complete")}


def test_matched_laps_add_up_to_the_modelling_table(spark, small):
    total = sum(r.matched for r in session_funnel(spark, small).collect())
    laps = joined_laps(spark, small).selectExpr("year", "lower(trim(gp_name)) AS event", "session", "driver", "lap_number")
    assert total == laps.distinct().count() > 0
