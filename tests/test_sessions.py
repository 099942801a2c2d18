"""Session jobs against results worked out by hand or by plain loops."""

from __future__ import annotations

import datetime
from collections import defaultdict

import numpy as np
import pytest

from paddock.plans.sessions import differing_laps, pace_by_reading, timing_sheet, wear_per_lap

LAP = ("year int, gp_name string, session string, driver string, team string, stint_number int, compound_code string, "
       "tyre_age_laps int, lap_number int, lap_time_s double, track_status string, is_pb boolean, timestamp_utc timestamp")
START = datetime.datetime(2023, 5, 5, 10, 0)


def lap(driver, number, time, session="FP1", event="Alpha GP", compound="SOFT", age=1, stint=1, stamp=START):
    return (2023, event, session, driver, "T", stint, compound, age, number, time, "1", False, stamp)


def test_timing_sheet_shares_places_and_keeps_drivers_without_a_time(spark):
    path = "fastf1/2023/Alpha GP/Qualifying/laps.json"

    def raw(driver, number, time, sectors=("20", "30", "40"), deleted=False):
        return (path, driver, float(number), time, *sectors, deleted)

    rows = [raw("AAA", 1, "0 days 00:01:30.500000"), raw("AAA", 2, "0 days 00:01:30.000000"), raw("AAA", 3, "0 days 00:01:30.000000"),
            raw("BBB", 1, "0 days 00:01:30.000000", ("19", None, "41")), raw("BBB", 2, "0 days 00:01:10.000000", deleted=True),
            raw("CCC", 4, "90.25", ("21", "29", None)), raw("CCC", 5, None, ("25", "31", None)), raw("DDD", 1, "no time"), raw("DDD", 2, None)]
    table = spark.createDataFrame([*rows, rows[0]], "archive_path string, Driver string, LapNumber double, LapTime string, "
                                  "Sector1Time string, Sector2Time string, Sector3Time string, Deleted boolean")
    sheet = {r["driver"]: tuple(r)[4:] for r in timing_sheet(table).collect()}
    assert sheet == {"AAA": (1, 90.0, 2, 0.0, 90.0, 3), "BBB": (1, 90.0, 1, 0.0, None, 2),
                     "CCC": (3, 90.25, 4, 0.25, None, 2), "DDD": (None, None, None, None, 90.0, 2)}


def test_reconciliation_names_each_differing_lap_once(spark):
    kind = "year int, gp_name string, session string, driver string, lap_number int, lap_time_s double"
    landed = [(2023, "Alpha GP", "Practice 1", "AAA", n, 90.0 + n) for n in (1, 2, 3, 4, 5)]
    landed += [landed[0], (2023, "Alpha GP", "Practice 2", "AAA", 1, 80.0)]
    stored = [(2023, " ALPHA gp", "fp-1", "AAA", 1, 91.0004), (2023, "Alpha GP", "P1", "AAA", 2, 92.6), (2023, "Alpha GP", "P1", "AAA", 2, 92.7),
              (2023, "Alpha GP", "FP1", "AAA", 3, float("nan")), (2023, "Alpha GP", "FP1", "AAA", 4, 94.0),
              (2023, "Alpha GP", "FP1", "BBB", 9, None), (2023, "Beta GP", "FP1", "AAA", 1, 90.0)]
    found = differing_laps(spark.createDataFrame(landed, kind), spark.createDataFrame(stored, kind)).collect()
    assert sorted(tuple(r)[3:] for r in found) == [
        ("AAA", 2, "changed", 92.0, 92.6), ("AAA", 3, "changed", 93.0, None), ("AAA", 5, "missing", 95.0, None),
        ("BBB", 9, "extra", None, None)]
    assert {tuple(r)[:3] for r in found} == {(2023, "alpha gp", "FP1")}


def test_each_driver_has_a_clock_of_its_own(spark):
    circuits = spark.createDataFrame([("alpha_1", ["Alpha"], 1)], "circuit_id string, aliases array<string>, list_position long")
    readings = [("alpha_1", START + datetime.timedelta(minutes=m), START, t, 0.0) for m, t in ((0, 20.0), (4, float("nan")))]
    weather = spark.createDataFrame(readings, "circuit_id string, timestamp_utc timestamp, ingested_at timestamp, temp_c double, precip_mm double")
    laps = [lap("AAA", n, 100.0) for n in (1, 2, 3, 4)] + [lap("BBB", n, 60.0 + n) for n in (1, 2)] + [lap("CCC", 1, None), lap("CCC", 2, 70.0)]
    laps += [laps[0], lap("AAA", 1, 95.0, session="FP2", stamp=None)]
    found = [tuple(r) for r in pace_by_reading(spark.createDataFrame(laps, LAP), weather, circuits).collect()]
    # AAA starts its laps after 0, 100, 200 and 300 s, BBB after 0 and 61 s, CCC its second lap after 0 s.
    assert sorted(found, key=lambda r: r[3]) == [
        (2023, "Alpha GP", "FP1", readings[0][1], "alpha_1", 20.0, 0.0, 5, 3, 70.0),
        (2023, "Alpha GP", "FP1", readings[1][1], "alpha_1", None, 0.0, 2, 1, 100.0)]


def test_tyre_wear_equals_least_squares_with_a_level_per_run(spark):
    rng = np.random.default_rng(5)
    laps = [lap(d, 20 * s + a, float(88 + rng.normal() + 0.07 * a + s), age=a, stint=s, compound=c)
            for d in ("AAA", "BBB", "CCC") for s, c in ((1, "SOFT"), (2, "HARD"), (3, "SOFT")) for a in range(1, int(rng.integers(2, 9)))]
    laps += [lap("DDD", 1, 89.0, compound="MEDIUM", age=4), lap("DDD", 2, 130.0, compound="MEDIUM", age=5), laps[0]]
    runs = defaultdict(set)
    for row in laps[:-3]:
        runs[row[6], row[3], row[5]].add((row[7], row[9]))
    expected = {"MEDIUM": (1, 1, None)}
    for compound in ("SOFT", "HARD"):
        own = [np.array(sorted(r)) for (c, *_), r in runs.items() if c == compound]
        level = np.zeros((sum(map(len, own)), len(own)))
        level[np.arange(len(level)), np.repeat(range(len(own)), [len(r) for r in own])] = 1
        points = np.concatenate(own)
        slope = np.linalg.lstsq(np.column_stack([points[:, 0], level]), points[:, 1], rcond=None)[0][0]
        expected[compound] = (len(points), len(own), pytest.approx(slope))
    found = {r["compound_code"]: tuple(r)[3:] for r in wear_per_lap(spark.createDataFrame(laps, LAP)).collect()}
    assert found == expected
