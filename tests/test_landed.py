"""Landed CSV lines and stored weather rows, on lines made up for the tests."""

from __future__ import annotations

from datetime import datetime

from paddock.plans.weather import QUARANTINE_COLUMNS, quarantine_split
from paddock.sources import landed

T0 = datetime(2023, 5, 5, 11)
LINES = "path string, line_number long, line string"


def _lines(spark, path: str, *lines: str):
    return spark.createDataFrame([(path, i, line) for i, line in enumerate(lines, 1)], LINES)


def test_old_weather_lines_get_an_empty_circuit(spark):
    rows = landed.realign_weather_lines(_lines(
        spark, "a/weather_conditions.csv", "header",
        "oak_park,2023-05-05T11:00:00+00:00,2023-05-05T13:00:00+02:00,13.0,21.5,40,0,2.5,Clear,None,api,2023-05-06T00:00:00Z,",
        "2023-05-05T11:00:00+00:00,2023-05-05T13:00:00+02:00,x,nan, 40 ,0,2.5,Clear,sky,api,",
        "")).orderBy("line_number").collect()
    assert [r.line_number for r in rows] == [2, 3]
    new, old = rows
    assert (new.circuit_id, new.timestamp_utc, new.local_hour, new.temp_c, new.weather_desc) == ("oak_park", T0, 13, 21.5, None)
    assert new.ingested_at == datetime(2023, 5, 6)
    assert (old.circuit_id, old.timestamp_utc, old.local_hour, old.temp_c, old.humidity_pct) == (None, T0, None, None, 40.0)
    assert (old.weather_desc, old.source, old.ingested_at) == ("sky", "api", None)


def test_lap_lines_are_padded_and_glued_ones_skipped(spark):
    full = "2023,Oak GP,FP1,AAA,Team,1.0,SOFT,3.0,7,90.5,1,True,2023-05-05T13:00:00+02:00,feed"
    lines = _lines(spark, "a/laps.csv", "header", full, full + "," + full, "2023,Oak GP,FP1,BBB,,x,nan,3.5")
    first, short = landed.lenient_lap_lines(lines).orderBy("line_number").collect()
    assert (first.year, first.stint_number, first.lap_time_s, first.is_pb, first.timestamp_utc) == (2023, 1, 90.5, True, T0)
    assert (short.line_number, short.driver, short.team, short.stint_number, short.compound_code) == (4, "BBB", None, None, None)
    assert short.source is None
    assert {r.line_number: r.fields for r in landed.malformed_lines(lines).collect()} == {1: 1, 3: 28, 4: 8}


def test_weather_without_circuit_or_time_is_set_aside(spark):
    def row(circuit, time, temp, ingested):
        return (circuit, time, temp, 40.0, 0.0, 1.0, "Clear", "api", ingested)

    schema = ", ".join(f"{c} {'timestamp' if c in ('timestamp_utc', 'ingested_at') else 'string' if c in ('circuit_id', 'weather_main', 'source') else 'double'}"
                       for c in QUARANTINE_COLUMNS)
    usable, aside = quarantine_split(spark.createDataFrame([
        row("oak", T0, 1.0, None), row("oak", T0, 2.0, datetime(2023, 6, 2)), row("oak", T0, 3.0, datetime(2023, 6, 1)),
        row("elm", T0, 4.0, None), row(" ", T0, 5.0, None), row(None, T0, 6.0, None), row("oak", None, 7.0, None),
        row("oak", None, 7.0, None)], schema))
    assert {(r.circuit_id, r.temp_c) for r in usable.collect()} == {("oak", 3.0), ("elm", 4.0)}
    assert sorted(r.temp_c for r in aside.collect()) == [5.0, 6.0, 7.0, 7.0]


def test_only_one_complete_json_value_counts(spark):
    # Bodies made up for the test, some cut off or followed by more.
    bodies = {'{"a": 1}': True, " [1] ": True, "3": True, "{}": True, '{"a": 1} x': False, '{"a": 1}{"b": 2}': False,
              "1, 2": False, '{"a": ': False, "<html>": False, "": False, None: False}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", landed.parses_as_json("body").alias("ok"))
    assert {r.body: r.ok for r in rows.collect()} == bodies
