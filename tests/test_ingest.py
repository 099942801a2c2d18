"""Ingest jobs: reruns append nothing, and a stream stopped and restarted
over landed files ends with the same rows as one batch run."""

from __future__ import annotations

import datetime
import os
import tempfile

from pyspark.sql import functions as F

from paddock.plans.ingest import (ingest_laps, ingest_laps_into, ingest_report, ingest_weather, ingest_weather_into,
                                  raw_lap_rows)
from paddock.plans.streams import ingest_laps_stream, ingest_weather_stream
from paddock.sources.sinks import read_appended
from paddock.sources.tables import LAP_KEY, read_table
from paddock.streaming.ingest import gather_laps, latest_weather, run_lap_stream, run_weather_stream


def test_lap_ingest_rerun_appends_nothing(spark, small):
    target = tempfile.mkdtemp(prefix="laps-") + "/appended"
    raw, sched, stored = (read_table(spark, small, t) for t in ("raw_laps", "schedule", "laps"))
    first = ingest_laps_into(spark, raw, sched, stored, target).count()
    again = ingest_laps_into(spark, raw, sched, stored, target).count()
    assert first > 0 and again == 0
    appended = read_appended(spark, target, stored.schema)
    assert appended.groupBy(*LAP_KEY).count().where(F.col("count") > 1).count() == 0


def test_weather_ingest_rerun_appends_nothing(spark, medium):
    target = tempfile.mkdtemp(prefix="wx-") + "/appended"
    pay, circ = read_table(spark, medium, "weather_payloads"), read_table(spark, medium, "circuits")
    empty_store = read_table(spark, medium, "weather_log").limit(0)
    first = ingest_weather_into(spark, pay, circ, empty_store, target).count()
    again = ingest_weather_into(spark, pay, circ, empty_store, target).count()
    assert first > 0 and again == 0


def _land(spark, df, folder: str, name: str, parts: int, *columns: str) -> None:
    """Split a table into ``parts`` landed files by a hash of ``columns``."""
    for i in range(parts):
        piece = df.where(F.pmod(F.hash(*columns), F.lit(parts)) == i)
        piece.coalesce(1).write.parquet(os.path.join(folder, f"part{i}"))
        produced = [f for f in os.listdir(os.path.join(folder, f"part{i}")) if f.endswith(".parquet")]
        os.rename(os.path.join(folder, f"part{i}", produced[0]), os.path.join(folder, f"{name}-{i}.parquet"))


def test_lap_stream_stopped_amid_archives_equals_batch(spark, small):
    work = tempfile.mkdtemp(prefix="lapstream-")
    landing = os.path.join(work, "landing")
    raw, sched, stored = (read_table(spark, small, t) for t in ("raw_laps", "schedule", "laps"))
    _land(spark, raw, landing, "laps", 4, "archive_path", "Driver", "LapNumber")  # every archive is in several files
    target, cp = os.path.join(work, "appended"), os.path.join(work, "checkpoint")
    # The first run stops when two files have landed; the restart sees the others as well.
    for i in (2, 3):
        os.rename(os.path.join(landing, f"laps-{i}.parquet"), os.path.join(work, f"held-{i}.parquet"))
    gather_laps(spark, landing, "laps-*.parquet", target + "_landed", cp, max_files=1)
    for i in (2, 3):
        os.rename(os.path.join(work, f"held-{i}.parquet"), os.path.join(landing, f"laps-{i}.parquet"))
    run_lap_stream(spark, landing, "laps-*.parquet", sched, stored, target, cp, max_files=1)
    assert run_lap_stream(spark, landing, "laps-*.parquet", sched, stored, target, cp).count() == 0
    streamed = read_appended(spark, target, stored.schema)
    batch = ingest_laps_into(spark, raw, sched, stored, os.path.join(work, "batch"))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_jobs_resume_on_their_target_and_read_folder_tables(spark, small):
    root = tempfile.mkdtemp(prefix="tables-")
    for name in ("raw_laps", "schedule", "laps", "weather_payloads", "circuits", "weather_log"):
        table = read_table(spark, small, name)
        table = table.limit(5) if name == "weather_log" else table  # so that there are readings to append
        table.repartition(3).write.parquet(f"{root}/{name}.parquet")
    assert ingest_laps(spark, root, root + "/new_laps").count() > 0
    assert ingest_laps(spark, root, root + "/new_laps").count() == 0
    ingest_weather(spark, root, root + "/new_weather")
    assert ingest_weather(spark, root, root + "/new_weather").count() == 0
    for job in (ingest_report, ingest_laps_stream, ingest_weather_stream):
        target = f"{root}/{job.__name__}"
        first = job(spark, root, target).count()
        assert first > 0 and job(spark, root, target).count() == first
    laps = read_appended(spark, root + "/new_laps", read_table(spark, root, "laps").schema)
    assert ingest_laps_stream(spark, root).exceptAll(laps.select(
        "year", "gp_name", "session", "driver", "lap_number", "lap_time_s", "timestamp_utc")).count() == 0


def test_streams_read_tables_of_a_single_file(spark, small):
    assert ingest_laps_stream(spark, small).count() == ingest_laps(spark, small).count() > 0
    assert ingest_weather_stream(spark, small).count() == ingest_weather(spark, small).count()


def test_lap_rows_by_hand(spark):
    """Made-up laps: a pit lap, one over 8 s slower than the best, a repeated one and an archive without times."""
    def lap(archive, driver, number, time, pit=None):
        return (f"fastf1/2023/{archive}/laps.json", driver, "Team", 1.0, "SOFT", 3.0, float(number), time, "1", False, pit, None)

    raw = spark.createDataFrame([
        lap("Oak GP/Practice 1", "AAA", 1, "0 days 00:01:30.500000"),
        lap("Oak GP/Practice 1", "AAA", 1, "0 days 00:01:30.500000"),
        lap("Oak GP/Practice 1", "AAA", 2, "0 days 00:01:38.500000"),
        lap("Oak GP/Practice 1", "AAA", 3, "0 days 00:01:38.501000"),
        lap("Oak GP/Practice 1", "BBB", 1, "0 days 00:01:20", pit="0 days 00:10:00"),
        lap("Oak GP/Practice 1", "BBB", 2, None),
        lap("Elm GP/Practice 1", "AAA", 1, None),
    ], "archive_path string, Driver string, Team string, Stint double, Compound string, TyreLife double, LapNumber double, "
       "LapTime string, TrackStatus string, IsPersonalBest boolean, PitOutTime string, PitInTime string")
    start = datetime.datetime(2023, 5, 5, 11)
    slots = ", ".join(f"Session{i} string, Session{i}DateUtc timestamp" for i in range(1, 6))
    schedule = spark.createDataFrame([(2023, "Oak GP ", 1, "Practice 1", start, *[None] * 8)],
                                     f"year int, EventName string, RoundNumber int, {slots}")
    got = {(r.gp_name, r.driver, r.lap_number, r.lap_time_s, r.timestamp_utc) for r in raw_lap_rows(raw, schedule).collect()}
    assert got == {("Oak GP", "AAA", 1, 90.5, start), ("Oak GP", "AAA", 2, 98.5, start), ("Elm GP", "AAA", 1, None, None)}


def test_weather_stream_restart_equals_batch(spark, medium):
    work = tempfile.mkdtemp(prefix="wxstream-")
    landing = os.path.join(work, "landing")
    pay, circ = read_table(spark, medium, "weather_payloads"), read_table(spark, medium, "circuits")
    stored = read_table(spark, medium, "weather_log").limit(0)
    _land(spark, pay, landing, "payloads", 3, "fetched_at")
    target, cp = os.path.join(work, "appended"), os.path.join(work, "checkpoint")
    run_weather_stream(spark, landing, "payloads-*.parquet", circ, stored, target, cp, max_files=1)
    run_weather_stream(spark, landing, "payloads-*.parquet", circ, stored, target, cp, max_files=1)
    streamed = latest_weather(read_appended(spark, target, stored.schema))
    batch = ingest_weather_into(spark, pay, circ, stored, os.path.join(work, "batch"))
    cols = ["circuit_id", "timestamp_utc", "temp_c", "humidity_pct", "source", "ingested_at"]
    assert streamed.count() == batch.count() > 0
    assert streamed.select(*cols).exceptAll(batch.select(*cols)).count() == 0
