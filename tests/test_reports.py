from datetime import datetime, timedelta

from paddock.plans.audit import quality_report
from paddock.plans.reports import run_history_of, session_weather
from paddock.sources.tables import read_table, with_lap_headers

T0 = datetime(2024, 5, 1, 23, 30)


def test_runs_are_read_from_complete_lines_only(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    lines = ['{"start_time": "2024-05-01T10:00:00+02:00", "end_time": "2024-05-01T08:00:10.500000", "total_requests": 21, '
             '"successful_requests": 20, "failed_requests": 0, "rows": 42, "apis_used": ["b", "a"], "quality_scores": {"x": 1}}',
             '{"start_time": "2024-05-01T10:00:00Z", "end_time": "2024-05-01T09:00:00Z", "total_requests": 3, "rows": null, "apis_used": []}',
             '{"start_time": "2024-05', "", '[1]']
    runs, rejected = run_history_of(spark.createDataFrame([("a", i, line) for i, line in enumerate(lines, 1)], "path string, line_number long, line string"))
    first, second = sorted(runs.collect())
    assert (first.duration_s, first.requests, first.successful, first.failed, first.rows, first.sources) == (10.5, 21, 20, 0, 42, ["b", "a"])
    assert (first.requests_per_s, first.rows_per_s) == (2.0, 4.0)
    assert (second.duration_s, second.requests, second.rows, second.sources, second.requests_per_s) == (-3600.0, 3, None, [], None)
    assert sorted(r.line_number for r in rejected.collect()) == [3, 4, 5]


def test_weather_of_a_session_over_midnight(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    laps = spark.createDataFrame([(2024, "Alpha GP", "FP1", T0), (2024, "Alpha GP", "Practice 1", T0 + timedelta(hours=1)),
                                  (2024, "Alpha GP", "FP1", None), (2024, "Beta GP", "FP2", None), (2024, "Alpha GP", "Race", T0)],
                                 "year int, gp_name string, session string, timestamp_utc timestamp")
    circuits = spark.createDataFrame([("alpha", "Alpha", ["alpha"], 1)], "circuit_id string, name string, aliases array<string>, list_position long")
    hour = timedelta(hours=1)
    log = [(" ALPHA", T0 - hour, 10.0, 50.0, 1.0, T0), ("alpha", T0 - hour, 99.0, 50.0, 1.0, None), ("alpha", T0 + 2 * hour, 20.0, None, float("nan"), T0),
           ("alpha", T0 + 2 * hour + timedelta(seconds=1), 70.0, 1.0, 1.0, T0), ("beta", T0, 70.0, 1.0, 1.0, T0), (None, T0, 70.0, 1.0, 1.0, T0)]
    weather = spark.createDataFrame(log, "circuit_id string, timestamp_utc timestamp, temp_c double, humidity_pct double, wind_speed_ms double, ingested_at timestamp")
    alpha, beta = sorted(session_weather(laps, circuits, weather).collect(), key=lambda r: r.gp_name)
    assert (alpha.session, alpha.circuit_id, alpha.start_utc, alpha.end_utc) == ("FP1", "alpha", T0, T0 + hour)
    assert tuple(alpha)[6:] == (2, 15.0, 10.0, 20.0, 50.0, 50.0, 50.0, 1.0, 1.0, 1.0)
    assert (beta.circuit_id, beta.readings, beta.temp_c_mean) == (None, 0, None)


def test_quality_report_is_the_same_under_other_lap_headers(spark, small, tmp_path):
    for name in ("laps", "weather_log", "circuits"):
        table = read_table(spark, small, name)
        if name == "laps":
            table = table.withColumnsRenamed({"year": "Season", "gp_name": "race_name", "session": "session_type",
                                              "lap_time_s": "laptime_s", "timestamp_utc": "ts_utc"})
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    assert quality_report(spark, str(tmp_path)).collect() == quality_report(spark, small).collect()


def test_lap_headers_that_are_absent_are_derived(spark):
    laps = spark.sql("select timestamp '2023-05-05 11:00:00' as ts_utc, 'oak_park' as circuit_id, 90.0 as time_s")
    row = with_lap_headers(laps).first()
    assert (row.year, row.gp_name, row.session, row.lap_time_s) == (2023, "oak_park", "UNKNOWN_SESSION", 90.0)
    assert with_lap_headers(laps.drop("circuit_id")).first().gp_name == "UNKNOWN_GP"
    kept = spark.sql("select 2020 as year, 2021 as season, 'a' as gp_name, 'b' as session")
    assert with_lap_headers(kept).first().year == 2020
