"""Race results and traffic against results worked out by hand or by plain loops."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import mean, median

import pytest

from paddock.plans.races import race_results, time_lost_in_traffic

RACE = "fastf1/2023/Alpha GP/Race/laps.json"
COLUMNS = ("archive_path string, Driver string, LapNumber double, Time string, LapTime string, PitInTime string, PitOutTime string, "
           "Compound string, TrackStatus string, Deleted boolean")


def lap(driver, number, end, time=None, pit_in=None, pit_out=None, tyre="SOFT", status="1", deleted=False, path=RACE):
    return (path, driver, float(number), None if end is None else str(end), None if time is None else str(time),
            pit_in, pit_out, tyre, status, deleted)


def test_race_results(spark):
    rows = [lap("AAA", 1, 90), lap("AAA", 2, 180, pit_in="179"), lap("AAA", 3, 290, pit_out="201.5", tyre="HARD"),
            lap("BBB", 1, 91, tyre=" "), lap("BBB", 2, 179), lap("BBB", 3, 290),
            lap("CCC", 1, 90, pit_in="89"), lap("CCC", 2, 200, pit_out="88", tyre=None), lap("CCC", 3, 300, pit_in="299"),
            lap("DDD", 1, 95), lap("DDD", 2, 185, pit_in="184"),
            lap("EEE", 1, 96), lap("EEE", 2, 188), lap("EEE", 3, "no time"),
            lap("AAA", 1, 80, path="fastf1/2023/Alpha GP/Practice 1/laps.json")]
    found = {r["driver"]: tuple(r)[4:] for r in race_results(spark.createDataFrame([*rows, rows[1], rows[2]], COLUMNS)).collect()}
    assert found == {
        "AAA": (1, 3, 0.0, 2, 1, 22.5, ["SOFT", "HARD"]), "BBB": (1, 3, 0.0, 2, 0, 0.0, ["UNKNOWN"]),
        "CCC": (3, 3, 10.0, 1, 1, -1.0, ["SOFT", "UNKNOWN"]), "EEE": (4, 3, None, 0, 0, 0.0, ["SOFT"]),
        "DDD": (5, 2, None, 0, 0, 0.0, ["SOFT"])}


def by_plain_loops(rows):
    """Clear laps, traffic laps and loss per session, comparing every lap with every other."""
    sessions = defaultdict(set)
    for r in rows:
        sessions[r[0]].add(r)
    out = {}
    for path, laps in sessions.items():
        ends = {(r[1], r[2]): float(r[3]) for r in laps if r[3]}
        flying = [r for r in laps if r[4] and not r[5] and not r[6]]
        best = min((float(r[4]) for r in flying), default=0)
        clear, traffic = defaultdict(list), []
        for r in flying:
            start = ends.get((r[1], r[2] - 1))
            if start is None or float(r[4]) > best + 8 or r[8] not in ("1", "") or r[9]:
                continue
            if any(d != r[1] and start - 2 <= end <= start for (d, _), end in ends.items()):
                traffic.append((r[1], float(r[4])))
            else:
                clear[r[1]].append(float(r[4]))
        losses = [t - median(clear[d]) for d, t in traffic if clear[d]]
        out[path.split("/")[2]] = (sum(map(len, clear.values())), len(traffic), mean(losses) if losses else None)
    return out


def test_traffic_equals_plain_loops(spark):
    rng = random.Random(3)
    rows = []
    for event in range(6):
        for driver in "ABCDEF"[:event + 1]:
            end = rng.randint(0, 40) / 4
            for number in range(1, 25):
                time = 80 + rng.randint(0, 40) / 4
                end += time
                if rng.random() < 0.95:
                    rows.append(lap(driver, number, None if rng.random() < 0.05 else end, None if rng.random() < 0.05 else time,
                                    pit_in="5" if rng.random() < 0.05 else None, status=rng.choice(["1", "1", "1", "", "12"]),
                                    deleted=rng.random() < 0.05, path=f"fastf1/2023/E{event}/Race/laps.json"))
    rows += [*rows[:50], lap("A", 1, None, path="fastf1/2023/Empty/Race/laps.json")]
    found = {r["gp_name"]: (r["clear_laps"], r["traffic_laps"], r["loss_s"])
             for r in time_lost_in_traffic(spark.createDataFrame(rows, COLUMNS)).collect()}
    expected = by_plain_loops(rows)
    assert found.keys() == expected.keys()
    for event, row in expected.items():
        assert found[event] == pytest.approx(row), event
    assert sum(r[1] for r in expected.values()) > 20
