"""Driver ratings against a dense least-squares fit of all laps."""

from __future__ import annotations

import random

import numpy as np
import pytest

from paddock.plans.ratings import rate_drivers

LAPS = ("year int, gp_name string, session string, driver string, team string, stint_number int, compound_code string, "
        "tyre_age_laps int, lap_number int, lap_time_s double, track_status string, is_pb boolean, timestamp_utc timestamp, source string")


def test_ratings_equal_a_dense_fit(spark):
    rng = random.Random(11)
    rows = []
    for s in range(24):  # a chain of sessions with two new drivers each, and a group apart
        field = ["X", "Y"] if s % 8 == 7 else [f"D{s:02}", f"D{s + 1:02}", f"D{s + 2:02}"] if s % 8 else ["D01", "D12", "D20"]
        for d in field:
            rows += [(2023, f"E{s}", "FP1", d, "T", 1, "SOFT", 1, n, 80 + s + rng.random() * 4, "1", False, None, "s")
                     for n in range(rng.randint(1, 9))]
    found = {r.driver: r for r in rate_drivers(spark.createDataFrame([*rows, *rows[:9]], LAPS)).collect()}

    drivers, sessions = sorted({r[3] for r in rows}), sorted({r[1] for r in rows})
    design = np.zeros((len(rows), len(drivers) + len(sessions)))
    for line, r in zip(design, rows):
        line[drivers.index(r[3])] = line[len(drivers) + sessions.index(r[1])] = 1
    levels = np.linalg.lstsq(design, np.array([r[9] for r in rows]), rcond=None)[0]
    links = design[:, :len(drivers)].T @ design[:, len(drivers):] > 0
    for i, d in enumerate(drivers):
        group = np.arange(len(drivers)) == i
        for _ in drivers:
            group = (links[:, links[group].any(axis=0)]).any(axis=1)
        own = levels[len(drivers):][links[group].any(axis=0)]
        assert found[d].pace_s == pytest.approx(levels[i] + own.mean(), abs=1e-6)
        assert found[d].driver_group == drivers[int(np.flatnonzero(group)[0])]
        assert (found[d].laps, found[d].sessions) == (sum(r[3] == d for r in rows), links[i].sum())
    assert len(found) == len(drivers) and len({r.driver_group for r in found.values()}) > 1


def test_no_laps_give_no_ratings(spark):
    assert rate_drivers(spark.createDataFrame([], LAPS)).collect() == []
