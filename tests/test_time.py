"""Durations from text."""

from __future__ import annotations

from paddock.functions.time import duration_seconds


def test_durations_are_matched_once_and_read_whole(spark):
    texts = {"0 days 00:01:32.512000": 92.512, " 1 day 02:00:01\n": 93601.0, "-1 days 23:59:59": -1.0, "00:01:02": 62.0,
             "92.5": 92.5, "1:2:3": None, "2 weeks 00:00:01": None, "NaN": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in rows.select(duration_seconds("t")).collect()] == list(texts.values())
    plan = str(duration_seconds("t")).lower()
    assert plan.count("rlike") + plan.count("regexp") == 1
