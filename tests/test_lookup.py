"""Which side of a lookup travels to the other."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from paddock.operators.lookup import attach_circuit, attach_circuit_contains


@pytest.fixture
def stored_laps(spark, tmp_path):
    """Laps made up for the test, so alike that their files are tiny."""
    path = str(tmp_path / "laps")
    spark.range(50_000).select(F.lit("Monza Grand Prix").alias("gp_name"), F.col("id").alias("lap")).write.parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("attach", [attach_circuit, attach_circuit_contains])
def test_laps_are_never_the_side_that_is_broadcast(spark, stored_laps, capsys, attach):
    circuits = spark.createDataFrame([("monza", "Monza", ["monza", "monza grand prix"], 1)],
                                     "circuit_id string, name string, aliases array<string>, list_position long")
    placed = attach(stored_laps, "gp_name", circuits).where("circuit_id is not null")
    placed.explain()
    outermost = re.search(r"BroadcastHashJoin .*|SortMergeJoin .*", capsys.readouterr().out).group()
    assert "BuildRight" in outermost
    assert placed.count() == 50_000
