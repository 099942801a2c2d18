import random
import statistics

import pytest
from pyspark.sql import functions as F
from paddock.operators.order import exact_median, running_total, with_global_position
from paddock.sources.sinks import read_appended


@pytest.fixture
def many_partitions(spark):
    """A sort of a few thousand rows that ends up in several partitions, as that of a large table does."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_every_row_keeps_its_place_in_a_sort_of_several_partitions(spark, many_partitions):
    rng = random.Random(1)
    rows = [(rng.randint(0, 500), i) for i in range(5000)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(7)
    placed = with_global_position(df, [F.col("a"), F.col("b")], "ord")
    assert placed.rdd.getNumPartitions() > 1
    assert sorted((r.ord, r.a, r.b) for r in placed.collect()) == [(i, *r) for i, r in enumerate(sorted(rows), 1)]


def test_running_total_over_several_partitions(spark, many_partitions):
    df = spark.range(3000).repartition(5)
    assert {(r.id, r.total) for r in running_total(df, "id", "id", "total").collect()} == {(i, i * (i + 1) // 2) for i in range(3000)}


def test_only_a_missing_target_counts_as_empty(spark, tmp_path):
    assert read_appended(spark, f"{tmp_path}/none", "a int").count() == 0
    (tmp_path / "t" / "batch=1").mkdir(parents=True)
    (tmp_path / "t" / "batch=1" / "part-0.parquet").write_bytes(b"not a table")
    with pytest.raises(Exception):
        read_appended(spark, f"{tmp_path}/t", "a int").count()


def test_exact_median_of_odd_even_tied_and_spread_values(spark):
    for values in ([3.0], [1.0, 2.0], [5.0, 5.0, 5.0, 9.0], [1e-9, 2e-9, 1e12, 2e12], [*map(float, range(1001))], [0.1] * 4):
        df = spark.createDataFrame([(v,) for v in [*values, None, float("nan")]], "v double")
        assert exact_median(df, "v", bins=4) == statistics.median(values)
    assert exact_median(spark.createDataFrame([(None,)], "v double"), "v") is None
