"""Shared steps of the corpus operators: reading, storing, and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import work_path


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared table and read back.

    Later steps start from the table, so a lost executor costs one task and
    not the whole lineage.
    """
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_texts(df: DataFrame, keys: list[str], text: str,
              make: Callable[[], Callable[[bytes], tuple]], schema: str) -> DataFrame:
    """One output row per input row: ``keys`` and the values computed from the text.

    ``make`` runs once per task and returns the function applied to each
    text's UTF-8 bytes (null: empty).  ``schema`` lists the computed columns.
    """
    source = df.select(*keys, F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("_text"))
    out = df.sparkSession.createDataFrame([], schema).schema
    full = source.select(*keys).schema
    for field in out:
        full = full.add(field)
    names = [f.name for f in full]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in out]
        compute = make()
        for batch in batches:
            for part in slices(batch):
                rows = [compute(t.as_py()) for t in part.column(len(keys))]
                columns = list(zip(*rows)) if rows else [()] * len(types)
                arrays = [part.column(i) for i in range(len(keys))]
                arrays += [pa.array(c, t) for c, t in zip(columns, types)]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    return source.mapInArrow(run, full)


def slices(batch: pa.RecordBatch, rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of at most ``rows`` rows, to bound what a task holds."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
