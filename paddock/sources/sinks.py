"""Writers: tables, manifests and insert-if-absent appends.

Outputs always go to a new path; inputs are never overwritten.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                partition_by: tuple[str, ...] = (), mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet, CSV with a header, or JSON lines."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", True).csv(path)
    elif fmt == "json":
        w.json(path)
    else:
        w.parquet(path)


def write_with_manifest(spark: SparkSession, source: DataFrame, derive: Callable[[DataFrame], DataFrame],
                        path: str, source_name: str, settings: dict) -> dict:
    """Write ``derive(source)`` and a one-row JSON manifest beside it.

    Rows in and out are counted by observations on the write itself, so
    nothing is computed twice.
    """
    before, after = Observation(), Observation()
    result = derive(source.observe(before, F.count(F.lit(1)).alias("rows")))
    write_table(result.observe(after, F.count(F.lit(1)).alias("rows")), path)
    manifest = {"source": source_name, "rows_before": before.get["rows"], "rows_after": after.get["rows"],
                "columns": result.columns, "settings": settings, "path": path}
    spark.createDataFrame([(json.dumps(manifest, sort_keys=True),)], "manifest string") \
        .coalesce(1).write.text(path + "_manifest")
    return manifest


def append_new_rows(spark: SparkSession, batch: DataFrame, stored: DataFrame, keys: list[str],
                    target: str, key_forms: dict | None = None) -> DataFrame:
    """Insert-if-absent on the natural key.

    ``batch`` must already hold one row per key.  Rows whose key is in
    ``stored`` are dropped (stored rows win); the rest are written as a new
    batch folder under ``target`` and returned as written.  Keys compare
    null-safely, in the forms given by ``key_forms`` (column to expression
    applied on both sides), so a rerun over the union of ``stored`` and
    the appended batches adds nothing.
    """
    key_forms = key_forms or {}

    def keyed(df: DataFrame) -> DataFrame:
        return df.select(*[(key_forms[k](F.col(k)) if k in key_forms else F.col(k)).alias(f"_k{i}")
                           for i, k in enumerate(keys)])

    b = batch.select("*", *[(key_forms[k](F.col(k)) if k in key_forms else F.col(k)).alias(f"_k{i}")
                            for i, k in enumerate(keys)])
    s = keyed(stored).distinct()
    cond = None
    for i in range(len(keys)):
        c = b[f"_k{i}"].eqNullSafe(s[f"_k{i}"])
        cond = c if cond is None else cond & c
    new = b.join(s, cond, "left_anti").drop(*[f"_k{i}" for i in range(len(keys))])
    out = f"{target.rstrip('/')}/batch={uuid.uuid4().hex}"
    write_table(new, out)
    return spark.read.parquet(out)


def read_appended(spark: SparkSession, target: str, schema) -> DataFrame:
    """All batches appended under ``target`` so far (empty if none).

    Only a missing path counts as nothing stored; any other failure is raised,
    since the next append would otherwise repeat rows.
    """
    try:
        return spark.read.schema(schema).parquet(f"{target.rstrip('/')}/batch=*")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
