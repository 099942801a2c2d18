"""Lap and weather ingest as Structured Streaming queries.

Landed files are read with the file stream source, and progress is kept in
the checkpoint folder, so a stopped query resumes with the files it has not
yet processed.

Laps are kept or dropped by comparing them with the best lap of their whole
archive, which may be spread over several landed files.  The lap stream
therefore only gathers the landed rows, each exactly once; laps are appended
from what was gathered once a run has caught up.  Weather readings stand alone
and are appended by every micro-batch.  Spark may replay the last batch after a
failure; appends skip what is there already, so a replay adds nothing.

No event-time watermark is used: backfilled seasons arrive years after the
sessions they describe and must not be dropped as late.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.clean import nulls_last_desc, top_per_key
from paddock.plans.ingest import WEATHER_KEY_FORMS, ingest_laps_into, payload_weather_rows
from paddock.sources.sinks import read_appended, write_table
from paddock.sources.tables import WEATHER_COLUMNS, WEATHER_KEY


def _stream(spark: SparkSession, landing: str, pattern: str, schema, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _run(stream: DataFrame, handle, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def gather_laps(spark: SparkSession, landing: str, pattern: str, gathered: str, checkpoint: str,
                max_files: int | None = None, available_now: bool = True):
    """Copy the rows of landed lap files, each exactly once, to the table ``gathered``."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(landing).schema
    writer = (_stream(spark, landing, pattern, schema, max_files).writeStream.format("parquet")
              .option("path", gathered).option("checkpointLocation", checkpoint))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def run_lap_stream(spark: SparkSession, landing: str, pattern: str, schedule: DataFrame,
                   stored: DataFrame, target: str, checkpoint: str,
                   max_files: int | None = None) -> DataFrame:
    """Gather all lap files landed so far and append their new laps under ``target``.

    Run it when the archives in ``landing`` are complete; while they are still
    arriving, ``gather_laps`` with the folder ``<target>_landed`` and the same
    checkpoint does the first half alone.  Returns the laps this run appended.
    """
    gathered = target.rstrip("/") + "_landed"
    gather_laps(spark, landing, pattern, gathered, checkpoint, max_files)
    return ingest_laps_into(spark, spark.read.parquet(gathered), schedule, stored, target)


def latest_weather(appended: DataFrame) -> DataFrame:
    """One row per reading key over appended batches: the latest ingested."""
    return top_per_key(appended.select(*WEATHER_COLUMNS), WEATHER_KEY, nulls_last_desc("ingested_at"))


def append_weather_batch(spark: SparkSession, payloads: DataFrame, circuits: DataFrame,
                         stored: DataFrame, target: str) -> None:
    """Append a micro-batch's readings that are not stored and are newer
    than any version of the same key appended before."""
    rows = payload_weather_rows(spark, payloads, circuits)
    best = top_per_key(rows.select(*WEATHER_COLUMNS), WEATHER_KEY, nulls_last_desc("ingested_at"))
    key = [WEATHER_KEY_FORMS[k](F.col(k)) if k in WEATHER_KEY_FORMS else F.col(k)
           for k in WEATHER_KEY]
    keyed = best.select("*", *[c.alias(f"_k{i}") for i, c in enumerate(key)])
    stored_keys = stored.select(*[c.alias(f"_k{i}") for i, c in enumerate(key)]).distinct()
    fresh = keyed.join(stored_keys, [f"_k{i}" for i in range(len(key))], "left_anti")
    before = read_appended(spark, target, best.schema)
    prior = (before.select(*[c.alias(f"_k{i}") for i, c in enumerate(key)], "ingested_at")
             .groupBy(*[f"_k{i}" for i in range(len(key))])
             .agg(F.max("ingested_at").alias("_prior")))
    newer = (fresh.join(prior, [f"_k{i}" for i in range(len(key))], "left")
             .where(F.col("_prior").isNull()
                    | (F.col("ingested_at").isNotNull() & (F.col("ingested_at") > F.col("_prior")))))
    write_table(newer.select(*WEATHER_COLUMNS), f"{target.rstrip('/')}/batch={uuid.uuid4().hex}")


def run_weather_stream(spark: SparkSession, landing: str, pattern: str, circuits: DataFrame,
                       stored: DataFrame, target: str, checkpoint: str,
                       max_files: int | None = None, available_now: bool = True):
    """Ingest landed weather payload files matching ``pattern`` under
    ``landing`` into batch folders under ``target``."""
    schema = spark.read.option("pathGlobFilter", pattern).parquet(landing).schema

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_weather_batch(spark, batch, circuits, stored, target)

    return _run(_stream(spark, landing, pattern, schema, max_files), handle, checkpoint, available_now)

