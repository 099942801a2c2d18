"""Landed circuit lists: JSON as a list of circuits or as an object keyed by circuit id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import text as T

ZONE_FIELDS = ("timezone", "tz", "iana_tz")


def read_circuit_list(spark: SparkSession, path: str) -> DataFrame:
    """``circuit_id``, ``name``, ``aliases``, ``timezone`` and ``list_position`` of every circuit in a JSON file.

    Both forms give the same table.  The zone is the first one given under any
    of its field names; the position is the stated one, else the place in the
    file.  Entries without an id are left out.
    """
    text = spark.read.text(path, wholetext=True).select(F.parse_json("value").alias("circuits"))
    entries = text.lateralJoin(spark.tvf.variant_explode(F.col("circuits").outer()))

    def field(name: str, kind: str = "string") -> F.Column:
        return F.try_variant_get("value", f"$.{name}", kind)

    zones = [F.when(T.strip(field(z)) != "", field(z)) for z in ZONE_FIELDS]
    return entries.select(
        F.coalesce(field("id"), field("circuit_id"), "key").alias("circuit_id"), field("name").alias("name"),
        field("aliases", "array<string>").alias("aliases"), F.coalesce(*zones).alias("timezone"),
        F.coalesce(field("list_position", "long"), F.col("pos").cast("long")).alias("list_position"),
    ).where(F.col("circuit_id").isNotNull())
