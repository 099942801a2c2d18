"""How far the laps of every known session got on their way to the modelling table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import text as T
from paddock.operators.clean import clean_laps
from paddock.operators.lookup import attach_circuit
from paddock.operators.temporal import unpivot_schedule
from paddock.plans.ingest import timed_laps
from paddock.plans.joined import laps_with_weather
from paddock.session import prepare_session
from paddock.sources.tables import read_table

SESSION_KEY = ["year", "gp_name", "session"]
STAGES = ["landed", "usable", "stored", "clean", "matched"]
FACTS = ["scheduled", "placed", "timed"]  # in the schedule; with a circuit; with a start time


def count_stages(schedule: DataFrame, raw: DataFrame, laps: DataFrame, weather: DataFrame, circuits: DataFrame) -> DataFrame:
    """Distinct laps per session and stage, and what stopped the rest.

    Sessions compare by event and label in their standard forms, so spelling
    and repeated rows or files change nothing.
    """
    def seen(rows: DataFrame, driver: str | None, lap: str | None, **facts) -> DataFrame:
        return rows.select(
            F.col("year").cast("int").alias("year"), T.norm_key("gp_name").alias("gp_name"),
            F.upper(T.strip(T.audit_session("session"))).alias("session"),
            (F.col(driver) if driver else F.lit(None).cast("string")).alias("driver"),
            (F.col(lap) if lap else F.lit(None)).cast("int").alias("lap"),
            *[F.lit(facts.get(name, False)).alias(name) if not isinstance(facts.get(name), str)
              else F.col(facts[name]).isNotNull().alias(name) for name in STAGES + FACTS])

    parts = F.split("archive_path", "/")
    landed = raw.select(F.get(parts, 1).try_cast("int").alias("year"), F.get(parts, 2).alias("gp_name"),
                        F.get(parts, 3).alias("session"), "Driver", "LapNumber")
    clean = attach_circuit(clean_laps(laps)[0], "gp_name", circuits)
    rows = (seen(unpivot_schedule(schedule), None, None, scheduled=True)
            .union(seen(landed, "Driver", "LapNumber", landed=True))
            .union(seen(timed_laps(raw), "driver", "lap_number", usable=True))
            .union(seen(laps, "driver", "lap_number", stored=True))
            .union(seen(clean, "driver", "lap_number", clean=True, placed="circuit_id", timed="timestamp_utc"))
            .union(seen(laps_with_weather(laps, weather, circuits), "driver", "lap_number", matched=True)))
    each = rows.groupBy(*SESSION_KEY, "driver", "lap").agg(*[F.bool_or(c).alias(c) for c in STAGES + FACTS])
    sessions = each.groupBy(*SESSION_KEY).agg(*[F.count_if(c).alias(c) for c in STAGES], *[F.bool_or(c).alias(c) for c in FACTS])
    status = (F.when((F.col("landed") == 0) & (F.col("stored") == 0), "not landed").when(F.col("stored") == 0, "not stored")
              .when(F.col("clean") == 0, "not clean").when(~F.col("placed"), "no circuit").when(~F.col("timed"), "no start time")
              .when(F.col("matched") == 0, "no weather").otherwise("complete"))
    return sessions.select(*SESSION_KEY, "scheduled", *STAGES, status.alias("status"))


def session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """For every session known anywhere, how many laps reached each stage, and what stopped the rest."""
    prepare_session(spark)
    return count_stages(*(read_table(spark, root, t) for t in ("schedule", "raw_laps", "laps", "weather_log", "circuits")))
