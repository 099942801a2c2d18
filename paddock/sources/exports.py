"""Lap exports of other tools: CSV files whose headings differ from file to file."""

from __future__ import annotations

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import text as T
from paddock.functions.time import parse_instant
from paddock.sources.tables import with_lap_headers

# Exports quote text that holds commas, quotes or line breaks, and double the quotes inside.
CSV_FORM = {"header": True, "multiLine": True, "escape": '"', "lineSep": "\n", "enforceSchema": False,
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

LAP_EXPORT_COLUMNS = {"year": T.parse_int, "gp_name": None, "session": None, "driver": None, "lap_number": T.parse_int,
                      "lap_time_s": T.parse_double, "timestamp_utc": None}


def import_lap_exports(spark: SparkSession, folder: str) -> DataFrame:
    """The laps of all CSV exports under ``folder`` in one standard table.

    Columns are found by heading, whatever their order; byte-order marks and
    blanks around headings are ignored.  Files with equal headings are read
    together.  Columns that an export lacks are derived as in
    ``with_lap_headers``, else null.  Empty text is null; all other text stays
    as it is, with its commas, quotes, line breaks and outer blanks.
    """
    reader = spark.read.options(**CSV_FORM)
    files = defaultdict(list)
    for file in spark.read.text(folder).inputFiles():
        files[tuple(reader.csv(file).columns)].append(file)
    return reduce(DataFrame.unionByName, [standard_laps(reader.csv(same)) for same in files.values()])


def standard_laps(export: DataFrame) -> DataFrame:
    """Laps of one heading as typed columns."""
    laps = export.toDF(*[c.replace("﻿", "").strip() for c in export.columns])
    laps = laps.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).alias(c) for c in laps.columns])
    stamps = [c for c in laps.columns if c.lower() in ("timestamp_utc", "ts_utc", "timestamputc")]
    laps = with_lap_headers(laps.withColumns({c: parse_instant(c) for c in stamps}))
    found = {c.lower() for c in laps.columns}
    columns = []
    for name, parse in LAP_EXPORT_COLUMNS.items():
        value = F.col(name) if name in found else F.lit(None).cast("timestamp" if name == "timestamp_utc" else "string")
        columns.append((parse(value.cast("string")) if parse else value).alias(name))
    return laps.select(*columns)
