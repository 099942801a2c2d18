"""From raw documents to token ids: the stages that prepare a corpus for training.

Each stage is written as a table and read back as the input of the next, so a
run can be resumed and inspected between stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.llm.frames import stored
from paddock.llm.leaks import drop_leaked
from paddock.llm.rules import keep_good
from paddock.llm.secrets import mask_secrets
from paddock.llm.similar import drop_similar
from paddock.llm.tokens import default_model, encode_texts
from paddock.sources.tables import read_table

BATCH_ROWS = 1000  # documents that a Python worker gets at a time


def bound_batches(spark: SparkSession) -> None:
    """Keep the batches small that Spark hands to Python: documents are long, and its usual 10,000 rows take much memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules judge good."""
    bound_batches(spark)
    return keep_good(spark, docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of similar ones."""
    bound_batches(spark)
    return drop_similar(spark, docs)


def decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    bound_batches(spark)
    return drop_leaked(docs, read_table(spark, root, "benchmark"))


def secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with passwords, keys and tokens masked."""
    bound_batches(spark)
    return mask_secrets(docs)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with their token ids."""
    bound_batches(spark)
    return encode_texts(docs, default_model())


STAGES = [("quality", quality), ("near_duplicates", near_duplicates), ("decontamination", decontamination),
          ("secrets", secrets), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents under ``sf_dir`` after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
