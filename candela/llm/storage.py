"""Intermediate tables of the training-data operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from candela.session import checkpoint_root, materialize

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_folder(spark: SparkSession, name: str) -> str:
    """A path of its own for this run in the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let the session hand Python workers at most ``rows`` rows at a time.

    Whole texts are large rows: with Spark's default of 10,000 a batch and what is
    made of it take hundreds of megabytes in each worker.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS)) <= rows:
        spark.conf.set(BATCH_ROWS, str(rows))


@contextmanager
def batches_of_bytes(spark: SparkSession, size: int = 4 << 20) -> Iterator[None]:
    """Hand Python workers about ``size`` bytes of rows at a time in all jobs that run meanwhile."""
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, str(size))
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove a query's shuffle files as soon as the query has ended."""
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    This cuts its lineage, so a lost executor costs no earlier work, and frees
    the disk that its shuffles took.
    """
    with shuffles_removed(df.sparkSession):
        return materialize(df, name)
