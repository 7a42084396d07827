"""Shared text helpers: words, Arrow batches and tables written between jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carestat.session import job_dir

# Spark sends 10,000 rows at once by default; as Python objects these take several times their size.
SLICE_ROWS = 1000
SLICE_BYTES = 8 << 20


def column_bytes(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A text column as UTF-8 bytes; null reads as the empty text.

    ``bytes.split()`` splits these at space and \\x09-\\x0D only, which is how
    every operator here finds words.
    """
    return [b"" if v is None else v for v in batch.column(name).cast(pa.binary()).to_pylist()]


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch],
                schema: str | StructType) -> DataFrame:
    """Apply a function to the frame's Arrow batches, in slices of ``SLICE_ROWS`` rows or about ``SLICE_BYTES``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(min(SLICE_ROWS, SLICE_BYTES * batch.num_rows // max(batch.nbytes, 1)), 1)
            for at in range(0, batch.num_rows, rows):
                yield function(batch.slice(at, rows))
    return df.mapInArrow(run, schema)


def drawn_rows(df: DataFrame, n: int, *keys: str | Column) -> list[Row]:
    """The ``n`` rows with the smallest hash of ``keys``, or all if there are fewer.

    A cut-off first leaves few more than ``n`` rows on the whole cluster, so the
    driver does not get up to ``n`` rows from every task.
    """
    share = (n + 10 * n ** 0.5 + 100) / max(df.count(), 1)
    order = F.xxhash64(*keys)
    few = df if share >= 1 else df.where(order < F.lit(int(share * (1 << 64)) - (1 << 63)))
    return few.orderBy(order, *df.columns).limit(n).collect()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until the frame has no such column."""
    while name.lower() in (c.lower() for c in df.columns):
        name += "_"
    return name


@contextmanager
def batch_rows(spark: SparkSession, most: int | None) -> Iterator[None]:
    """Let Spark send at most ``most`` rows at once to Python workers; the session's own setting returns afterwards."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    if most and not 0 < int(before) <= most:
        spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, job: str, most_rows: int | None = None) -> DataFrame:
    """Write the frame to a new folder of the shared storage and read it back.

    Later steps then start from files that outlive any executor. ``most_rows``
    bounds the batches that Python workers get, for rows of long texts.
    """
    spark: SparkSession = df.sparkSession
    path = job_dir(spark, job)
    with batch_rows(spark, most_rows):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
