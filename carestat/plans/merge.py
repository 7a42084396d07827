"""Merging batches of admission records into the stored current-admissions table.

The newest version of each admission wins. The merge is written as joins
against the (small) latest-per-id batch, never as a re-aggregation of the
whole stored table: the stored rows are scanned once and probed against the
batch, which adaptive execution broadcasts when it is small, so the stored
table itself is never shuffled. Because "latest wins" is idempotent, merging
the same batch twice leaves the table unchanged.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.operators.dedup import latest_per_key
from carestat.schemas import ADMISSION_COLUMNS, ADMISSIONS
from carestat.sources import store

KEY = "admission_id"
VERSION = "recorded_at"


def merge_latest(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored current rows updated with a batch: inserts, and replacements by newer versions."""
    incoming = latest_per_key(batch.select(*ADMISSION_COLUMNS), KEY, VERSION)
    old = stored.select(F.col(KEY), F.col(VERSION).alias("_old_version"))
    winners = (incoming.join(old, on=KEY, how="left")
               .where(F.col("_old_version").isNull() | (F.col(VERSION) > F.col("_old_version")))
               .select(*ADMISSION_COLUMNS))
    kept = stored.join(winners.select(KEY), on=KEY, how="left_anti")
    return kept.select(*ADMISSION_COLUMNS).unionByName(winners)


def merge_into_version(spark: SparkSession, root: str, batch: DataFrame, version: int) -> DataFrame:
    """Merge ``batch`` into the newest committed version below ``version``; write ``version``."""
    base = store.latest_version(spark, root, below=version)
    stored = (store.read_version(spark, root, base, ADMISSIONS) if base is not None
              else spark.createDataFrame([], ADMISSIONS))
    store.write_version(merge_latest(stored, batch), root, version)
    return store.read_version(spark, root, version, ADMISSIONS)


def merge_upsert(spark: SparkSession, admissions: DataFrame, cutoff: dt.datetime, root: str) -> DataFrame:
    """Store the current versions of rows recorded before ``cutoff``, then merge the rest.

    Returns the stored table after the merge, which equals the current
    admissions of the whole feed whatever the cutoff.
    """
    ts = F.lit(cutoff).cast("timestamp")
    if store.latest_version(spark, root) is None:
        initial = latest_per_key(admissions.where(F.col(VERSION) < ts), KEY, VERSION)
        store.write_version(initial, root, 0)
    base = store.latest_version(spark, root)
    return merge_into_version(spark, root, admissions.where(F.col(VERSION) >= ts), base + 1)


DEFAULT_CUTOFF = dt.datetime(2024, 1, 1)
