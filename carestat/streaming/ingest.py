"""Structured Streaming over the admissions feed.

Both jobs read admission files from a folder as a stream; records can be
resent unchanged or corrected later, arrive in any batch size, and may come
a year late, so no watermark is used and nothing is dropped as late. Progress
is kept in a checkpoint, so a stop at any point followed by a restart replays the
unfinished micro-batch from the same offsets: no record is lost or applied twice.

* ``ingest_current_admissions``: each micro-batch appends the newest version of
  its admissions to a change log, as a folder named by its batch id (a replayed
  batch writes an identical folder, and readers take one per id). The current
  table is the newest row per admission over the latest snapshot and the later
  changes; ``compact`` writes a new snapshot. Nothing is held between
  micro-batches, so their work grows with the batch, not with the table.
* ``stream_monthly_trend``: keeps such a log of dates and bills. The state store
  counts how often each admission was seen; those seen before are looked up in
  the log, and their earlier versions are taken out of their months before the
  new ones are added. Bills are summed as decimals fine enough for every stored
  digit, so that a retraction cancels exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.functions.columns import year_month
from carestat.operators.dedup import latest_per_key
from carestat.operators.lookup import broadcast_if_small
from carestat.plans.merge import KEY, VERSION
from carestat.schemas import ADMISSIONS
from carestat.sources import store

MONTHLY_COLUMNS = ["month", "admissions_count", "revenue"]
_MONTHLY_SCHEMA = "month string, admissions_count bigint, revenue double"
_MONTH_STATE = "month string, admissions_count bigint, bill_total decimal(38,18), bills bigint"
SNAPSHOT_EVERY = 50  # micro-batches; bounds how many change folders a reader merges


def admissions_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None,
                      file_glob: str = "*.parquet") -> DataFrame:
    """Admission files appearing in ``source_dir`` as a streaming DataFrame."""
    reader = spark.readStream.schema(ADMISSIONS).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _run_batches(rows: DataFrame, handler, checkpoint: str, mode: str = "append") -> None:
    """Pass each micro-batch of the files available now to ``handler``."""
    query = (rows.writeStream
             .outputMode(mode)
             .foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


# Current versions: change log + snapshots


def _changes(root: str) -> str:
    return f"{root.rstrip('/')}/changes"


def _snapshots(root: str) -> str:
    return f"{root.rstrip('/')}/snapshots"


def append_changes(batch: DataFrame, batch_id: int, root: str) -> str:
    """Sink of one micro-batch: the newest rows of its admissions, as change folder ``batch_id``."""
    path = store.write_version(batch, _changes(root), batch_id)
    if batch_id and batch_id % SNAPSHOT_EVERY == 0:
        compact(batch.sparkSession, root)
    return path


def current_table(spark: SparkSession, root: str, before: int | None = None,
                  only: DataFrame | None = None) -> DataFrame:
    """The current version of every admission: newest row per id over snapshot and changes.

    ``before`` gives the table as it was before that micro-batch, ``only``
    limits it to the admissions of another, stored frame.
    """
    snapshot = store.latest_version(spark, _snapshots(root), below=before)
    parts = []
    if snapshot is not None:
        parts.append(store.version_path(spark, _snapshots(root), snapshot))
    changes = store.complete_versions(spark, _changes(root))
    parts += [path for batch_id, path in sorted(changes.items())
              if (snapshot is None or batch_id > snapshot) and (before is None or batch_id < before)]
    if not parts:
        return spark.createDataFrame([], ADMISSIONS)
    rows = spark.read.schema(ADMISSIONS).parquet(*parts)
    if only is not None:
        rows = rows.join(broadcast_if_small(only.select(KEY)), KEY, "left_semi")
    return latest_per_key(rows, KEY, VERSION)


def compact(spark: SparkSession, root: str) -> None:
    """Write the current table as a snapshot covering every change folder written so far."""
    changes = store.committed_versions(spark, _changes(root))
    if changes:
        store.write_version(current_table(spark, root), _snapshots(root), changes[-1])


def ingest_current_admissions(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                              files_per_batch: int | None = None,
                              file_glob: str = "*.parquet") -> DataFrame:
    """Stream every available admission file into the current-versions table under ``root``.

    Processes what is available and stops; running it again later picks up
    new files from the checkpoint. Returns the current table.
    """
    stream = admissions_stream(spark, source_dir, files_per_batch, file_glob)
    _run_batches(stream, lambda df, batch_id: append_changes(latest_per_key(df, KEY, VERSION), batch_id, root), checkpoint)
    return current_table(spark, root)


# Monthly counts and revenue with retraction of replaced versions


def _months(root: str) -> str:
    return f"{root.rstrip('/')}/months"


def _month_totals(rows: DataFrame, retract: bool = False) -> DataFrame:
    """Admissions and bills per month, negative where they are to be taken out."""
    bill = F.col("billing_amount").cast("decimal(38,18)")
    totals = {"admissions_count": F.count(F.lit(1)), "bill_total": F.coalesce(F.sum(bill), F.lit(0).cast("decimal(38,18)")),
              "bills": F.count("billing_amount")}
    return rows.groupBy(year_month("admission_date").alias("month")).agg(
        *[(-total if retract else total).alias(name) for name, total in totals.items()])


def fold_months(batch: DataFrame, batch_id: int, root: str) -> None:
    """Sink of one micro-batch: store its changes and update the month table (version batch_id + 1)."""
    spark, version = batch.sparkSession, batch_id + 1
    changed = spark.read.schema(batch.schema).parquet(append_changes(batch, batch_id, root))
    # an admission seen for the first time has no earlier version to take out
    replaced = current_table(spark, root, before=batch_id, only=changed.where(F.col("times_seen") > 1))
    base = store.latest_version(spark, _months(root), below=version)
    previous = (spark.read.schema(_MONTH_STATE).parquet(store.version_path(spark, _months(root), base))
                if base is not None else spark.createDataFrame([], _MONTH_STATE))
    merged = (previous.unionByName(_month_totals(changed)).unionByName(_month_totals(replaced, retract=True))
              .groupBy("month").agg(*[F.sum(c).alias(c) for c in ("admissions_count", "bill_total", "bills")])
              .where(F.col("admissions_count") > 0))
    store.write_version(merged, _months(root), version)


def monthly_table(spark: SparkSession, root: str) -> DataFrame:
    """month, admissions_count and revenue (null when no bill) of the latest complete version."""
    version = store.latest_version(spark, _months(root))
    if version is None:
        return spark.createDataFrame([], _MONTHLY_SCHEMA)
    rows = spark.read.schema(_MONTH_STATE).parquet(store.version_path(spark, _months(root), version))
    return rows.select(
        "month", "admissions_count",
        F.when(F.col("bills") > 0, F.col("bill_total").cast("double")).alias("revenue")).orderBy("month")


def stream_monthly_trend(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                         files_per_batch: int | None = None,
                         file_glob: str = "*.parquet") -> DataFrame:
    """Keep monthly admission counts and revenue of the current versions up to date."""
    newest = (admissions_stream(spark, source_dir, files_per_batch, file_glob).groupBy(KEY)
              .agg(F.max_by(F.struct("admission_date", "billing_amount", VERSION), VERSION).alias("_row"),
                   F.count(F.lit(1)).alias("times_seen"))
              .select(KEY, "_row.*", "times_seen"))
    _run_batches(newest, lambda df, batch_id: fold_months(df, batch_id, root), checkpoint, mode="update")
    return monthly_table(spark, root)


# Reference SQL (DuckDB) for the final result once the whole feed is read.


def _monthly_sql() -> str:
    from carestat.plans.cleaning import CLEAN_TABLES_SQL_CTES
    return f"""WITH {CLEAN_TABLES_SQL_CTES}
SELECT strftime(admission_date, '%Y-%m') AS month, count(*) AS admissions_count,
       sum(billing_amount) AS revenue
FROM current_admissions GROUP BY month"""


MONTHLY_TREND_STREAM_SQL = _monthly_sql()
