"""Exact, reproducible selection of the k smallest rows by a hash score.

A window over a whole class (say, the readmitted rows) would run in one task.
Instead the 64-bit score is cut into 2^16 prefix buckets: rows are counted
per (class, bucket), running offsets are taken over that small table, and
only the rows of the single bucket per class that straddles the k-th rank
are ranked one by one. Every other row is decided by its bucket alone, in a
map-only pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def _bucket(score: Column, score_bits: int) -> Column:
    shift = max(score_bits - BUCKET_BITS, 0)
    return F.shiftrightunsigned(score, shift) if score_bits == 64 else F.shiftright(score, shift)


def flag_smallest(df: DataFrame, score: Column, k: Column | int, tiebreak: Sequence[str],
                  by: Sequence[str] = (), flag: str = "_selected", score_bits: int = 64) -> DataFrame:
    """Add ``flag`` (boolean): true for the k rows with the smallest score.

    ``score`` is a non-negative integer of ``score_bits`` bits (or a signed
    64-bit hash, compared as unsigned); ties are broken by ``tiebreak``
    columns ascending. ``k`` may be a constant or an expression over the
    per-class row count ``_class_rows``. Classes are given by ``by``.
    The choice depends only on the rows, never on partitioning.
    """
    by = list(by)
    scored = df.withColumn("_score", score).withColumn("_bucket", _bucket(F.col("_score"), score_bits))
    counts = scored.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    in_class = Window.partitionBy(*by).orderBy("_bucket")
    counts = (counts
              .withColumn("_after", F.sum("_bucket_rows").over(
                  in_class.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
              .withColumn("_class_rows", F.sum("_bucket_rows").over(
                  in_class.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
              .withColumn("_before", F.col("_after") - F.col("_bucket_rows")))
    k_col = F.lit(k) if isinstance(k, int) else k
    counts = counts.withColumn("_k", k_col.cast("bigint")).select(*by, "_bucket", "_before", "_after", "_k")
    # At most 2^16 rows per class: a proven bound, so the plan broadcasts it.
    decided = scored.join(F.broadcast(counts), on=[*by, "_bucket"], how="inner")
    whole_in = F.col("_after") <= F.col("_k")
    whole_out = F.col("_before") >= F.col("_k")
    clear = (decided.where(whole_in | whole_out)
             .withColumn(flag, whole_in))
    edge = decided.where(~(whole_in | whole_out))
    order = [F.col("_score")] + [F.col(c).asc_nulls_first() for c in tiebreak]
    ranked = edge.withColumn(
        flag, (F.col("_before") + F.row_number().over(
            Window.partitionBy(*by, "_bucket").orderBy(*order))) <= F.col("_k"))
    cols = df.columns + [flag]
    return clear.select(*cols).unionByName(ranked.select(*cols))


def hash_score_64(seed: int, cols: Sequence[str]) -> Column:
    """A 64-bit hash of several columns with a seed (xxHash64)."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
