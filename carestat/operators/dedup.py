"""Keeping one row per key.

Both operators are ``row_number() == 1`` over a window partitioned by the
key. Spark plans this as a group limit applied on each map task before the
shuffle (``WindowGroupLimit ... Partial``) and again after it, so a key that
repeats very often (a hot group) is cut to one row per task before it is
exchanged, and no task has to hold or sort a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Sequence[str], version: str, ties: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Rows that share the key and the version must be identical (resends), so
    any of them may serve, unless ``ties`` names columns to order them by.
    Columns keep their order and types.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc(), *ties)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def first_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per group of ``keys``: the smallest by ``order``, nulls first.

    Null key values form a group of their own, as in SQL GROUP BY. Remaining
    columns follow the order columns in the comparison, so the kept row is a
    pure function of the rows, whatever their order or partitioning.
    """
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order + rest])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
