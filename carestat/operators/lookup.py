"""Replacing values by a lookup table, broadcast only when it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_BYTES = 32 << 20


def broadcast_if_small(table: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for broadcast if its measured values take at most ``max_bytes``.

    Joining by a key with few values would send a large table's rows to as many
    tasks; a broadcast leaves them where they are. A table beyond the limit is
    returned as it is, for the planner to join by shuffling.
    """
    width = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) + 8 for c in table.columns), F.lit(0))
    size = table.agg(F.sum(width)).first()[0] or 0
    return F.broadcast(table) if size <= max_bytes else table
