"""Exact quantiles, box statistics and equal-width histograms.

Exact quantiles are computed from the table of distinct values and their
counts: the counting is an ordinary partial aggregation spread over the whole
cluster, and only distinct values are ever sorted, never the raw rows, in
order-preserving value ranges so that no task sorts a whole group. Positions use linear
interpolation at p * (n - 1), so the median of an even count is the mean of
the two middle values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Sub-ranges per doubling of |value|: finer ranges spread a group's distinct
# values over more tasks.
RANGES_PER_DOUBLING = 16
_RANGE_OFFSET = 20000  # above |floor(log2(x) * 16)| for every finite double


def value_range(value: str) -> Column:
    """An order-preserving coarse range of a number: equal values share a range,
    and a smaller value never gets a larger range. Log-scale, so wide and
    skewed value spreads (bills) split into many ranges."""
    x = f"CAST(`{value}` AS DOUBLE)"
    scaled = f"(FLOOR(LOG2(ABS({x})) * {RANGES_PER_DOUBLING}) + {_RANGE_OFFSET})"
    return F.expr(f"CAST(CASE WHEN {x} > 0 THEN {scaled} WHEN {x} < 0 THEN -{scaled} ELSE 0 END AS BIGINT)")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where null equals null (null groups are groups too)."""
    renamed = right.select(*[F.col(c).alias(f"_k_{c}") for c in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for c in keys:
        eq = left[c].eqNullSafe(renamed[f"_k_{c}"])
        cond = eq if cond is None else cond & eq
    return left.join(renamed, cond, "inner").drop(*[f"_k_{c}" for c in keys])


def value_counts_ranked(df: DataFrame, value: str, by: Sequence[str] = (), valid: Column | None = None) -> DataFrame:
    """Distinct non-null values per group with their count and rank span.

    With ``valid`` only rows that meet it are counted. Unlike a filter on
    ``df`` it leaves the plan of ``df`` as it is, so Spark computes ``df`` once
    for the quantiles and for whatever else reads it.

    Columns: by..., value, _cnt, _start (0-based rank of the value's first
    row), _end (one past its last row), _n (non-null rows of the group).

    Values are counted with a partial aggregation, then cut into
    order-preserving ranges (``value_range``). Totals per (group, range)
    form a small table whose running sums give each range its offset; the
    distinct values are then ranked within their (group, range) only, so a
    group with very many distinct values spreads over many tasks.
    """
    by = list(by)
    rows = df.where(F.col(value).isNotNull()) if valid is None else df
    counts = (rows.groupBy(*by, value)
              .agg((F.count(F.lit(1)) if valid is None else F.count_if(F.col(value).isNotNull() & valid)).alias("_cnt"))
              .withColumn("_range", value_range(value)))
    per_range = counts.groupBy(*by, "_range").agg(F.sum("_cnt").alias("_range_rows"))
    in_group = Window.partitionBy(*by).orderBy("_range")
    offsets = per_range.select(
        *by, "_range",
        F.coalesce(F.sum("_range_rows").over(in_group.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"),
        F.sum("_range_rows").over(in_group.rowsBetween(Window.unboundedPreceding,
                                                       Window.unboundedFollowing)).alias("_n"))
    keys = [*by, "_range"]
    joined = _null_safe_join(counts, offsets, keys)
    within = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                                  Window.currentRow)
    end = F.col("_offset") + F.sum("_cnt").over(within)
    return joined.select(*by, value, "_cnt", "_n", end.alias("_end"), (end - F.col("_cnt")).alias("_start"))


def quantiles_from_ranked(ranked: DataFrame, value: str, probs: Sequence[float],
                          names: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Interpolated quantiles from ``value_counts_ranked`` output.

    The value at 0-based rank r is the distinct value with _start <= r < _end;
    quantile p interpolates between the ranks floor and ceil of p * (n - 1).
    """
    by = list(by)
    aggs = [F.expr("first(_n) AS n")]
    for i, p in enumerate(probs):
        pos = f"({float(p)!r} * CAST(_n - 1 AS DOUBLE))"
        for tag, rank in (("lo", f"FLOOR({pos})"), ("hi", f"CEIL({pos})")):
            aggs.append(F.expr(f"max(CASE WHEN _start <= {rank} AND {rank} < _end THEN `{value}` END) "
                               f"AS _{tag}{i}"))
        aggs.append(F.expr(f"first({pos} - FLOOR({pos})) AS _fr{i}"))
    grouped = ranked.groupBy(*by).agg(*aggs)
    outs = [F.col(c) for c in by] + [F.col("n")]
    for i, name in enumerate(names):
        lo, hi = f"CAST(_lo{i} AS DOUBLE)", f"CAST(_hi{i} AS DOUBLE)"
        outs.append(F.expr(f"{lo} + ({hi} - {lo}) * _fr{i} AS `{name}`"))
    return grouped.select(*outs)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    names: Sequence[str] | None = None, by: Sequence[str] = (), valid: Column | None = None) -> DataFrame:
    """One row per group with at least one non-null value: n and each quantile.

    ``valid`` limits the rows that count (see ``value_counts_ranked``); groups
    without any then have n 0 and null quantiles.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    ranked = value_counts_ranked(df, value, by, valid)
    return quantiles_from_ranked(ranked, value, probs, names, by)


def exact_median(df: DataFrame, value: str, by: Sequence[str] = (), name: str = "median",
                 valid: Column | None = None) -> DataFrame:
    return exact_quantiles(df, value, [0.5], [name], by, valid)


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Box-plot statistics per group.

    n, min, q1, median, q3, max, whisker_low (least value at or above
    q1 - 1.5 IQR), whisker_high (greatest value at or below q3 + 1.5 IQR) and
    outliers (values outside those fences). Computed on the distinct-value
    counts, joined to the per-group quartiles.
    """
    by = list(by)
    ranked = value_counts_ranked(df, value, by)
    quart = quantiles_from_ranked(ranked, value, [0.25, 0.5, 0.75], ["q1", "median", "q3"], by)
    quart = quart.withColumns({
        "_lo_fence": F.expr("q1 - 1.5 * (q3 - q1)"),
        "_hi_fence": F.expr("q3 + 1.5 * (q3 - q1)"),
    })
    counts = ranked.select(*by, value, "_cnt")
    joined = _null_safe_join(counts, quart, by) if by else counts.crossJoin(F.broadcast(quart))
    v = f"`{value}`"
    stats = joined.groupBy(*by).agg(
        F.expr("first(n) AS n"),
        F.expr(f"min({v}) AS min"),
        F.expr("first(q1) AS q1"),
        F.expr("first(median) AS median"),
        F.expr("first(q3) AS q3"),
        F.expr(f"max({v}) AS max"),
        F.expr(f"min(CASE WHEN {v} >= _lo_fence THEN {v} END) AS whisker_low"),
        F.expr(f"max(CASE WHEN {v} <= _hi_fence THEN {v} END) AS whisker_high"),
        F.expr(f"CAST(sum(CASE WHEN {v} < _lo_fence OR {v} > _hi_fence THEN _cnt ELSE 0 END) AS BIGINT) "
               "AS outliers"),
    )
    return stats


def equal_width_histogram(df: DataFrame, value: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Counts in ``bins`` equal-width bins shared by every group.

    Bounds are the least and greatest non-null value; a value falls in bin
    floor((x - lo) / width) + 1, capped at ``bins`` so the last bin is
    closed; when lo equals hi everything is in bin 1. Output: bin, bin_start,
    bin_end, by..., count. The bounds are a one-row aggregate joined to
    every row, so the plan broadcasts a single row.
    """
    by = list(by)
    present = df.where(F.col(value).isNotNull())
    bounds = present.agg(F.min(value).cast("double").alias("_lo"), F.max(value).cast("double").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    x = F.col(value).cast("double")
    raw_bin = F.floor((x - F.col("_lo")) / width).cast("int") + F.lit(1)
    binned = (present.crossJoin(F.broadcast(bounds))
              .withColumn("bin", F.when(F.col("_hi") == F.col("_lo"), F.lit(1))
                          .otherwise(F.least(raw_bin, F.lit(bins))))
              .withColumn("_width", width))
    counted = binned.groupBy("bin", *by).agg(
        F.count(F.lit(1)).alias("count"),
        F.first("_lo").alias("_lo"),
        F.first("_width").alias("_width"),
    )
    return counted.select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + (F.col("bin") - F.lit(1)).cast("double") * F.col("_width")).alias("bin_start"),
        (F.col("_lo") + F.col("bin").cast("double") * F.col("_width")).alias("bin_end"),
        *by,
        F.col("count").cast("bigint").alias("count"),
    )
