"""Binary classification metrics as DataFrame aggregates.

Nothing is collected: confusion counts are a grouped count, the report and
the scalar metrics are aggregates over the four confusion cells, and the
exact ROC area is a prefix sum over distinct scores, computed in range
buckets so that no single task sorts the whole score table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carestat.functions.columns import safe_ratio
from carestat.session import shared_dir

_CELLS = [(0, 0), (0, 1), (1, 0), (1, 1)]


def confusion_matrix(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Four rows (actual, predicted, count), zeros included."""
    spark = scored.sparkSession
    grid = spark.createDataFrame(_CELLS, "actual int, predicted int")
    counts = (scored.groupBy(F.col(label).cast("int").alias("actual"),
                             F.col(prediction).cast("int").alias("predicted"))
              .agg(F.count(F.lit(1)).alias("count")))
    return (grid.join(counts, on=["actual", "predicted"], how="left")
            .select("actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def _cell_sums(cm: DataFrame) -> DataFrame:
    def cell(a, p):
        return F.sum(F.when((F.col("actual") == a) & (F.col("predicted") == p), F.col("count"))
                     .otherwise(F.lit(0))).cast("double")
    return cm.agg(cell(0, 0).alias("tn"), cell(0, 1).alias("fp"),
                  cell(1, 0).alias("fn"), cell(1, 1).alias("tp"))


def binary_metrics_from_confusion(cm: DataFrame) -> DataFrame:
    """One row: rows, accuracy, and class-1 precision, recall and F1 (0 on a zero denominator)."""
    s = _cell_sums(cm)
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")
    precision = safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"), 0.0)
    recall = safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"), 0.0)
    out = s.select(
        total.cast("bigint").alias("rows"),
        safe_ratio(F.col("tp") + F.col("tn"), total, 0.0).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    f1 = safe_ratio(F.lit(2.0) * F.col("precision") * F.col("recall"),
                    F.col("precision") + F.col("recall"), 0.0)
    return out.withColumn("f1", f1)


def classification_report(cm: DataFrame, class_names: dict[int, str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy and averages."""
    s = _cell_sums(cm)
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp

    def per_class(tp_c, fp_c, fn_c):
        p = safe_ratio(tp_c, tp_c + fp_c, 0.0)
        r = safe_ratio(tp_c, tp_c + fn_c, 0.0)
        f = safe_ratio(F.lit(2.0) * p * r, p + r, 0.0)
        return p, r, f, tp_c + fn_c

    p0, r0, f0, n0 = per_class(tn, fn, fp)
    p1, r1, f1, n1 = per_class(tp, fp, fn)
    wide = s.select(
        p0.alias("p0"), r0.alias("r0"), f0.alias("f0"), n0.alias("n0"),
        p1.alias("p1"), r1.alias("r1"), f1.alias("f1"), n1.alias("n1"),
        safe_ratio(tp + tn, total, 0.0).alias("acc"), total.alias("total"),
    )

    def wavg(a, b):
        return safe_ratio(F.col(a) * F.col("n0") + F.col(b) * F.col("n1"), F.col("total"), 0.0)

    def row(label, precision, recall, f1_score, support):
        return F.struct(F.lit(label).alias("label"), precision.cast("double").alias("precision"),
                        recall.cast("double").alias("recall"), f1_score.cast("double").alias("f1_score"),
                        support.cast("bigint").alias("support"))

    none = F.lit(None).cast("double")
    rows = F.array(
        row(class_names[0], F.col("p0"), F.col("r0"), F.col("f0"), F.col("n0")),
        row(class_names[1], F.col("p1"), F.col("r1"), F.col("f1"), F.col("n1")),
        row("accuracy", none, none, F.col("acc"), F.col("total")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, F.col("total")),
        row("weighted avg", wavg("p0", "p1"), wavg("r0", "r1"), wavg("f0", "f1"), F.col("total")),
    )
    return (wide.select(F.explode(rows).alias("r")).select("r.*")
            .select("label", "precision", "recall", "f1_score",
                    F.col("support").cast("bigint").alias("support")))


RANGE_BUCKETS = 256


def _range_of(value: Column, cuts: list, lo: int = 0, hi: int | None = None) -> Column:
    """Index of the range of ``value`` among sorted ``cuts`` (a balanced tree of comparisons)."""
    hi = len(cuts) if hi is None else hi
    if lo >= hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    return F.when(value <= F.lit(cuts[mid]), _range_of(value, cuts, lo, mid)) \
        .otherwise(_range_of(value, cuts, mid + 1, hi))


def running_totals(df: DataFrame, order: str, values: list[str], buckets: int = RANGE_BUCKETS) -> DataFrame:
    """Add ``<v>_before``: the sum of ``v`` over rows with a smaller ``order``.

    ``order`` must be distinct per row. Rows are cut into ranges at
    approximate quantiles of ``order`` (at most ``buckets - 1`` cut values,
    fetched once so every use of the ranges agrees); totals per range give
    each range its offset, and each range is then summed on its own, so the
    work spreads over up to ``buckets`` tasks.
    """
    probs = [i / buckets for i in range(1, buckets)]
    found = df.agg(F.percentile_approx(order, probs, 10000)).first()[0]
    cuts = sorted(set(found or []))
    bucketed = df.withColumn("_range", _range_of(F.col(order), cuts))
    totals = bucketed.groupBy("_range").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    offsets = totals.select(
        "_range",
        *[F.coalesce(F.sum(f"_t_{v}").over(
            Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
          .alias(f"_o_{v}") for v in values])
    within = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    # at most ``buckets`` rows
    out = bucketed.join(F.broadcast(offsets), on="_range", how="inner")
    for v in values:
        out = out.withColumn(f"{v}_before",
                             F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(within), F.lit(0)))
    return out.drop("_range", *[f"_o_{v}" for v in values])


def roc_auc(scored: DataFrame, label: str, score: str) -> DataFrame:
    """One row: positives, negatives and the exact ROC area (ties count one half)."""
    shared_dir(scored.sparkSession)
    # The distinct-score table is far smaller than the scored rows; it is
    # checkpointed once because both the range cuts and the sums read it.
    per_score = (scored.where(F.col(score).isNotNull())
                 .groupBy(score)
                 .agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
                      F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("long").alias("neg"))
                 .checkpoint(eager=True))
    ranked = running_totals(per_score, score, ["neg"])
    wins = F.col("pos").cast("double") * (F.col("neg_before").cast("double") + F.lit(0.5) * F.col("neg"))
    agg = ranked.agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                     F.sum(wins).alias("_wins"))
    return (agg.select(
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        F.try_divide(F.col("_wins"), F.col("positives").cast("double") * F.col("negatives"))
        .alias("roc_auc")))
