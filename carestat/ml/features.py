"""The readmission training table, category codes, split, scaling and weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestat.domain import FEATURES, LABEL, TEXT_FEATURES
from carestat.functions.columns import flag
from carestat.operators.lookup import broadcast_if_small
from carestat.operators.sampling import flag_smallest, hash_score_64
from carestat.plans.cleaning import CleanTables

TEST_SHARE_TENTHS = 2  # 20% of each class is held out
SPLIT_SEED = 42


def build_features(t: CleanTables) -> DataFrame:
    """One row per admission and clean patient row: admission_id, nine features, label.

    Rows with a null age, stay, bill or department are left out; null text
    in the three text features becomes 'None'.
    """
    out = t.with_patients(["age", "gender"]).select(
        "admission_id",
        F.col("age").cast("double").alias("age"),
        F.col("length_of_stay").cast("int").alias("length_of_stay"),
        F.col("billing_amount").cast("double").alias("billing_amount"),
        F.col("department_id").cast("bigint").alias("department_id"),
        F.month("admission_date").cast("int").alias("admission_month"),
        flag(F.col("admission_type") == "Emergency").alias("is_emergency"),
        F.coalesce(F.col("gender"), F.lit("None")).alias("gender"),
        F.coalesce(F.col("insurance_type"), F.lit("None")).alias("insurance_type"),
        F.coalesce(F.col("discharge_status"), F.lit("None")).alias("discharge_status"),
        F.col(LABEL).cast("int").alias(LABEL),
    )
    return out.dropna(subset=["age", "length_of_stay", "billing_amount", "department_id"])


def category_codes(features: DataFrame) -> DataFrame:
    """(feature, value, code): codes 0, 1, ... in code-point order of each text feature's values."""
    stacked = features.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in TEXT_FEATURES
    ])).alias("fv")).select("fv.*")
    distinct = stacked.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("feature").orderBy("value")
    return distinct.select("feature", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def class_balance(features: DataFrame) -> DataFrame:
    counts = features.groupBy(LABEL).agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    total = counts.agg(F.sum("count").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .select(LABEL, "count", (F.col("count") / F.col("_total")).alias("share"))
            .orderBy(LABEL))


def stratified_split(features: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add split 'test' for round(0.2 n) rows of each class (halves up), else 'train'.

    Rows are ranked by a seeded 64-bit hash of all their values, so the choice
    is fixed by the rows and the seed alone.
    """
    cols = features.columns
    score = hash_score_64(seed, cols)
    k = F.floor((F.col("_class_rows") * TEST_SHARE_TENTHS + 5) / 10)
    flagged = flag_smallest(features, score, k, tiebreak=cols, by=[LABEL], flag="_test")
    return flagged.select(*cols, F.when(F.col("_test"), F.lit("test")).otherwise(F.lit("train"))
                          .alias("split"))


def stratified_folds(train: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``fold`` 0, 1 or 2; each fold has a third of each class's rows, give or take one.

    Rows are ranked by the same kind of hash as in ``stratified_split``.
    """
    cols = train.columns
    out = train
    for part in (1, 2):
        # rows of an earlier part come first among equal rows
        out = flag_smallest(out, hash_score_64(seed + 1, cols), F.floor(F.col("_class_rows") * part / 3),
                            tiebreak=cols + [f"_above_{p}" for p in range(1, part)], by=[LABEL], flag=f"_in_{part}")
        out = out.withColumn(f"_above_{part}", ~F.col(f"_in_{part}"))
    return out.select(*cols, (F.col("_above_1").cast("int") + F.col("_above_2").cast("int")).alias("fold"))


def encode(df: DataFrame, codes: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add a numeric ``f_<feature>`` per feature; text becomes its code, unknown text null.

    ``codes`` is a stored table. It is broadcast when it is small, so that the
    rows are not shuffled by a handful of values, and joined by shuffling
    otherwise.
    """
    out, codes = df, broadcast_if_small(codes)
    for feature in TEXT_FEATURES:
        table = codes.where(F.col("feature") == feature).select(
            F.col("value").alias("_value"), F.col("code").cast("double").alias(f"f_{feature}"))
        out = out.join(table, out[feature] == F.col("_value"), "left").drop("_value")
    return out.withColumns({f"f_{c}": F.col(c).cast("double") for c in features if c not in TEXT_FEATURES})


def scaling_stats(train_encoded: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature, in feature order: mean, population std, and scale (std, or 1 when 0)."""
    aggs = []
    for c in features:
        x = F.col(f"f_{c}")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    wide = train_encoded.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(c).alias("feature"),
                              F.col(f"m_{c}").alias("mean"), F.col(f"s_{c}").alias("std"))
                     for i, c in enumerate(features)])
    return (wide.select(F.explode(rows).alias("r")).select("r.*")
            .withColumn("scale", F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.col("std")))
            .orderBy("i").drop("i"))


def balanced_weights(train: DataFrame) -> DataFrame:
    """Per class: train_rows and weight n / (2 * train_rows)."""
    counts = train.groupBy(LABEL).agg(F.count(F.lit(1)).cast("bigint").alias("train_rows"))
    total = counts.agg(F.sum("train_rows").alias("_n"))
    return (counts.crossJoin(F.broadcast(total))
            .select(LABEL, "train_rows",
                    (F.col("_n").cast("double") / (F.lit(2.0) * F.col("train_rows"))).alias("weight"))
            .orderBy(LABEL))


def scale_sql(stats_rows: list[tuple[str, float, float]]) -> str:
    """SQL adding ``z_<feature>`` columns z-scored with frozen training statistics."""
    parts = [f"(`f_{feature}` - ({float(mean)!r})) / ({float(scale)!r}) AS `z_{feature}`"
             for feature, mean, scale in stats_rows]
    return f"SELECT *, {', '.join(parts)} FROM __THIS__"


# Reference SQL (DuckDB) for the parts of the training table that are fixed.

_FEATURES_CTE = """
features AS (
    SELECT a.admission_id, p.age,
           a.length_of_stay, a.billing_amount, a.department_id,
           CAST(month(a.admission_date) AS INTEGER) AS admission_month,
           CASE WHEN a.admission_type = 'Emergency' THEN 1 ELSE 0 END AS is_emergency,
           coalesce(p.gender, 'None') AS gender,
           coalesce(a.insurance_type, 'None') AS insurance_type,
           coalesce(a.discharge_status, 'None') AS discharge_status,
           a.readmitted_within_30_days
    FROM clean_admissions a JOIN clean_patients p ON a.patient_id = p.patient_id
    WHERE p.age IS NOT NULL AND a.length_of_stay IS NOT NULL AND a.billing_amount IS NOT NULL
          AND a.department_id IS NOT NULL
)"""


def _with_features(body: str) -> str:
    from carestat.plans.cleaning import CLEAN_TABLES_SQL_CTES
    return f"WITH {CLEAN_TABLES_SQL_CTES},{_FEATURES_CTE}\n{body}"


BUILD_FEATURES_SQL = _with_features("SELECT * FROM features")

CATEGORY_CODES_SQL = _with_features("""
, v AS (
    SELECT DISTINCT 'gender' AS feature, gender AS value FROM features
    UNION SELECT DISTINCT 'insurance_type', insurance_type FROM features
    UNION SELECT DISTINCT 'discharge_status', discharge_status FROM features
)
SELECT feature, value,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY value) - 1 AS INTEGER) AS code
FROM v
""")

CLASS_BALANCE_SQL = _with_features("""
SELECT readmitted_within_30_days, count(*) AS count,
       count(*) / sum(count(*)) OVER () AS share
FROM features GROUP BY readmitted_within_30_days ORDER BY readmitted_within_30_days
""")

BALANCED_WEIGHTS_SQL = _with_features("""
, c AS (
    SELECT readmitted_within_30_days, count(*) - (2 * count(*) + 5) // 10 AS train_rows
    FROM features GROUP BY readmitted_within_30_days
)
SELECT readmitted_within_30_days, train_rows,
       CAST(sum(train_rows) OVER () AS DOUBLE) / (2.0 * train_rows) AS weight
FROM c ORDER BY readmitted_within_30_days
""")
