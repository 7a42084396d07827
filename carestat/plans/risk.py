"""Latent readmission risk, the stand-in label drawn from it, and its metrics.

The risk is a logistic function of age, diagnosis, admission type, stay and
discharge status. The label draw uses a hash of the admission id rather than
a random stream, so it is the same on every run and every partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat import domain
from carestat.functions.columns import in_set, safe_ratio, sigmoid, uniform_hash
from carestat.operators.metrics import (
    binary_metrics_from_confusion,
    classification_report,
    confusion_matrix,
    roc_auc,
)
from carestat.plans.cleaning import CLEAN_TABLES_SQL_CTES, current_admissions


def _milli(weight: float) -> int:
    return int(round(weight * 1000))


def _term(cond, weight: float):
    return F.when(cond, F.lit(_milli(weight))).otherwise(F.lit(0)).cast("bigint")


def with_risk(current: DataFrame, raw_patients: DataFrame) -> DataFrame:
    """Add ``risk_probability`` to current admissions.

    Age is the greatest raw age among the patient's rows (45 when there is
    none, or it is null or negative). The per-patient ages are a partial
    aggregation, so the join sees one row per patient.
    """
    ages = raw_patients.groupBy("patient_id").agg(F.max("age").alias("_age"))
    joined = current.join(ages, on="patient_id", how="left")
    age = F.when(F.col("_age").isNull() | (F.col("_age") < 0), F.lit(domain.RISK_DEFAULT_AGE)) \
        .otherwise(F.col("_age")).cast("bigint")
    # Age and stay are whole numbers, so the log-odds are summed exactly in
    # integer thousandths and divided once: equal risks give equal doubles.
    z_milli = (F.lit(_milli(domain.RISK_INTERCEPT))
               + F.lit(_milli(domain.RISK_PER_YEAR_OF_AGE)) * age
               + F.lit(_milli(domain.RISK_PER_DAY_OF_STAY)) * F.col("length_of_stay").cast("bigint")
               + _term(in_set("diagnosis", domain.HIGH_RISK_DIAGNOSES), domain.RISK_HIGH_RISK_DIAGNOSIS)
               + _term(F.col("admission_type") == "Emergency", domain.RISK_EMERGENCY_ADMISSION)
               + _term(F.col("discharge_status") == "Left Against Advice", domain.RISK_LEFT_AGAINST_ADVICE)
               + _term(F.col("discharge_status") == "Transferred", domain.RISK_TRANSFERRED))
    z = z_milli.cast("double") / F.lit(1000.0)
    return joined.select(*current.columns, sigmoid(z).alias("risk_probability"))


def risk_score(admissions: DataFrame, raw_patients: DataFrame) -> DataFrame:
    """One row per current admission: admission_id, risk_probability."""
    return with_risk(current_admissions(admissions), raw_patients).select("admission_id", "risk_probability")


def doctor_readmission_ratio(admissions: DataFrame, raw_patients: DataFrame) -> DataFrame:
    """Readmissions of each doctor's patients against the number their risk explains.

    A ``ratio`` above 1 means more than expected; ``z_score`` tells how far that
    is from chance. Admissions without a known label or risk do not count.
    """
    label, p = F.col("readmitted_within_30_days"), F.col("risk_probability")
    known = with_risk(current_admissions(admissions).where(label.isin(0, 1)), raw_patients).where(p.isNotNull())
    sums = known.groupBy("doctor_id").agg(
        F.count("*").alias("admissions"), F.sum(label.cast("bigint")).alias("observed"), F.sum(p).alias("expected"),
        F.sum(p * (1 - p)).alias("_variance"))
    return sums.select(
        "doctor_id", "admissions", "observed", "expected", safe_ratio("observed", "expected").alias("ratio"),
        safe_ratio(F.col("observed") - F.col("expected"), F.sqrt("_variance")).alias("z_score"))


def bernoulli_label(risk: DataFrame, salt: str = domain.LABEL_SALT) -> DataFrame:
    """Label 1 when the admission's hash draw falls below its risk probability."""
    u = uniform_hash(salt, F.col("admission_id"))
    label = F.when(F.col("risk_probability").isNull(), F.lit(None).cast("int")) \
        .otherwise((u < F.col("risk_probability")).cast("int"))
    return risk.select("admission_id", label.alias("readmitted_within_30_days"))


def scored_risk(admissions: DataFrame, raw_patients: DataFrame, clean_admissions: DataFrame) -> DataFrame:
    """Risk probability beside the clean label, with the 0.5-threshold prediction."""
    risk = risk_score(admissions, raw_patients).where(F.col("risk_probability").isNotNull())
    labels = clean_admissions.select("admission_id", "readmitted_within_30_days")
    return (risk.join(labels, on="admission_id", how="inner")
            .withColumn("prediction",
                        (F.col("risk_probability") >= F.lit(domain.RISK_THRESHOLD)).cast("int")))


def risk_confusion_matrix(scored: DataFrame) -> DataFrame:
    return confusion_matrix(scored, "readmitted_within_30_days", "prediction")


def risk_binary_metrics(scored: DataFrame) -> DataFrame:
    return binary_metrics_from_confusion(risk_confusion_matrix(scored))


def risk_classification_report(scored: DataFrame) -> DataFrame:
    return classification_report(risk_confusion_matrix(scored), domain.CLASS_NAMES)


def risk_roc_auc(scored: DataFrame) -> DataFrame:
    return roc_auc(scored, "readmitted_within_30_days", "risk_probability")


# Reference SQL (DuckDB).

_RISK_CTES = f"""{CLEAN_TABLES_SQL_CTES},
patient_ages AS (SELECT patient_id, max(age) AS age FROM patients GROUP BY patient_id),
risk AS (
    SELECT a.admission_id,
           1.0 / (1.0 + exp(-(CAST(
               -3600
               + 22 * CAST(CASE WHEN pa.age IS NULL OR pa.age < 0 THEN 45 ELSE pa.age END AS BIGINT)
               + 80 * CAST(a.length_of_stay AS BIGINT)
               + CASE WHEN a.diagnosis IN ('Heart Failure', 'Chronic Kidney Disease', 'COPD',
                     'Lung Cancer', 'Leukemia', 'Lymphoma', 'Breast Cancer', 'Stroke', 'Dialysis')
                     THEN 1100 ELSE 0 END
               + CASE WHEN a.admission_type = 'Emergency' THEN 700 ELSE 0 END
               + CASE WHEN a.discharge_status = 'Left Against Advice' THEN 1300 ELSE 0 END
               + CASE WHEN a.discharge_status = 'Transferred' THEN 500 ELSE 0 END AS DOUBLE) / 1000.0)))
               AS risk_probability
    FROM current_admissions a LEFT JOIN patient_ages pa ON a.patient_id = pa.patient_id
),
scored AS (
    SELECT r.admission_id, r.risk_probability, c.readmitted_within_30_days AS label,
           CASE WHEN r.risk_probability >= 0.5 THEN 1 ELSE 0 END AS prediction
    FROM risk r JOIN clean_admissions c ON r.admission_id = c.admission_id
    WHERE r.risk_probability IS NOT NULL
),
cells AS (
    SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE AS tp,
           count(*) FILTER (WHERE label = 0 AND prediction = 1)::DOUBLE AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction = 0)::DOUBLE AS fn,
           count(*) FILTER (WHERE label = 0 AND prediction = 0)::DOUBLE AS tn
    FROM scored
)"""

RISK_SCORE_SQL = f"WITH {_RISK_CTES}\nSELECT admission_id, risk_probability FROM risk"

BERNOULLI_LABEL_SQL = f"""WITH {_RISK_CTES}
SELECT admission_id,
       CASE WHEN risk_probability IS NULL THEN NULL
            WHEN CAST(('0x' || substr(md5('readmit:' || CAST(admission_id AS VARCHAR)), 1, 8)) AS BIGINT)
                 / 4294967296.0 < risk_probability THEN 1 ELSE 0 END AS readmitted_within_30_days
FROM risk"""

RISK_SCORE_CONFUSION_MATRIX_SQL = f"""WITH {_RISK_CTES}
SELECT g.actual, g.predicted, count(s.label) AS count
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) g(actual, predicted)
LEFT JOIN scored s ON s.label = g.actual AND s.prediction = g.predicted
GROUP BY g.actual, g.predicted"""

RISK_SCORE_BINARY_METRICS_SQL = f"""WITH {_RISK_CTES},
m AS (
    SELECT CAST(tp + fp + fn + tn AS BIGINT) AS rows,
           coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0.0) AS accuracy,
           coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
           coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall
    FROM cells
)
SELECT rows, accuracy, precision, recall,
       coalesce(2.0 * precision * recall / nullif(precision + recall, 0), 0.0) AS f1
FROM m"""

RISK_SCORE_ROC_AUC_SQL = f"""WITH {_RISK_CTES},
ranked AS (
    SELECT label,
           rank() OVER (ORDER BY risk_probability) AS lo,
           rank() OVER (ORDER BY risk_probability) - 1
               + count(*) OVER (PARTITION BY risk_probability) AS hi
    FROM scored
),
s AS (
    SELECT count(*) FILTER (WHERE label = 1) AS positives,
           count(*) FILTER (WHERE label = 0) AS negatives,
           sum(CASE WHEN label = 1 THEN (lo + hi) / 2.0 ELSE 0 END) AS rank_sum
    FROM ranked
)
SELECT positives, negatives,
       CASE WHEN positives = 0 OR negatives = 0 THEN NULL
            ELSE (rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives::DOUBLE) END
           AS roc_auc
FROM s"""

RISK_SCORE_CLASSIFICATION_REPORT_SQL = f"""WITH {_RISK_CTES},
c AS (
    SELECT coalesce(tn / nullif(tn + fn, 0), 0.0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0.0) AS r0,
           coalesce(tp / nullif(tp + fp, 0), 0.0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r1,
           tn + fp AS n0, tp + fn AS n1, tp + fp + fn + tn AS total,
           coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0.0) AS acc
    FROM cells
),
f AS (
    SELECT *, coalesce(2.0 * p0 * r0 / nullif(p0 + r0, 0), 0.0) AS f0,
              coalesce(2.0 * p1 * r1 / nullif(p1 + r1, 0), 0.0) AS f1
    FROM c
)
SELECT 'Not Readmitted' AS label, p0 AS precision, r0 AS recall, f0 AS f1_score,
       CAST(n0 AS BIGINT) AS support FROM f
UNION ALL SELECT 'Readmitted', p1, r1, f1, CAST(n1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, acc, CAST(total AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(total AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * n0 + p1 * n1) / nullif(total, 0), 0.0),
       coalesce((r0 * n0 + r1 * n1) / nullif(total, 0), 0.0),
       coalesce((f0 * n0 + f1 * n1) / nullif(total, 0), 0.0), CAST(total AS BIGINT) FROM f"""

DOCTOR_READMISSION_RATIO_SQL = f"""WITH {_RISK_CTES}
SELECT a.doctor_id, count(*) AS admissions, CAST(sum(a.readmitted_within_30_days) AS BIGINT) AS observed,
       sum(r.risk_probability) AS expected,
       sum(a.readmitted_within_30_days) / nullif(sum(r.risk_probability), 0) AS ratio,
       (sum(a.readmitted_within_30_days) - sum(r.risk_probability))
           / nullif(sqrt(sum(r.risk_probability * (1 - r.risk_probability))), 0) AS z_score
FROM current_admissions a JOIN risk r ON a.admission_id = r.admission_id
WHERE a.readmitted_within_30_days IN (0, 1) AND r.risk_probability IS NOT NULL
GROUP BY a.doctor_id
"""
