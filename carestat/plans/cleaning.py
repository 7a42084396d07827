"""Cleaning the raw feed into the clean patient and admission tables.

* ``current_admissions``: the admissions feed resends and corrects records
  under the same id; the current version is the one recorded last.
* ``clean_patients``: drop repeated patient rows, repair invalid ages with the
  median age, fill missing blood group and phone, add the age band.
* ``clean_admissions``: fill missing bills with the department median,
  recompute the stay from the dates and complete the readmission label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat.domain import AGE_BANDS
from carestat.functions.columns import band
from carestat.operators.dedup import first_per_group, latest_per_key
from carestat.operators.quantiles import exact_median
from carestat.schemas import CLEAN_ADMISSION_COLUMNS

PATIENT_DEDUP_KEYS = ["name", "age", "gender", "city"]
PATIENT_KEEP_ORDER = ["patient_id", "blood_group", "phone", "registration_date"]
UNKNOWN = "Unknown"


def dimension(df: DataFrame) -> DataFrame:
    """Mark the departments table for broadcast.

    It is a fixed list of hospital departments (ten rows) that does not grow
    with the data, so shipping it to every task is always cheap.
    """
    return F.broadcast(df)


def current_admissions(admissions: DataFrame) -> DataFrame:
    """The current version of each admission: its row with the latest recorded_at."""
    return latest_per_key(admissions, "admission_id", "recorded_at")


@dataclass(frozen=True)
class PatientCleaning:
    """Clean patients plus the intermediate facts the audit reports."""

    kept: DataFrame  # deduplicated rows, ages not yet repaired
    median_age: DataFrame  # one row: median_age (double, null when no valid age)
    clean: DataFrame


def clean_patients_steps(patients: DataFrame) -> PatientCleaning:
    kept = first_per_group(patients, PATIENT_DEDUP_KEYS, PATIENT_KEEP_ORDER)
    # not filtered: the kept rows are then the same plan here and below, and Spark shuffles the patients once
    median = exact_median(kept, "age", name="median_age", valid=F.col("age") >= 0).select("median_age")
    age = (F.when(F.col("age") < 0, F.col("median_age"))
           .otherwise(F.col("age").cast("double")))
    repaired = kept.crossJoin(F.broadcast(median)).select(  # one row
        "patient_id", "name", age.alias("age"), "gender",
        F.coalesce("blood_group", F.lit(UNKNOWN)).alias("blood_group"), "city",
        F.coalesce("phone", F.lit(UNKNOWN)).alias("phone"), "registration_date")
    clean = repaired.withColumn("age_group", band("age", AGE_BANDS))
    return PatientCleaning(kept=kept, median_age=median, clean=clean)


def clean_patients(patients: DataFrame) -> DataFrame:
    """Deduplicated patients with repaired ages, filled gaps and age bands."""
    return clean_patients_steps(patients).clean


def stay_from_dates(admission_date: str = "admission_date", discharge_date: str = "discharge_date"):
    days = F.datediff(F.col(discharge_date), F.col(admission_date))
    return F.when(days < 0, F.lit(1)).otherwise(days).cast("int")


def department_bill_medians(current: DataFrame) -> DataFrame:
    """Exact median of the non-null bills per department (one row per department)."""
    return (exact_median(current.where(F.col("department_id").isNotNull()),
                         "billing_amount", by=["department_id"], name="_median_bill")
            .select("department_id", "_median_bill"))


def clean_admissions_from_current(current: DataFrame) -> DataFrame:
    medians = department_bill_medians(current)
    replaced = {
        "billing_amount": F.coalesce("billing_amount", "_median_bill"),
        "length_of_stay": stay_from_dates(),
        "readmitted_within_30_days": F.coalesce(F.col("readmitted_within_30_days"), F.lit(0)).cast("int"),
    }
    # one row per department: broadcast, so that the admissions are not shuffled by a few keys
    joined = current.join(F.broadcast(medians), on="department_id", how="left")
    return joined.select(*[replaced[c].alias(c) if c in replaced else F.col(c)
                           for c in CLEAN_ADMISSION_COLUMNS])


def clean_admissions(admissions: DataFrame, whole_rows: bool = False) -> DataFrame:
    """Current admissions with bills filled, stays recomputed and labels completed.

    ``whole_rows`` is for jobs that need every column. Choosing the current
    versions then reads all columns for the median bills too, so both share one
    shuffle of the admissions instead of each having its own.
    """
    if whole_rows:
        return clean_admissions_from_current(latest_per_key(admissions, "admission_id", "recorded_at", ties=CLEAN_ADMISSION_COLUMNS))
    return clean_admissions_from_current(current_admissions(admissions))


def cleaning_audit(patients: DataFrame, admissions: DataFrame) -> DataFrame:
    """One-row audit of what the cleaning did."""
    steps = clean_patients_steps(patients)
    raw_p = patients.agg(F.count(F.lit(1)).alias("raw_patient_rows"))
    kept = steps.kept.agg(F.count(F.lit(1)).alias("clean_patient_rows"),
                          F.count_if(F.col("age") < 0).alias("invalid_ages_fixed"))
    raw_a = admissions.agg(F.count(F.lit(1)).alias("raw_admission_rows"))
    clean_a = clean_admissions(admissions).agg(
        F.count(F.lit(1)).alias("clean_admission_rows"),
        F.avg("readmitted_within_30_days").alias("readmission_rate"))
    one = raw_p.crossJoin(kept).crossJoin(steps.median_age).crossJoin(raw_a).crossJoin(clean_a)
    return one.select(
        F.col("raw_patient_rows").cast("bigint"),
        F.col("clean_patient_rows").cast("bigint"),
        (F.col("raw_patient_rows") - F.col("clean_patient_rows")).cast("bigint").alias("duplicates_removed"),
        F.col("invalid_ages_fixed").cast("bigint"),
        F.col("median_age").cast("double"),
        F.col("raw_admission_rows").cast("bigint"),
        F.col("clean_admission_rows").cast("bigint"),
        F.col("readmission_rate").cast("double"),
    )


def validate_admission_refs(admissions: DataFrame, patients: DataFrame, doctors: DataFrame,
                            departments: DataFrame) -> DataFrame:
    """Current admissions whose references do not resolve, with the broken rules.

    Each reference is checked with one left join against the distinct keys of
    the other table; a skewed key (such as the placeholder patient) is split
    by adaptive execution's skew-join handling.
    """
    current = current_admissions(admissions).select("admission_id", "patient_id", "doctor_id",
                                                    "department_id")
    patient_ids = patients.select("patient_id").distinct().withColumn("_has_patient", F.lit(True))
    doctor_refs = doctors.select("doctor_id", F.col("department_id").alias("_doctor_department"),
                                 F.lit(True).alias("_has_doctor"))
    department_ids = dimension(departments.select("department_id").withColumn("_has_department",
                                                                               F.lit(True)))
    joined = (current
              .join(patient_ids, on="patient_id", how="left")
              .join(doctor_refs, on="doctor_id", how="left")
              .join(department_ids, on="department_id", how="left"))
    dept = F.col("department_id")
    reasons = F.array_compact(F.array(
        F.when(dept.isNotNull() & F.col("_doctor_department").isNotNull()
               & (dept != F.col("_doctor_department")), F.lit("department_mismatch")),
        F.when(F.col("_has_department").isNull(), F.lit("unknown_department")),
        F.when(F.col("_has_doctor").isNull(), F.lit("unknown_doctor")),
        F.when(F.col("_has_patient").isNull(), F.lit("unknown_patient")),
    ))
    return (joined.withColumn("reasons", F.array_sort(reasons))
            .where(F.size("reasons") > 0)
            .select("admission_id", "patient_id", "doctor_id", "department_id", "reasons"))


# Reference SQL (DuckDB dialect) over the raw tables registered as views
# under their own names. It states the same results in plain SQL and is used
# to test the DataFrame plans above.


def sql_round(expr: str, places: int = 2) -> str:
    """DuckDB text for rounding halves away from zero on the decimal value."""
    return f"CAST(ROUND(CAST(CAST({expr} AS VARCHAR) AS DECIMAL(38,18)), {places}) AS DOUBLE)"


CLEAN_TABLES_SQL_CTES = """
current_admissions AS (
    SELECT * FROM admissions
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY recorded_at DESC) = 1
),
bill_medians AS (
    SELECT department_id, CAST(median(billing_amount) AS DOUBLE) AS median_bill
    FROM current_admissions
    WHERE department_id IS NOT NULL AND billing_amount IS NOT NULL
    GROUP BY department_id
),
clean_admissions AS (
    SELECT a.admission_id, a.patient_id, a.doctor_id, a.department_id, a.diagnosis,
           a.admission_type, a.admission_date, a.discharge_date,
           CAST(CASE WHEN a.discharge_date IS NULL THEN NULL
                     WHEN date_diff('day', a.admission_date, a.discharge_date) < 0 THEN 1
                     ELSE date_diff('day', a.admission_date, a.discharge_date) END AS INTEGER)
               AS length_of_stay,
           coalesce(a.billing_amount, m.median_bill) AS billing_amount,
           a.insurance_type, a.discharge_status,
           CAST(coalesce(a.readmitted_within_30_days, 0) AS INTEGER) AS readmitted_within_30_days
    FROM current_admissions a LEFT JOIN bill_medians m ON a.department_id = m.department_id
),
kept_patients AS (
    SELECT * FROM patients
    QUALIFY row_number() OVER (
        PARTITION BY name, age, gender, city
        ORDER BY patient_id NULLS FIRST, blood_group NULLS FIRST, phone NULLS FIRST,
                 registration_date NULLS FIRST) = 1
),
median_age AS (
    SELECT CAST(median(age) AS DOUBLE) AS median_age FROM kept_patients WHERE age >= 0
),
repaired_patients AS (
    SELECT patient_id, name,
           CASE WHEN age < 0 THEN (SELECT median_age FROM median_age) ELSE CAST(age AS DOUBLE) END
               AS age,
           gender, coalesce(blood_group, 'Unknown') AS blood_group, city,
           coalesce(phone, 'Unknown') AS phone, registration_date
    FROM kept_patients
),
clean_patients AS (
    SELECT *,
           CASE WHEN age > 0 AND age <= 12 THEN 'Child'
                WHEN age > 12 AND age <= 19 THEN 'Teen'
                WHEN age > 19 AND age <= 35 THEN 'Young Adult'
                WHEN age > 35 AND age <= 50 THEN 'Adult'
                WHEN age > 50 AND age <= 65 THEN 'Middle Age'
                WHEN age > 65 AND age <= 120 THEN 'Senior' END AS age_group
    FROM repaired_patients
)"""


def with_clean_tables(body: str) -> str:
    """Prefix a DuckDB query with the clean-table CTEs."""
    return f"WITH {CLEAN_TABLES_SQL_CTES}\n{body}"


CURRENT_ADMISSIONS_SQL = with_clean_tables("SELECT * FROM current_admissions")

CLEAN_PATIENTS_SQL = with_clean_tables("SELECT * FROM clean_patients")

CLEAN_ADMISSIONS_SQL = with_clean_tables("SELECT * FROM clean_admissions")

CLEANING_AUDIT_SQL = with_clean_tables("""
SELECT (SELECT count(*) FROM patients) AS raw_patient_rows,
       (SELECT count(*) FROM kept_patients) AS clean_patient_rows,
       (SELECT count(*) FROM patients) - (SELECT count(*) FROM kept_patients) AS duplicates_removed,
       (SELECT count(*) FROM kept_patients WHERE age < 0) AS invalid_ages_fixed,
       (SELECT median_age FROM median_age) AS median_age,
       (SELECT count(*) FROM admissions) AS raw_admission_rows,
       (SELECT count(*) FROM clean_admissions) AS clean_admission_rows,
       (SELECT avg(readmitted_within_30_days) FROM clean_admissions) AS readmission_rate
""")

VALIDATE_ADMISSION_REFS_SQL = with_clean_tables("""
SELECT * FROM (
    SELECT a.admission_id, a.patient_id, a.doctor_id, a.department_id,
           list_sort(list_filter([
               CASE WHEN a.department_id IS NOT NULL AND d.department_id IS NOT NULL
                         AND a.department_id <> d.department_id THEN 'department_mismatch' END,
               CASE WHEN dep.department_id IS NULL THEN 'unknown_department' END,
               CASE WHEN d.doctor_id IS NULL THEN 'unknown_doctor' END,
               CASE WHEN NOT EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = a.patient_id)
                    THEN 'unknown_patient' END], lambda x: x IS NOT NULL)) AS reasons
    FROM current_admissions a
    LEFT JOIN doctors d ON a.doctor_id = d.doctor_id
    LEFT JOIN departments dep ON a.department_id = dep.department_id
) WHERE len(reasons) > 0
""")


@dataclass(frozen=True)
class CleanTables:
    """The four clean tables the reports, dashboards and models read."""

    departments: DataFrame
    doctors: DataFrame
    patients: DataFrame
    admissions: DataFrame

    @classmethod
    def from_raw(cls, raw, whole_rows: bool = False) -> "CleanTables":
        """Clean tables derived lazily from ``carestat.sources.tables.RawTables``; see ``clean_admissions``."""
        return cls(departments=raw.departments, doctors=raw.doctors,
                   patients=clean_patients(raw.patients),
                   admissions=clean_admissions(raw.admissions, whole_rows))

    def with_patients(self, columns: list[str]) -> DataFrame:
        """Admissions with these columns of their patient rows; those without a patient row are left out."""
        return self.admissions.join(self.patients.select("patient_id", *columns), on="patient_id", how="inner")


def department_bill_median(admissions: DataFrame) -> DataFrame:
    """Exact median bill per department over current admissions: the value that fills missing bills."""
    current = current_admissions(admissions)
    return (exact_median(current.where(F.col("department_id").isNotNull()), "billing_amount",
                         by=["department_id"], name="median_bill")
            .select("department_id", F.col("n").cast("bigint").alias("n_bills"), "median_bill"))


DEPARTMENT_BILL_MEDIAN_SQL = with_clean_tables("""
SELECT department_id, count(*) AS n_bills, CAST(median(billing_amount) AS DOUBLE) AS median_bill
FROM current_admissions
WHERE department_id IS NOT NULL AND billing_amount IS NOT NULL
GROUP BY department_id
""")
