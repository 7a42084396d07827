"""The ten business questions asked of the clean tables.

Where a question joins the admissions to a larger table on a skewed key
(patients, doctors), the admissions are first reduced to one row per key with
a partial aggregation, so the join and the final grouping see one row per
patient or doctor however many admissions a single key holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestat.functions.columns import round_half_up, safe_ratio, year_month
from carestat.plans.cleaning import CleanTables, dimension, sql_round, with_clean_tables

LABEL = "readmitted_within_30_days"


def _per_key_totals(admissions: DataFrame, key: str) -> DataFrame:
    """Admission count, bill sum and count, stay sum and count, labels, per key."""
    return admissions.groupBy(key).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("billing_amount").alias("_bill_sum"),
        F.count("billing_amount").alias("_bill_n"),
        F.sum("length_of_stay").alias("_stay_sum"),
        F.count("length_of_stay").alias("_stay_n"),
        F.sum(LABEL).alias("_label_sum"),
    )


def _mean_of(sum_col: str, n_col: str):
    return safe_ratio(F.sum(sum_col), F.sum(n_col))


def overview(t: CleanTables) -> DataFrame:
    """Headline totals: distinct admitted patients, admissions, revenue, mean bill and stay."""
    per_patient = _per_key_totals(t.admissions, "patient_id")
    return per_patient.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_patients"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_admissions"),
        round_half_up(F.sum("_bill_sum"), 2).alias("total_revenue"),
        round_half_up(_mean_of("_bill_sum", "_bill_n"), 2).alias("avg_bill_per_admission"),
        round_half_up(_mean_of("_stay_sum", "_stay_n"), 2).alias("avg_length_of_stay"),
    )


def department_performance(t: CleanTables) -> DataFrame:
    """Admissions, revenue, mean stay and readmission rate per department, by revenue."""
    joined = t.admissions.join(dimension(t.departments), on="department_id", how="inner")
    out = joined.groupBy("department_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_admissions"),
        round_half_up(F.sum("billing_amount"), 2).alias("total_revenue"),
        round_half_up(F.avg("length_of_stay"), 2).alias("avg_length_of_stay"),
        round_half_up(F.avg(LABEL) * 100, 2).alias("readmission_rate_pct"),
    )
    return out.orderBy(F.col("total_revenue").desc(), F.col("department_name").asc())


def top_doctors(t: CleanTables, k: int = 10) -> DataFrame:
    """The k doctor names with the most admissions, with the doctor's department and mean bill."""
    per_doctor = _per_key_totals(t.admissions, "doctor_id")
    doctors = t.doctors.select("doctor_id", "doctor_name", "department_id")
    joined = (per_doctor.join(doctors, on="doctor_id", how="inner")
              .join(dimension(t.departments), on="department_id", how="inner"))
    out = joined.groupBy("doctor_name", "department_name").agg(
        F.sum("_n").cast("bigint").alias("patients_treated"),
        round_half_up(_mean_of("_bill_sum", "_bill_n"), 2).alias("avg_bill_generated"),
    )
    return out.orderBy(F.col("patients_treated").desc(), F.col("doctor_name").asc(),
                       F.col("department_name").asc()).limit(k)


def top_diagnoses(t: CleanTables, k: int = 10) -> DataFrame:
    """The k most frequent diagnoses (exact text) with mean bill and stay."""
    out = t.admissions.groupBy("diagnosis").agg(
        F.count(F.lit(1)).cast("bigint").alias("occurrence_count"),
        round_half_up(F.avg("billing_amount"), 2).alias("avg_bill"),
        round_half_up(F.avg("length_of_stay"), 2).alias("avg_stay_days"),
    )
    return out.orderBy(F.col("occurrence_count").desc(), F.col("diagnosis").asc_nulls_first()).limit(k)


def monthly_trend(t: CleanTables) -> DataFrame:
    """Admissions and revenue per calendar month of admission; no gap filling."""
    out = t.admissions.groupBy(year_month("admission_date").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("admissions_count"),
        round_half_up(F.sum("billing_amount"), 2).alias("revenue"),
    )
    return out.orderBy("month")


def age_group_burden(t: CleanTables) -> DataFrame:
    """Admissions and mean bill per patient age band (null band kept)."""
    per_patient = _per_key_totals(t.admissions, "patient_id")
    joined = per_patient.join(t.patients.select("patient_id", "age_group"), on="patient_id", how="inner")
    out = joined.groupBy("age_group").agg(
        F.sum("_n").cast("bigint").alias("total_admissions"),
        round_half_up(_mean_of("_bill_sum", "_bill_n"), 2).alias("avg_bill"),
    )
    return out.orderBy(F.col("total_admissions").desc(), F.col("age_group").asc_nulls_first())


def insurance_billing(t: CleanTables) -> DataFrame:
    """Admissions, mean bill and revenue per insurance type as stored ('None' is a category)."""
    out = t.admissions.groupBy("insurance_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("admissions_count"),
        round_half_up(F.avg("billing_amount"), 2).alias("avg_bill"),
        round_half_up(F.sum("billing_amount"), 2).alias("total_revenue"),
    )
    return out.orderBy(F.col("total_revenue").desc(), F.col("insurance_type").asc())


def high_risk_patients(t: CleanTables, k: int = 15) -> DataFrame:
    """The k patients with the most readmissions among those admitted more than once."""
    per_patient = _per_key_totals(t.admissions, "patient_id")
    joined = per_patient.join(t.patients.select("patient_id", "name", "age"), on="patient_id", how="inner")
    out = (joined.groupBy("patient_id", "name", "age").agg(
        F.sum("_n").cast("bigint").alias("total_admissions"),
        F.sum("_label_sum").cast("bigint").alias("readmission_count"))
        .where(F.col("total_admissions") > 1))
    return (out.orderBy(F.col("readmission_count").desc(), F.col("total_admissions").desc(),
                        F.col("patient_id").asc(), F.col("age").asc_nulls_first(), F.col("name").asc())
            .limit(k)
            .select("patient_id", "name", "age", "total_admissions", "readmission_count"))


def discharge_breakdown(t: CleanTables) -> DataFrame:
    """Admissions per department and discharge status (null status kept)."""
    joined = t.admissions.join(dimension(t.departments), on="department_id", how="inner")
    out = joined.groupBy("department_name", "discharge_status").agg(
        F.count(F.lit(1)).cast("bigint").alias("count_cases"))
    return out.orderBy(F.col("department_name").asc(), F.col("count_cases").desc(),
                       F.col("discharge_status").asc_nulls_first())


def doctor_workload(t: CleanTables) -> DataFrame:
    """Admissions handled per doctor name and experience, idle doctors counted as 0."""
    per_doctor = t.admissions.groupBy("doctor_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = t.doctors.select("doctor_id", "doctor_name", "years_experience").join(
        per_doctor, on="doctor_id", how="left")
    out = joined.groupBy("doctor_name", "years_experience").agg(
        F.sum(F.coalesce(F.col("_n"), F.lit(0))).cast("bigint").alias("patients_handled"))
    return out.orderBy(F.col("years_experience").desc_nulls_last(), F.col("doctor_name").asc())


BUSINESS_QUERIES = {
    "overview": overview,
    "department_performance": department_performance,
    "top_doctors": top_doctors,
    "top_diagnoses": top_diagnoses,
    "monthly_trend": monthly_trend,
    "age_group_burden": age_group_burden,
    "insurance_billing": insurance_billing,
    "high_risk_patients": high_risk_patients,
    "discharge_breakdown": discharge_breakdown,
    "doctor_workload": doctor_workload,
}


# Reference SQL (DuckDB) for each question over the raw tables.

OVERVIEW_SQL = with_clean_tables(f"""
SELECT count(DISTINCT patient_id) AS total_patients,
       count(*) AS total_admissions,
       {sql_round('sum(billing_amount)')} AS total_revenue,
       {sql_round('avg(billing_amount)')} AS avg_bill_per_admission,
       {sql_round('avg(length_of_stay)')} AS avg_length_of_stay
FROM clean_admissions
""")

DEPARTMENT_PERFORMANCE_SQL = with_clean_tables(f"""
SELECT d.department_name,
       count(*) AS total_admissions,
       {sql_round('sum(a.billing_amount)')} AS total_revenue,
       {sql_round('avg(a.length_of_stay)')} AS avg_length_of_stay,
       {sql_round('avg(a.readmitted_within_30_days) * 100')} AS readmission_rate_pct
FROM clean_admissions a JOIN departments d ON a.department_id = d.department_id
GROUP BY d.department_name
ORDER BY total_revenue DESC NULLS LAST, d.department_name
""")

TOP_DOCTORS_SQL = with_clean_tables(f"""
SELECT doc.doctor_name, dep.department_name,
       count(*) AS patients_treated,
       {sql_round('avg(a.billing_amount)')} AS avg_bill_generated
FROM clean_admissions a
JOIN doctors doc ON a.doctor_id = doc.doctor_id
JOIN departments dep ON doc.department_id = dep.department_id
GROUP BY doc.doctor_name, dep.department_name
ORDER BY patients_treated DESC, doc.doctor_name, dep.department_name
LIMIT 10
""")

TOP_DIAGNOSES_SQL = with_clean_tables(f"""
SELECT diagnosis, count(*) AS occurrence_count,
       {sql_round('avg(billing_amount)')} AS avg_bill,
       {sql_round('avg(length_of_stay)')} AS avg_stay_days
FROM clean_admissions
GROUP BY diagnosis
ORDER BY occurrence_count DESC, diagnosis ASC NULLS FIRST
LIMIT 10
""")

MONTHLY_TREND_SQL = with_clean_tables(f"""
SELECT strftime(admission_date, '%Y-%m') AS month, count(*) AS admissions_count,
       {sql_round('sum(billing_amount)')} AS revenue
FROM clean_admissions
GROUP BY month
ORDER BY month
""")

AGE_GROUP_BURDEN_SQL = with_clean_tables(f"""
SELECT p.age_group, count(*) AS total_admissions,
       {sql_round('avg(a.billing_amount)')} AS avg_bill
FROM clean_admissions a JOIN clean_patients p ON a.patient_id = p.patient_id
GROUP BY p.age_group
ORDER BY total_admissions DESC, p.age_group ASC NULLS FIRST
""")

INSURANCE_BILLING_SQL = with_clean_tables(f"""
SELECT insurance_type, count(*) AS admissions_count,
       {sql_round('avg(billing_amount)')} AS avg_bill,
       {sql_round('sum(billing_amount)')} AS total_revenue
FROM clean_admissions
GROUP BY insurance_type
ORDER BY total_revenue DESC NULLS LAST, insurance_type
""")

HIGH_RISK_PATIENTS_SQL = with_clean_tables("""
SELECT p.patient_id, p.name, p.age, count(*) AS total_admissions,
       CAST(sum(a.readmitted_within_30_days) AS BIGINT) AS readmission_count
FROM clean_admissions a JOIN clean_patients p ON a.patient_id = p.patient_id
GROUP BY p.patient_id, p.name, p.age
HAVING count(*) > 1
ORDER BY readmission_count DESC, total_admissions DESC, p.patient_id, p.age ASC NULLS FIRST, p.name
LIMIT 15
""")

DISCHARGE_BREAKDOWN_SQL = with_clean_tables("""
SELECT d.department_name, a.discharge_status, count(*) AS count_cases
FROM clean_admissions a JOIN departments d ON a.department_id = d.department_id
GROUP BY d.department_name, a.discharge_status
ORDER BY d.department_name, count_cases DESC, a.discharge_status ASC NULLS FIRST
""")

DOCTOR_WORKLOAD_SQL = with_clean_tables("""
SELECT doc.doctor_name, doc.years_experience, count(a.admission_id) AS patients_handled
FROM doctors doc LEFT JOIN clean_admissions a ON doc.doctor_id = a.doctor_id
GROUP BY doc.doctor_name, doc.years_experience
ORDER BY doc.years_experience DESC NULLS LAST, doc.doctor_name
""")

BUSINESS_QUERIES_SQL = {
    "overview": OVERVIEW_SQL,
    "department_performance": DEPARTMENT_PERFORMANCE_SQL,
    "top_doctors": TOP_DOCTORS_SQL,
    "top_diagnoses": TOP_DIAGNOSES_SQL,
    "monthly_trend": MONTHLY_TREND_SQL,
    "age_group_burden": AGE_GROUP_BURDEN_SQL,
    "insurance_billing": INSURANCE_BILLING_SQL,
    "high_risk_patients": HIGH_RISK_PATIENTS_SQL,
    "discharge_breakdown": DISCHARGE_BREAKDOWN_SQL,
    "doctor_workload": DOCTOR_WORKLOAD_SQL,
}


def readmission_rate_by_age_band(t: CleanTables) -> DataFrame:
    """Thirty-day readmission rate per patient age band and admission type.

    Admissions are reduced to per-patient and admission-type totals before the
    join to the clean patient rows (a patient kept twice counts twice, as in
    age_group_burden). The rate is a percent rounded to 2 places.
    """
    per_key = t.admissions.groupBy("patient_id", "admission_type").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(LABEL).alias("_label_sum"))
    joined = per_key.join(t.patients.select("patient_id", "age_group"), on="patient_id", how="inner")
    out = joined.groupBy("age_group", "admission_type").agg(
        F.sum("_n").cast("bigint").alias("total_admissions"),
        F.sum("_label_sum").cast("bigint").alias("readmissions"))
    return (out.withColumn("readmission_rate_pct",
                           round_half_up(safe_ratio(F.col("readmissions") * 100, F.col("total_admissions")), 2))
            .orderBy(F.col("age_group").asc_nulls_first(), F.col("admission_type").asc_nulls_first()))


READMISSION_RATE_BY_AGE_BAND_SQL = with_clean_tables(f"""
SELECT p.age_group, a.admission_type, count(*) AS total_admissions,
       CAST(sum(a.readmitted_within_30_days) AS BIGINT) AS readmissions,
       {sql_round('sum(a.readmitted_within_30_days) * 100.0 / count(*)')} AS readmission_rate_pct
FROM clean_admissions a JOIN clean_patients p ON a.patient_id = p.patient_id
GROUP BY p.age_group, a.admission_type
""")


def doctor_department_mismatch(t: CleanTables) -> DataFrame:
    """Per department: admissions booked under it by a doctor of another department.

    Admissions are first counted per (doctor, department) with a partial
    aggregation, so the join to the doctors sees one row per pair however busy
    a doctor is. total_admissions counts admissions of the department;
    mismatched those whose doctor belongs to another (known) department;
    mismatch_rate_pct is their percentage, rounded to 2 places.
    """
    per_pair = t.admissions.groupBy("doctor_id", "department_id").agg(F.count(F.lit(1)).alias("_n"))
    doctors = t.doctors.select("doctor_id", F.col("department_id").alias("_doctor_department"))
    paired = per_pair.join(doctors, on="doctor_id", how="left")
    differs = F.col("_doctor_department").isNotNull() & (F.col("_doctor_department") != F.col("department_id"))
    out = (paired.join(dimension(t.departments), on="department_id", how="inner")
           .groupBy("department_name").agg(
               F.sum("_n").cast("bigint").alias("total_admissions"),
               F.sum(F.when(differs, F.col("_n")).otherwise(F.lit(0))).cast("bigint").alias("mismatched")))
    return (out.withColumn("mismatch_rate_pct",
                           round_half_up(safe_ratio(F.col("mismatched") * 100, F.col("total_admissions")), 2))
            .orderBy(F.col("mismatch_rate_pct").desc(), F.col("department_name").asc()))


DOCTOR_DEPARTMENT_MISMATCH_SQL = with_clean_tables(f"""
SELECT dep.department_name, count(*) AS total_admissions,
       CAST(count(*) FILTER (WHERE doc.department_id IS NOT NULL AND doc.department_id <> a.department_id)
            AS BIGINT) AS mismatched,
       {sql_round('count(*) FILTER (WHERE doc.department_id IS NOT NULL AND doc.department_id <> a.department_id) * 100.0 / count(*)')} AS mismatch_rate_pct
FROM clean_admissions a
JOIN departments dep ON a.department_id = dep.department_id
LEFT JOIN doctors doc ON a.doctor_id = doc.doctor_id
GROUP BY dep.department_name
""")


def diagnoses_by_age_group(t: CleanTables) -> DataFrame:
    """How common each diagnosis is within each age group, and over all.

    Admissions are counted per patient and diagnosis before they meet the
    patient rows; an admission counts once for each row of its patient. Null is
    a group of its own in both columns. ``rank`` runs from 1 without gaps.
    """
    per_patient = t.admissions.groupBy("patient_id", "diagnosis").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_patient.join(t.patients.select("patient_id", "age_group"), "patient_id")
    counts = joined.groupBy("age_group", "diagnosis").agg(F.sum("_n").alias("admissions"))
    # one row per age group and diagnosis from here on
    group, diagnosis, everything = Window.partitionBy("age_group"), Window.partitionBy("diagnosis"), Window.partitionBy()
    total = lambda window: F.sum("admissions").over(window)
    return counts.select(
        "age_group", "diagnosis", "admissions", (F.col("admissions") / total(group)).alias("share"),
        (total(diagnosis) / total(everything)).alias("overall_share"),
        F.row_number().over(group.orderBy(F.col("admissions").desc(), F.col("diagnosis").asc_nulls_first())).alias("rank"))


DIAGNOSES_BY_AGE_GROUP_SQL = with_clean_tables("""
SELECT p.age_group, a.diagnosis, count(*) AS admissions,
       count(*) / sum(count(*)) OVER (PARTITION BY p.age_group) AS share,
       sum(count(*)) OVER (PARTITION BY a.diagnosis) / sum(count(*)) OVER () AS overall_share,
       CAST(row_number() OVER (PARTITION BY p.age_group ORDER BY count(*) DESC, a.diagnosis NULLS FIRST) AS INTEGER) AS rank
FROM clean_admissions a JOIN clean_patients p ON a.patient_id = p.patient_id
GROUP BY p.age_group, a.diagnosis
""")
