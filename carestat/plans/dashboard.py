"""The enriched admission view and every dashboard panel computed from it.

The view joins clean admissions to departments, doctors and clean patients;
filters on department name and admission dates are plain predicates that
Catalyst pushes below the joins (the date range reaches the Parquet scan).
Each panel is an aggregate of the view; only aggregates leave the cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestat.functions.columns import (
    money_text,
    one_place_text,
    round_half_even,
    year_month,
)
from carestat.operators.quantiles import box_stats, equal_width_histogram
from carestat.plans.cleaning import CleanTables, dimension
from carestat.schemas import CLEAN_ADMISSION_COLUMNS

LABEL = "readmitted_within_30_days"
ALL = "All"
HISTOGRAM_BINS = 20
TOP_DIAGNOSES = 10
TOP_READMITTERS = 15


def _as_date(value):
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def dashboard_view(t: CleanTables, department: str = ALL, start=None, end=None,
                   with_doctors: bool = True, with_city: bool = True, with_patients: bool = True) -> DataFrame:
    """Clean admissions joined to departments, doctors and clean patient rows.

    ``department`` 'All' means no department filter; the date filter applies
    only when both ``start`` and ``end`` are given, both ends included.
    ``with_doctors=False`` gives the chart job's view, which skips the
    doctors join; ``with_patients=False`` leaves out the patient rows for
    results that aggregate admissions first.
    """
    admissions = t.admissions
    start, end = _as_date(start), _as_date(end)
    if start is not None and end is not None:
        admissions = admissions.where(F.col("admission_date").between(F.lit(start), F.lit(end)))
    departments = t.departments
    if department != ALL:
        departments = departments.where(F.col("department_name") == F.lit(department))
    view = admissions.join(dimension(departments), on="department_id", how="inner")
    extra = ["department_name"]
    if with_doctors:
        view = view.join(t.doctors.select("doctor_id", "doctor_name"), on="doctor_id", how="inner")
        extra.append("doctor_name")
    if not with_patients:
        return view.select(*CLEAN_ADMISSION_COLUMNS, *extra)
    patient_cols = ["age", "age_group", "gender"] + (["city"] if with_city else [])
    view = view.join(t.patients.select("patient_id", *patient_cols), on="patient_id", how="inner")
    return view.select(*CLEAN_ADMISSION_COLUMNS, *extra, *patient_cols)


def filter_options(view: DataFrame) -> DataFrame:
    """Sorted department names present and the admission date bounds of the view."""
    names = view.groupBy("department_name").agg(
        F.min("admission_date").alias("_min"), F.max("admission_date").alias("_max"))
    return names.agg(
        F.array_sort(F.collect_list("department_name")).alias("departments"),
        F.min("_min").alias("min_date"),
        F.max("_max").alias("max_date"),
    )


def _kpi_aggs():
    return [
        F.count(F.lit(1)).cast("bigint").alias("total_admissions"),
        F.coalesce(F.sum("billing_amount"), F.lit(0.0)).alias("total_revenue"),
        F.avg("length_of_stay").alias("avg_length_of_stay"),
        (F.avg(LABEL) * 100).alias("readmission_rate_pct"),
    ]


def kpis(view: DataFrame) -> DataFrame:
    """Admissions, revenue, mean stay and readmission rate of the view, unrounded."""
    return view.agg(*_kpi_aggs())


def department_monthly_kpis(view: DataFrame) -> DataFrame:
    """The headline figures for every (department, month) at once."""
    return (view.groupBy("department_name", year_month("admission_date").alias("month"))
            .agg(*_kpi_aggs()))


def department_summary(view: DataFrame) -> DataFrame:
    """Per department: admissions, revenue, stay and rate, rounded for display (halves to even)."""
    out = view.groupBy("department_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_admissions"),
        F.coalesce(F.sum("billing_amount"), F.lit(0.0)).alias("_revenue"),
        F.avg("length_of_stay").alias("_stay"),
        (F.avg(LABEL) * 100).alias("_rate"),
    )
    return (out.orderBy(F.col("_revenue").desc(), F.col("department_name").asc())
            .select("department_name", "total_admissions",
                    round_half_even("_revenue", 0).alias("total_revenue"),
                    round_half_even("_stay", 1).alias("avg_stay"),
                    round_half_even("_rate", 1).alias("readmission_rate")))


def revenue_by_department(view: DataFrame) -> DataFrame:
    """Unrounded bill total per department, largest first."""
    out = view.groupBy("department_name").agg(
        F.coalesce(F.sum("billing_amount"), F.lit(0.0)).alias("billing_amount"))
    return out.orderBy(F.col("billing_amount").desc(), F.col("department_name").asc())


def monthly_admissions(view: DataFrame) -> DataFrame:
    """Admissions per 'YYYY-MM' month of admission."""
    return (view.groupBy(year_month("admission_date").alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("admissions"))
            .orderBy("month"))


def readmission_by_department(view: DataFrame) -> DataFrame:
    """Readmission rate (percent, unrounded) per department, highest first."""
    out = view.groupBy("department_name").agg((F.avg(LABEL) * 100).alias("readmission_rate_pct"))
    return out.orderBy(F.col("readmission_rate_pct").desc(), F.col("department_name").asc())


def stay_distribution(view: DataFrame) -> DataFrame:
    """Box-plot statistics of length of stay per department."""
    stats = box_stats(view, "length_of_stay", ["department_name"])
    return stats.select(
        "department_name", F.col("n").cast("bigint").alias("n"),
        F.col("min").cast("int").alias("min"), "q1", "median", "q3",
        F.col("max").cast("int").alias("max"),
        F.col("whisker_low").cast("int").alias("whisker_low"),
        F.col("whisker_high").cast("int").alias("whisker_high"),
        F.col("outliers").cast("bigint").alias("outliers"))


def insurance_split(view: DataFrame) -> DataFrame:
    """Count and percent per non-null insurance type ('None' is a category)."""
    counts = (view.where(F.col("insurance_type").isNotNull())
              .groupBy("insurance_type").agg(F.count(F.lit(1)).cast("bigint").alias("count")))
    total = counts.agg(F.sum("count").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))  # one row
            .select("insurance_type", "count",
                    (F.lit(100.0) * F.col("count") / F.col("_total")).alias("percent"))
            .orderBy(F.col("count").desc(), F.col("insurance_type").asc()))


def diagnosis_counts(view: DataFrame, k: int = TOP_DIAGNOSES) -> DataFrame:
    """The k most frequent non-null diagnoses, exact text."""
    return (view.where(F.col("diagnosis").isNotNull())
            .groupBy("diagnosis").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
            .orderBy(F.col("count").desc(), F.col("diagnosis").asc())
            .limit(k))


def admission_age_histogram(view: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """View rows per equal-width age bin and gender."""
    return equal_width_histogram(view, "age", bins, by=["gender"])


def patient_age_histogram(clean_patients: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Clean patient rows per equal-width age bin and gender."""
    return equal_width_histogram(clean_patients, "age", bins, by=["gender"])


def age_group_counts(view: DataFrame) -> DataFrame:
    """View rows per non-null age band."""
    return (view.where(F.col("age_group").isNotNull())
            .groupBy("age_group").agg(F.count(F.lit(1)).cast("bigint").alias("count")))


def frequent_readmitters(visits: DataFrame, clean_patients: DataFrame, k: int = TOP_READMITTERS,
                         with_patients: bool = False) -> DataFrame:
    """The k patients with most readmissions among those admitted more than once.

    ``visits`` is the view without patient rows. It is reduced to one row per
    patient before it meets them; an admission counts once for each row of its
    patient. A view ``with_patients`` already has it once for each. Only the k
    patients found are joined back to names and ages.
    """
    copies = clean_patients.groupBy("patient_id").agg(F.count(F.lit(1)).alias("_copies"))
    totals = visits.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("_visits"), F.sum(LABEL).alias("_readmitted"), F.avg("billing_amount").alias("_avg_bill"))
    per_patient = ((totals.withColumn("_copies", F.lit(1)) if with_patients else totals.join(copies, "patient_id"))
        .select("patient_id", "_avg_bill", (F.col("_visits") * F.col("_copies")).alias("total_admissions"),
                (F.col("_readmitted") * F.col("_copies")).alias("readmissions"))
        .where(F.col("total_admissions") > 1))
    top = per_patient.orderBy(F.col("readmissions").desc(), F.col("patient_id").asc()).limit(k)
    named = clean_patients.select("patient_id", "name", "age").join(F.broadcast(top), on="patient_id")
    return (named.select("patient_id", "name", "age", "total_admissions", "readmissions",
                         round_half_even("_avg_bill", 0).alias("avg_bill"))
            .orderBy(F.col("readmissions").desc(), F.col("patient_id").asc(), F.col("name").asc(),
                     F.col("age").asc_nulls_first()))


def key_stats(view: DataFrame) -> DataFrame:
    """Revenue, mean stay, readmission rate and top department, with display text."""
    per_dept = view.groupBy("department_name").agg(
        F.coalesce(F.sum("billing_amount"), F.lit(0.0)).alias("_rev"))
    top = per_dept.agg(F.min_by("department_name",
                                F.struct((-F.col("_rev")).alias("r"), F.col("department_name").alias("n")))
                       .alias("top_department"))
    totals = view.agg(
        F.coalesce(F.sum("billing_amount"), F.lit(0.0)).alias("total_revenue"),
        F.avg("length_of_stay").alias("avg_length_of_stay"),
        (F.avg(LABEL) * 100).alias("readmission_rate_pct"))
    return (totals.crossJoin(top).select(
        "total_revenue", "avg_length_of_stay", "readmission_rate_pct", "top_department",
        money_text("total_revenue").alias("revenue_text"),
        one_place_text("avg_length_of_stay", " days").alias("stay_text"),
        one_place_text("readmission_rate_pct", "%").alias("rate_text")))



# Reference SQL (DuckDB) for the unfiltered view and its panels.

_VIEW_CTE = """
view AS (
    SELECT a.*, dep.department_name, doc.doctor_name, p.age, p.age_group, p.gender, p.city
    FROM clean_admissions a
    JOIN departments dep ON a.department_id = dep.department_id
    JOIN doctors doc ON a.doctor_id = doc.doctor_id
    JOIN clean_patients p ON a.patient_id = p.patient_id
)"""


def _with_view(body: str) -> str:
    from carestat.plans.cleaning import CLEAN_TABLES_SQL_CTES
    return f"WITH {CLEAN_TABLES_SQL_CTES},{_VIEW_CTE}\n{body}"


DASHBOARD_VIEW_SQL = _with_view("SELECT * FROM view")

FILTER_OPTIONS_SQL = _with_view("""
SELECT coalesce(list_sort(list(DISTINCT department_name)), []) AS departments,
       min(admission_date) AS min_date, max(admission_date) AS max_date
FROM view
""")

KPIS_SQL = _with_view("""
SELECT count(*) AS total_admissions, coalesce(sum(billing_amount), 0.0) AS total_revenue,
       avg(length_of_stay) AS avg_length_of_stay,
       avg(readmitted_within_30_days) * 100 AS readmission_rate_pct
FROM view
""")

DEPARTMENT_MONTHLY_KPIS_SQL = _with_view("""
SELECT department_name, strftime(admission_date, '%Y-%m') AS month,
       count(*) AS total_admissions, coalesce(sum(billing_amount), 0.0) AS total_revenue,
       avg(length_of_stay) AS avg_length_of_stay,
       avg(readmitted_within_30_days) * 100 AS readmission_rate_pct
FROM view GROUP BY department_name, month
""")

DEPARTMENT_SUMMARY_SQL = _with_view("""
SELECT department_name, count(*) AS total_admissions,
       round_even(coalesce(sum(billing_amount), 0.0), 0) AS total_revenue,
       round_even(avg(length_of_stay) * 10, 0) / 10 AS avg_stay,
       round_even(avg(readmitted_within_30_days) * 100 * 10, 0) / 10 AS readmission_rate
FROM view GROUP BY department_name
ORDER BY coalesce(sum(billing_amount), 0.0) DESC, department_name
""")

REVENUE_BY_DEPARTMENT_SQL = _with_view("""
SELECT department_name, coalesce(sum(billing_amount), 0.0) AS billing_amount
FROM view GROUP BY department_name ORDER BY billing_amount DESC, department_name
""")

MONTHLY_ADMISSIONS_SQL = _with_view("""
SELECT strftime(admission_date, '%Y-%m') AS month, count(*) AS admissions
FROM view GROUP BY month ORDER BY month
""")

READMISSION_BY_DEPARTMENT_SQL = _with_view("""
SELECT department_name, avg(readmitted_within_30_days) * 100 AS readmission_rate_pct
FROM view GROUP BY department_name ORDER BY readmission_rate_pct DESC, department_name
""")

STAY_DISTRIBUTION_SQL = _with_view("""
, q AS (
    SELECT department_name, count(length_of_stay) AS n,
           min(length_of_stay) AS min,
           quantile_cont(length_of_stay, 0.25) AS q1,
           quantile_cont(length_of_stay, 0.5) AS median,
           quantile_cont(length_of_stay, 0.75) AS q3,
           max(length_of_stay) AS max
    FROM view WHERE length_of_stay IS NOT NULL GROUP BY department_name
)
SELECT q.department_name, q.n, q.min, q.q1, q.median, q.q3, q.max,
       min(v.length_of_stay) FILTER (WHERE v.length_of_stay >= q.q1 - 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(v.length_of_stay) FILTER (WHERE v.length_of_stay <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE v.length_of_stay < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR v.length_of_stay > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM q JOIN view v ON v.department_name = q.department_name AND v.length_of_stay IS NOT NULL
GROUP BY q.department_name, q.n, q.min, q.q1, q.median, q.q3, q.max
""")

INSURANCE_SPLIT_SQL = _with_view("""
SELECT insurance_type, count(*) AS count,
       100.0 * count(*) / sum(count(*)) OVER () AS percent
FROM view WHERE insurance_type IS NOT NULL
GROUP BY insurance_type ORDER BY count DESC, insurance_type
""")

DIAGNOSIS_COUNTS_SQL = _with_view("""
SELECT diagnosis, count(*) AS count FROM view WHERE diagnosis IS NOT NULL
GROUP BY diagnosis ORDER BY count DESC, diagnosis LIMIT 10
""")


def _histogram_sql(source: str) -> str:
    return f"""
SELECT bin, lo + (bin - 1) * width AS bin_start, lo + bin * width AS bin_end, gender,
       count(*) AS count
FROM (
    SELECT CAST(CASE WHEN hi = lo THEN 1
                     ELSE least(CAST(floor((CAST(age AS DOUBLE) - lo) / width) AS INTEGER) + 1, 20)
                END AS INTEGER) AS bin,
           lo, width, gender
    FROM {source} s,
         (SELECT CAST(min(age) AS DOUBLE) AS lo, CAST(max(age) AS DOUBLE) AS hi,
                 (CAST(max(age) AS DOUBLE) - CAST(min(age) AS DOUBLE)) / 20.0 AS width
          FROM {source} WHERE age IS NOT NULL) b
    WHERE s.age IS NOT NULL
)
GROUP BY bin, lo, width, gender
"""


ADMISSION_AGE_HISTOGRAM_SQL = _with_view(_histogram_sql("view"))

PATIENT_AGE_HISTOGRAM_SQL = _with_view(_histogram_sql("clean_patients"))

AGE_GROUP_COUNTS_SQL = _with_view("""
SELECT age_group, count(*) AS count FROM view WHERE age_group IS NOT NULL GROUP BY age_group
""")

FREQUENT_READMITTERS_SQL = _with_view("""
, top AS (
    SELECT patient_id, count(*) AS total_admissions,
           CAST(sum(readmitted_within_30_days) AS BIGINT) AS readmissions, avg(billing_amount) AS avg_bill
    FROM view GROUP BY patient_id HAVING count(*) > 1
    ORDER BY readmissions DESC, patient_id LIMIT 15
)
SELECT p.patient_id, p.name, p.age, t.total_admissions, t.readmissions,
       round_even(t.avg_bill, 0) AS avg_bill
FROM clean_patients p JOIN top t ON p.patient_id = t.patient_id
""")
