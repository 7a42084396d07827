"""Whole jobs: load the clean tables, run the report, build the chart data and the dashboard.

Each job writes its results under an output folder and returns a small
summary table (one row per stored result). Every result is written as a new
version of its stored table (see ``carestat.sources.store``): a job stopped
part way leaves the previous versions readable and is simply run again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat.domain import PLACEHOLDER_PATIENT
from carestat.plans import charts, dashboard, reports
from carestat.plans.cleaning import (
    CleanTables,
    clean_admissions,
    clean_patients,
    cleaning_audit,
    validate_admission_refs,
)
from carestat.schemas import CLEAN_ADMISSIONS, CLEAN_PATIENTS, DEPARTMENTS, DOCTORS
from carestat.sources import store
from carestat.sources.tables import RawTables

CLEAN_TABLE_NAMES = ["departments", "doctors", "patients", "admissions"]
UNIDENTIFIED = "unidentified_admissions"


def _summary(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


def load_clean_tables(raw: RawTables, out_root: str) -> DataFrame:
    """Clean the raw tables and replace the stored clean tables under ``out_root``.

    Departments and doctors are stored unchanged, patients and admissions
    cleaned, the cleaning audit beside them. Returns table_name, row_count,
    column_count per table.
    """
    t = CleanTables(departments=raw.departments, doctors=raw.doctors, patients=clean_patients(raw.patients),
                    admissions=clean_admissions(raw.admissions))
    store_clean_tables(t, out_root, cleaning_audit=cleaning_audit(raw.patients, raw.admissions))
    stored = read_clean_tables(raw.admissions.sparkSession, out_root)
    rows = [(name, getattr(stored, name).count(), len(getattr(stored, name).columns)) for name in CLEAN_TABLE_NAMES]
    return _summary(raw.admissions.sparkSession, rows, "table_name string, row_count bigint, column_count int")


def store_clean_tables(t: CleanTables, out_root: str, **beside: DataFrame) -> None:
    """Replace the four clean tables, and any given ``beside`` them, all at once.

    Patients and admissions lie in buckets of patient_id, so that joining them
    needs no shuffle. The placeholder patient's admissions, a tenth of all, are
    kept apart and spread over many files.
    """
    unidentified = F.col("patient_id").eqNullSafe(PLACEHOLDER_PATIENT)
    store.replace_together({
        "departments": t.departments, "doctors": t.doctors, "patients": t.patients,
        "admissions": t.admissions.where(~unidentified), UNIDENTIFIED: t.admissions.where(unidentified),
        **beside}, out_root, keys={"patients": "patient_id", "admissions": "patient_id"})


@dataclass(frozen=True)
class StoredTables(CleanTables):
    """Clean tables read from storage, where most admissions lie in buckets of patient_id."""

    identified: DataFrame
    unidentified: DataFrame

    def with_patients(self, columns: list[str]) -> DataFrame:
        patients = self.patients.select("patient_id", *columns)
        placeholder = F.broadcast(patients.where(F.col("patient_id") == PLACEHOLDER_PATIENT))  # one patient's rows
        return self.identified.join(patients, "patient_id").unionByName(self.unidentified.join(placeholder, "patient_id"))


def read_clean_tables(spark: SparkSession, out_root: str) -> StoredTables:
    """The newest complete set of clean tables."""
    folder = store.current_folder(spark, out_root)
    plain = lambda name, schema: spark.read.schema(schema).parquet(f"{folder}/{name}")
    identified = store.read_bucketed(spark, f"{folder}/admissions", CLEAN_ADMISSIONS)
    unidentified = plain(UNIDENTIFIED, CLEAN_ADMISSIONS)
    return StoredTables(
        departments=plain("departments", DEPARTMENTS), doctors=plain("doctors", DOCTORS),
        patients=store.read_bucketed(spark, f"{folder}/patients", CLEAN_PATIENTS),
        admissions=identified.unionByName(unidentified), identified=identified, unidentified=unidentified)


def _store_all(results: dict[str, DataFrame], out_root: str, label: str) -> DataFrame:
    spark = next(iter(results.values())).sparkSession
    rows = []
    out = out_root.rstrip("/")
    for name, df in results.items():
        store.replace_table(df, f"{out}/{name}")
        rows.append((name, store.read_stored(spark, f"{out}/{name}").count()))
    return _summary(spark, rows, f"{label} string, row_count bigint")


def analysis_report(t: CleanTables, out_root: str) -> DataFrame:
    """Run the ten business queries, store each result in its stated order; count rows."""
    results = {name: fn(t) for name, fn in reports.BUSINESS_QUERIES.items()}
    return _store_all(results, out_root, "query")


def eda_chart_datasets(t: CleanTables, out_root: str) -> DataFrame:
    """Compute and store the seven chart datasets over all admissions; count rows.

    The chart view is computed once and persisted (memory, spilling to disk)
    for the six datasets built on it.
    """
    view = charts.chart_view(t).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _store_all(charts.chart_datasets(t, view), out_root, "dataset")
    finally:
        view.unpersist()


def dashboard_panels(t: CleanTables, scored_cases: DataFrame, out_root: str, department: str = dashboard.ALL,
                     start=None, end=None) -> DataFrame:
    """Compute every dashboard panel for one choice of filters and store them.

    The filtered view is computed once and persisted for all panels (memory,
    spilling to disk). The filter options and the scored cases do not depend on
    the filters.
    """
    view = dashboard.dashboard_view(t, department, start, end).persist(StorageLevel.MEMORY_AND_DISK)
    no_filter = department == dashboard.ALL and (start is None or end is None)
    unfiltered = view if no_filter else dashboard.dashboard_view(t)
    panels = {
        "kpis": dashboard.kpis(view),
        "monthly_admissions": dashboard.monthly_admissions(view),
        "revenue_by_department": dashboard.revenue_by_department(view),
        "insurance_split": dashboard.insurance_split(view),
        "department_summary": dashboard.department_summary(view),
        "readmission_by_department": dashboard.readmission_by_department(view),
        "stay_distribution": dashboard.stay_distribution(view),
        "diagnosis_counts": dashboard.diagnosis_counts(view),
        "admission_age_histogram": dashboard.admission_age_histogram(view),
        "age_group_counts": dashboard.age_group_counts(view),
        "frequent_readmitters": dashboard.frequent_readmitters(view, t.patients, with_patients=True),
        "filter_options": dashboard.filter_options(unfiltered),
        "score_cases": scored_cases,
    }
    try:
        return _store_all(panels, out_root, "panel")
    finally:
        view.unpersist()


def quarantine_admissions(raw: RawTables, out_root: str) -> DataFrame:
    """Store the current admissions that break a reference rule; return the stored table."""
    bad = validate_admission_refs(raw.admissions, raw.patients, raw.doctors, raw.departments)
    store.replace_table(bad, out_root)
    return store.read_stored(raw.admissions.sparkSession, out_root)


def register_clean_views(t: CleanTables) -> None:
    """Register the clean tables as temporary views under their own names."""
    t.departments.createOrReplaceTempView("departments")
    t.doctors.createOrReplaceTempView("doctors")
    t.patients.createOrReplaceTempView("patients")
    t.admissions.createOrReplaceTempView("admissions")


def adhoc_sql(t: CleanTables, text: str) -> DataFrame:
    """Run a user's SQL text (Spark SQL dialect) over the four clean tables."""
    register_clean_views(t)
    return t.admissions.sparkSession.sql(text)


def preview_rows(clean_admissions_df: DataFrame, n: int = 5) -> DataFrame:
    """A few unchanged rows of the clean admissions, in no particular order."""
    return clean_admissions_df.limit(n)


EXAMPLE_ADHOC_SQL = """
SELECT d.department_name, a.admission_type, COUNT(*) AS admissions,
       ROUND(AVG(a.billing_amount), 2) AS avg_bill
FROM admissions a JOIN departments d ON a.department_id = d.department_id
GROUP BY d.department_name, a.admission_type
"""



# Reference SQL (DuckDB) for the job summaries.


def _count_rows_sql(label: str, queries: dict[str, str]) -> str:
    parts = [f"SELECT '{name}' AS {label}, (SELECT count(*) FROM ({sql})) AS row_count"
             for name, sql in queries.items()]
    return "\nUNION ALL\n".join(parts)


def _load_sql() -> str:
    from carestat.plans.cleaning import CLEAN_TABLES_SQL_CTES
    return f"""WITH {CLEAN_TABLES_SQL_CTES}
SELECT 'departments' AS table_name, (SELECT count(*) FROM departments) AS row_count, 2 AS column_count
UNION ALL SELECT 'doctors', (SELECT count(*) FROM doctors), 5
UNION ALL SELECT 'patients', (SELECT count(*) FROM clean_patients), 9
UNION ALL SELECT 'admissions', (SELECT count(*) FROM clean_admissions), 13"""


def _dashboard_sql() -> dict[str, str]:
    d = dashboard
    return {
        "kpis": d.KPIS_SQL, "monthly_admissions": d.MONTHLY_ADMISSIONS_SQL,
        "revenue_by_department": d.REVENUE_BY_DEPARTMENT_SQL, "insurance_split": d.INSURANCE_SPLIT_SQL,
        "department_summary": d.DEPARTMENT_SUMMARY_SQL,
        "readmission_by_department": d.READMISSION_BY_DEPARTMENT_SQL,
        "stay_distribution": d.STAY_DISTRIBUTION_SQL, "diagnosis_counts": d.DIAGNOSIS_COUNTS_SQL,
        "admission_age_histogram": d.ADMISSION_AGE_HISTOGRAM_SQL, "age_group_counts": d.AGE_GROUP_COUNTS_SQL,
        "frequent_readmitters": d.FREQUENT_READMITTERS_SQL, "filter_options": d.FILTER_OPTIONS_SQL,
    }


def _chart_view_sql(panel_sql: str) -> str:
    """A panel's SQL over the chart view (no doctors join) instead of the dashboard view."""
    return panel_sql.replace("    JOIN doctors doc ON a.doctor_id = doc.doctor_id\n", "").replace(
        ", doc.doctor_name,", ",")


LOAD_CLEAN_TABLES_SQL = _load_sql()

ANALYSIS_REPORT_SQL = _count_rows_sql("query", reports.BUSINESS_QUERIES_SQL)

DASHBOARD_PANELS_SQL = _count_rows_sql("panel", {**_dashboard_sql(), "score_cases": "SELECT * FROM scoring_cases"})

EDA_CHART_DATASETS_SQL = _count_rows_sql("dataset", {
    "revenue_by_department": _chart_view_sql(dashboard.REVENUE_BY_DEPARTMENT_SQL),
    "monthly_admissions": _chart_view_sql(dashboard.MONTHLY_ADMISSIONS_SQL),
    "readmission_by_department": _chart_view_sql(dashboard.READMISSION_BY_DEPARTMENT_SQL),
    "stay_distribution": _chart_view_sql(dashboard.STAY_DISTRIBUTION_SQL),
    "insurance_split": _chart_view_sql(dashboard.INSURANCE_SPLIT_SQL),
    "key_stats": charts.KEY_STATS_SQL,
    "patient_age_histogram": dashboard.PATIENT_AGE_HISTOGRAM_SQL,
})
