"""Dashboard view, panels, chart datasets and export against their reference SQL."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from carestat.plans import dashboard as d
from carestat.plans.cleaning import CleanTables
from carestat.sources.tables import read_raw_tables
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return CleanTables.from_raw(read_raw_tables(spark, sf001))


@pytest.fixture(scope="module")
def view(clean):
    return d.dashboard_view(clean)


PANELS = {
    "filter_options": (d.filter_options, d.FILTER_OPTIONS_SQL),
    "kpis": (d.kpis, d.KPIS_SQL),
    "department_monthly_kpis": (d.department_monthly_kpis, d.DEPARTMENT_MONTHLY_KPIS_SQL),
    "department_summary": (d.department_summary, d.DEPARTMENT_SUMMARY_SQL),
    "revenue_by_department": (d.revenue_by_department, d.REVENUE_BY_DEPARTMENT_SQL),
    "monthly_admissions": (d.monthly_admissions, d.MONTHLY_ADMISSIONS_SQL),
    "readmission_by_department": (d.readmission_by_department, d.READMISSION_BY_DEPARTMENT_SQL),
    "stay_distribution": (d.stay_distribution, d.STAY_DISTRIBUTION_SQL),
    "insurance_split": (d.insurance_split, d.INSURANCE_SPLIT_SQL),
    "diagnosis_counts": (d.diagnosis_counts, d.DIAGNOSIS_COUNTS_SQL),
    "admission_age_histogram": (d.admission_age_histogram, d.ADMISSION_AGE_HISTOGRAM_SQL),
    "age_group_counts": (d.age_group_counts, d.AGE_GROUP_COUNTS_SQL),
}


def test_dashboard_view(view, sf001):
    assert_same_rows(view, d.DASHBOARD_VIEW_SQL, sf001)


@pytest.mark.parametrize("name", sorted(PANELS))
def test_panel(name, view, sf001):
    fn, sql = PANELS[name]
    assert_same_rows(fn(view), sql, sf001)


def test_frequent_readmitters(clean, sf001):
    visits = d.dashboard_view(clean, with_patients=False)
    assert_same_rows(d.frequent_readmitters(visits, clean.patients), d.FREQUENT_READMITTERS_SQL, sf001)


def test_patient_age_histogram(clean, sf001):
    assert_same_rows(d.patient_age_histogram(clean.patients), d.PATIENT_AGE_HISTOGRAM_SQL, sf001)


def test_filters_narrow_the_view(clean):
    start, end = dt.date(2022, 3, 1), dt.date(2022, 3, 31)
    view = d.dashboard_view(clean, department="Oncology", start=start, end=end)
    rows = view.select("department_name", "admission_date").collect()
    assert rows, "expected admissions in the window"
    assert {r.department_name for r in rows} == {"Oncology"}
    assert all(start <= r.admission_date <= end for r in rows)
    # one department-month of the precomputed panel equals the filtered headline figures
    month = d.department_monthly_kpis(d.dashboard_view(clean)).where(
        (F.col("department_name") == "Oncology") & (F.col("month") == "2022-03")).collect()[0]
    k = d.kpis(view).collect()[0]
    assert k.total_admissions == month.total_admissions
    assert k.total_revenue == pytest.approx(month.total_revenue)


def test_empty_selection_panels(clean):
    view = d.dashboard_view(clean, department="No Such Department")
    k = d.kpis(view).collect()[0]
    assert k.total_admissions == 0 and k.total_revenue == 0.0 and k.avg_length_of_stay is None
    opts = d.filter_options(view).collect()[0]
    assert opts.departments == [] and opts.min_date is None
    assert d.admission_age_histogram(view).count() == 0
    assert d.stay_distribution(view).count() == 0
    visits = d.dashboard_view(clean, department="No Such Department", with_patients=False)
    assert d.frequent_readmitters(visits, clean.patients).count() == 0


def test_histogram_counts_add_up(clean):
    hist = d.patient_age_histogram(clean.patients)
    total = hist.agg(F.sum("count")).collect()[0][0]
    assert total == clean.patients.where(F.col("age").isNotNull()).count()
    assert hist.agg(F.max("bin")).collect()[0][0] <= 20
