"""The cleaning steps and the ten business queries against their reference SQL."""

import pytest

from carestat.plans import cleaning, reports
from carestat.plans.cleaning import CleanTables
from carestat.sources.tables import read_raw_tables
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return read_raw_tables(spark, sf001)


@pytest.fixture(scope="module")
def clean(raw):
    return CleanTables.from_raw(raw)


def test_current_admissions(raw, sf001):
    assert_same_rows(cleaning.current_admissions(raw.admissions), cleaning.CURRENT_ADMISSIONS_SQL, sf001)


def test_clean_patients(raw, sf001):
    assert_same_rows(cleaning.clean_patients(raw.patients), cleaning.CLEAN_PATIENTS_SQL, sf001)


def test_clean_admissions(raw, sf001):
    assert_same_rows(cleaning.clean_admissions(raw.admissions), cleaning.CLEAN_ADMISSIONS_SQL, sf001)


def test_cleaning_audit(raw, sf001):
    assert_same_rows(cleaning.cleaning_audit(raw.patients, raw.admissions),
                     cleaning.CLEANING_AUDIT_SQL, sf001)


def test_validate_admission_refs(raw, sf001):
    df = cleaning.validate_admission_refs(raw.admissions, raw.patients, raw.doctors, raw.departments)
    assert_same_rows(df, cleaning.VALIDATE_ADMISSION_REFS_SQL, sf001)


@pytest.mark.parametrize("name", sorted(reports.BUSINESS_QUERIES))
def test_business_query(name, clean, sf001):
    df = reports.BUSINESS_QUERIES[name](clean)
    assert_same_rows(df, reports.BUSINESS_QUERIES_SQL[name], sf001)


def test_current_admissions_is_idempotent(raw):
    once = cleaning.current_admissions(raw.admissions)
    twice = cleaning.current_admissions(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.select("admission_id").distinct().count() == once.count()


def test_departments_ordered_by_revenue(clean):
    rows = reports.department_performance(clean).collect()
    revenue = [r.total_revenue for r in rows]
    assert revenue == sorted(revenue, reverse=True)


def test_doctor_department_mismatch(raw, clean, sf001):
    from pyspark.sql import functions as F
    report = reports.doctor_department_mismatch(clean)
    assert_same_rows(report, reports.DOCTOR_DEPARTMENT_MISMATCH_SQL, sf001)
    # the mismatches it counts are the quarantined department mismatches of known departments
    quarantined = cleaning.validate_admission_refs(raw.admissions, raw.patients, raw.doctors, raw.departments)
    flagged = (quarantined.where(F.array_contains("reasons", "department_mismatch"))
               .join(raw.departments, "department_id").count())
    assert report.agg(F.sum("mismatched")).first()[0] == flagged
