"""Defect injectors, approximate aggregates and the CSV round trip."""

import pytest
from pyspark.sql import functions as F

from carestat.operators.sampling import flag_smallest
from carestat.plans import approx, defects
from carestat.plans.cleaning import clean_admissions, current_admissions, department_bill_medians
from carestat.sources.store import read_stored
from carestat.sources.tables import read_table
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def admissions(spark, sf001):
    return read_table(spark, sf001, "admissions")


@pytest.fixture(scope="module")
def current(admissions):
    return current_admissions(admissions)


def test_inject_duplicates(current, sf001):
    out = defects.inject_duplicates(current, "admission_id")
    assert_same_rows(out, defects.INJECT_DUPLICATES_SQL, sf001)
    assert out.count() == current.count() + 15
    assert current_admissions(out).exceptAll(current).count() == 0


def test_inject_nulls_exact(current, sf001):
    out = defects.inject_nulls(current, "admission_id", "billing_amount")
    assert_same_rows(out, defects.INJECT_NULLS_SQL, sf001)


def test_inject_nulls_independent(current):
    out = defects.inject_nulls(current, "admission_id", "billing_amount", fraction=0.05, exact=False)
    blanked = out.where("billing_amount IS NULL").count() - current.where("billing_amount IS NULL").count()
    assert 0.03 * current.count() < blanked < 0.07 * current.count()


def test_inject_sentinel(spark, sf001):
    patients = read_table(spark, sf001, "patients")
    out = defects.inject_sentinel(patients, "patient_id", "age", -1)
    assert_same_rows(out, defects.INJECT_SENTINEL_SQL, sf001)


def test_injected_defects_are_repaired(current):
    # blanked bills are refilled by the department median
    blanked = defects.inject_nulls(current, "admission_id", "billing_amount", fraction=0.1)
    from carestat.plans.cleaning import clean_admissions_from_current
    repaired = clean_admissions_from_current(blanked)
    assert repaired.where("billing_amount IS NULL AND department_id IS NOT NULL").count() == \
        current.where("department_id IS NOT NULL").join(
            department_bill_medians(blanked).where("_median_bill IS NULL"), "department_id").count()


def test_flag_smallest_matches_brute_force(spark):
    rows = [(i, (i * 7919) % 1000, i % 3) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, score long, cls int")
    out = flag_smallest(df, F.col("score"), F.floor(F.col("_class_rows") * 0.3 + 0.5), ["id"],
                        by=["cls"], flag="sel", score_bits=10)
    got = {r.id for r in out.where("sel").collect()}
    want = set()
    for c in range(3):
        members = sorted((s, i) for i, s, k in rows if k == c)
        k = int(len(members) * 0.3 + 0.5)
        want |= {i for _, i in members[:k]}
    assert got == want


def test_approx_distinct_patients(spark, sf001):
    clean = clean_admissions(read_table(spark, sf001, "admissions"))
    row = approx.approx_distinct_patients(clean).first()
    exact = clean.select("patient_id").distinct().count()
    assert abs(row.approx_total_patients - exact) <= 0.05 * exact
    assert row.total_admissions == clean.count()


def test_approx_bill_median_rank_bound(current):
    got = approx.approx_department_bill_median(current).collect()
    bills = current.where("department_id IS NOT NULL AND billing_amount IS NOT NULL")
    for r in got:
        values = sorted(x[0] for x in bills.where(F.col("department_id") == r.department_id)
                        .select("billing_amount").collect())
        n = len(values)
        assert n == r.n_bills and r.approx_median in values
        ranks = [i + 1 for i, v in enumerate(values) if v == r.approx_median]
        assert min(abs(rk - n / 2) for rk in ranks) <= 0.01 * n + 1


def test_approx_stay_quartiles(spark, sf001):
    clean = clean_admissions(read_table(spark, sf001, "admissions"))
    departments = read_table(spark, sf001, "departments")
    got = approx.approx_stay_quartiles(clean, departments).collect()
    joined = clean.where("length_of_stay IS NOT NULL").join(departments, "department_id")
    for r in got:
        values = sorted(x[0] for x in joined.where(F.col("department_name") == r.department_name)
                        .select("length_of_stay").collect())
        n = len(values)
        for p, est in ((0.25, r.approx_q1), (0.5, r.approx_median), (0.75, r.approx_q3)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(rk - p * n) for rk in ranks) <= 0.01 * n + 1
