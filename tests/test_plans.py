"""Physical plans: no Python on the data path, small dimensions broadcast,
filters pushed into the scan, and skewed joins split at run time."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from carestat.plans import dashboard, jobs, reports, risk
from carestat.plans.cleaning import CleanTables, clean_admissions
from carestat.sources.tables import read_raw_tables


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return read_raw_tables(spark, sf001)


@pytest.fixture(scope="module")
def clean(raw):
    return CleanTables.from_raw(raw)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans(clean, raw):
    view = dashboard.dashboard_view(clean)
    frames = [fn(clean) for fn in reports.BUSINESS_QUERIES.values()]
    frames += [dashboard.kpis(view), dashboard.stay_distribution(view), dashboard.frequent_readmitters(
        dashboard.dashboard_view(clean, with_patients=False), clean.patients), dashboard.admission_age_histogram(view)]
    frames.append(risk.risk_score(raw.admissions, raw.patients))
    for df in frames:
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan


def test_departments_are_broadcast(clean):
    plan = plan_of(reports.department_performance(clean))
    assert re.search(r"BroadcastHashJoin \[department_id#\d+L\], \[department_id#\d+L\], Inner", plan)


def test_patients_are_reduced_before_their_rows_are_joined(clean):
    visits = dashboard.dashboard_view(clean, with_patients=False)
    plan = dashboard.frequent_readmitters(visits, clean.patients)._jdf.queryExecution().optimizedPlan().toString()
    joins = [i for i, line in enumerate(plan.splitlines()) if re.search(r"Join Inner, \(patient_id", line)]
    below = plan.splitlines()[joins[-1]:]
    assert any("Aggregate [patient_id" in line and "_visits" in line for line in below)


def test_date_filter_reaches_the_stored_scan(spark, raw, tmp_path):
    out = str(tmp_path / "clean")
    jobs.load_clean_tables(raw, out)
    stored = jobs.read_clean_tables(spark, out)
    view = dashboard.dashboard_view(stored, start=dt.date(2023, 1, 1), end=dt.date(2023, 3, 31))
    text = plan_of(view)
    assert "PushedFilters: [IsNotNull(admission_date), GreaterThanOrEqual(admission_date,2023-01-01)" in text


def test_latest_version_limits_before_the_shuffle(raw):
    plan = plan_of(clean_admissions(raw.admissions))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_hot_key_join_is_split(spark):
    # made-up rows for the test: one patient holds a third of the admissions
    admissions = spark.range(0, 300_000).select(
        F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id")).alias("patient_id"),
        F.col("id").alias("admission_id"), (F.col("id") % 97).cast("double").alias("bill"))
    patients = spark.range(0, 300_000).select(F.col("id").alias("patient_id"),
                                              (F.col("id") % 90).alias("age"))
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    old = {k: spark.conf.get(k, None) for k in conf}
    for k, v in conf.items():
        spark.conf.set(k, v)
    try:
        joined = admissions.join(patients, "patient_id")
        total = joined.agg(F.count(F.lit(1))).collect()[0][0]
        assert total == 300_000
        df = admissions.join(patients, "patient_id")
        df.collect()
        assert "skew=true" in plan_of(df)
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_medians_share_the_shuffle_of_the_rows_they_repair(spark, raw):
    whole = CleanTables.from_raw(raw, whole_rows=True)
    for table, key in ((whole.patients, "name"), (whole.admissions, "admission_id")):
        table.collect()
        plan = plan_of(table).split("Initial Plan")[0]
        assert len(re.findall(rf"[-:] Exchange hashpartitioning\({key}#", plan)) == 1
        assert "ReusedExchange" in plan
