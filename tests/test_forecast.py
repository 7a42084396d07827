"""Forecasts of daily admissions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carestat.plans import forecast
from carestat.plans.cleaning import clean_admissions
from carestat.sources.tables import read_table
from tests.conftest import normalized, sf_dir

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def admissions(spark):
    return clean_admissions(read_table(spark, sf_dir("sf0.1"), "admissions")).select("department_id", "admission_date").checkpoint()


@pytest.fixture(scope="module")
def rows(admissions):
    return forecast.forecast_admissions(admissions).collect()


def test_days_and_actual_numbers(admissions, rows):
    counts = {(r[0], r[1]): r[2] for r in admissions.groupBy("department_id", "admission_date").count().collect()}
    last = max(day for _, day in counts)
    expected = {(d, last + DAY * i): counts.get((d, last + DAY * i), 0) if i <= 0 else None
                for d in {d for d, _ in counts} for i in range(-27, 29)}
    assert len(rows) == len(expected)
    assert {(r.department_id, r.forecast_date): r.actual_admissions for r in rows} == expected
    assert all(0 <= r.lower <= r.expected_admissions <= r.upper for r in rows)


def test_better_than_repeating_the_last_week(admissions, rows):
    counts = {(r[0], r[1]): r[2] for r in admissions.groupBy("department_id", "admission_date").count().collect()}
    last = max(day for _, day in counts)
    known = [r for r in rows if r.actual_admissions is not None]
    repeated = sum(abs(r.actual_admissions - counts.get((r.department_id, last - DAY * (34 - (r.forecast_date - last + DAY * 27).days % 7)), 0))
                   for r in known)
    assert sum(abs(r.actual_admissions - r.expected_admissions) for r in known) <= 0.9 * repeated
    assert 0.7 <= sum(r.lower <= r.actual_admissions <= r.upper for r in known) / len(known) <= 0.95


def test_check_uses_no_later_admissions(admissions, rows):
    last = max(r.forecast_date for r in rows) - DAY * 28
    earlier = forecast.forecast_admissions(admissions.where(F.col("admission_date") <= last - DAY * 28))
    ahead = earlier.where(F.col("actual_admissions").isNull()).drop("actual_admissions").collect()
    check = [(r.department_id, r.forecast_date, r.expected_admissions, r.lower, r.upper) for r in rows if r.forecast_date <= last]
    assert normalized(ahead) == normalized(check)


def test_errors_by_department(spark, tmp_path):
    day = dt.date(2024, 3, 1)
    made = spark.createDataFrame([(d, day - DAY * i) for i in range(250) for d in (None, 2, 2)], "department_id long, admission_date date")
    stored = forecast.store_forecast(made, str(tmp_path / "forecast"))
    errors = {r.department_id: r for r in forecast.forecast_errors(stored).collect()}
    assert {d: (r.days, r.admissions, r.mean_absolute_error, r.share_in_range) for d, r in errors.items()} == {
        None: (28, 28, 0, 1), 2: (28, 56, 0, 1)}


def test_no_admissions(spark):
    assert forecast.forecast_admissions(spark.createDataFrame([], "department_id long, admission_date date")).count() == 0
