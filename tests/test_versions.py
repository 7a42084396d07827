"""Versions of admissions and revenue as known at month ends."""

import datetime as dt

import pytest

from carestat.plans import versions
from carestat.plans.cleaning import current_admissions
from carestat.schemas import ADMISSIONS
from carestat.sources.tables import read_table
from tests.conftest import assert_same_rows, normalized


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


@pytest.fixture(scope="module")
def feed(spark, folder):
    return read_table(spark, folder, "admissions")


@pytest.fixture(scope="module")
def stored(feed, tmp_path_factory):
    return versions.store_admission_history(feed, str(tmp_path_factory.mktemp("history")))


def test_versions(stored, folder):
    assert_same_rows(stored.select(*versions.HISTORY_COLUMNS), versions.ADMISSION_HISTORY_SQL, folder)


@pytest.mark.parametrize("moment", [dt.datetime(2020, 1, 1), dt.datetime(2023, 6, 30, 12), dt.datetime(2027, 1, 1)])
def test_admissions_as_known_at_a_moment(feed, stored, moment):
    moment = moment.replace(tzinfo=dt.timezone.utc)
    then = current_admissions(feed.where(feed.recorded_at <= moment)).drop("recorded_at")
    known = versions.admissions_as_of(stored, moment)
    assert known.columns == then.columns
    assert normalized(known.collect()) == normalized(then.collect())


def test_copies_and_reverted_changes(spark):
    def record(day, bill, status):
        return {"admission_id": 7, "patient_id": 2, "billing_amount": bill, "discharge_status": status,
                "recorded_at": dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)}

    feed = spark.createDataFrame([record(5, None, "a "), record(1, 1.0, "a"), record(1, 1.0, "a"), record(2, 1.0, "a"),
                                  record(3, None, "a"), record(6, 1.0, "a")], ADMISSIONS)
    rows = versions.admission_versions(feed).orderBy("version").collect()
    assert [(r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.changed_columns) for r in rows] == [
        (1, 1, 3, []), (2, 3, 5, ["billing_amount"]), (3, 5, 6, ["discharge_status"]),
        (4, 6, None, ["billing_amount", "discharge_status"])]


def test_revenue_development(feed, folder):
    assert_same_rows(versions.revenue_development(feed), versions.REVENUE_DEVELOPMENT_SQL, folder, places=4)
