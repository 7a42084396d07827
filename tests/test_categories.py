"""One spelling per category, and diagnoses within age groups."""

import pytest
from pyspark.sql import functions as F

from carestat.plans import categories, reports
from carestat.plans.cleaning import CleanTables
from carestat.sources import store
from carestat.sources.tables import read_raw_tables, read_table
from tests.conftest import assert_same_rows


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_spellings_and_second_run(spark, request, data, tmp_path):
    folder, out = request.getfixturevalue(data), str(tmp_path / "categories")
    patients, admissions = read_table(spark, folder, "patients"), read_table(spark, folder, "admissions")
    found = categories.harmonize_categories(admissions, patients, out)
    assert_same_rows(found, categories.CATEGORY_SPELLINGS_SQL, folder)
    written = store.current_folder(spark, out)
    again = categories.harmonize_categories(spark.read.parquet(f"{written}/admissions"),
                                            spark.read.parquet(f"{written}/patients"), str(tmp_path / "again"))
    assert again.where("stored_value <> canonical_value").isEmpty()
    assert again.agg(F.sum("row_count")).first() == found.agg(F.sum("row_count")).first()
    assert spark.read.parquet(f"{written}/patients").count() == patients.count()


def test_white_space_ties_and_nulls(spark):
    values = [" Oslo", "Oslo", "oslo ", "oslo", "OSLO", "os lo", "", " ", None, "Ås", "ås　", "None", "None"]
    patients = spark.createDataFrame([(v, "x") for v in values], "city string, gender string")
    found = {r.stored_value: r.canonical_value for r in categories.category_spellings(patients, "patients").collect()
             if r.column_name == "city"}
    # two rows each for Oslo and oslo: the smaller by code point wins
    assert found == {" Oslo": "Oslo", "Oslo": "Oslo", "oslo ": "Oslo", "oslo": "Oslo", "OSLO": "Oslo", "os lo": "os lo",
                     "": "", " ": "", "Ås": "Ås", "ås　": "Ås", "None": "None"}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_diagnoses_by_age_group(spark, request, data):
    folder = request.getfixturevalue(data)
    found = reports.diagnoses_by_age_group(CleanTables.from_raw(read_raw_tables(spark, folder)))
    assert_same_rows(found, reports.DIAGNOSES_BY_AGE_GROUP_SQL, folder)
    assert all(r.total == pytest.approx(1) for r in found.groupBy("age_group").agg(F.sum("share").alias("total")).collect())
