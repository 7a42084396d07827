"""Whole jobs: stored clean tables, report, chart data, dashboard refresh, ad hoc SQL."""

import pytest
from pyspark.sql import functions as F

from carestat.ml.features import BUILD_FEATURES_SQL, build_features
from carestat.plans import dashboard, jobs, reports
from carestat.plans.cleaning import CleanTables
from carestat.sources import store
from carestat.sources.tables import read_raw_tables, read_table
from tests.conftest import assert_same_rows


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return read_raw_tables(spark, sf001)


@pytest.fixture(scope="module")
def clean(raw):
    return CleanTables.from_raw(raw)


def test_load_clean_tables_and_rerun(spark, raw, tmp_path, sf001):
    out = str(tmp_path / "clean")
    first = jobs.load_clean_tables(raw, out)
    assert_same_rows(first, jobs.LOAD_CLEAN_TABLES_SQL, sf001)
    # a second run replaces the tables: same rows, nothing doubled
    second = jobs.load_clean_tables(raw, out)
    assert sorted(first.collect()) == sorted(second.collect())
    stored = jobs.read_clean_tables(spark, out)
    assert stored.admissions.count() == first.where("table_name = 'admissions'").first().row_count
    assert spark.read.parquet(f"{store.current_folder(spark, out)}/cleaning_audit").count() == 1
    # the rerun wrote new versions next to the first ones; nothing was removed
    assert store.committed_versions(spark, out) == [0, 1]


def test_stored_admissions_meet_patients_without_a_shuffle(spark, clean, tmp_path, sf001):
    out = str(tmp_path / "clean")
    jobs.store_clean_tables(clean, out)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = build_features(jobs.read_clean_tables(spark, out))
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan
        assert_same_rows(joined, BUILD_FEATURES_SQL, sf001)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_placeholder_does_not_fill_a_bucket(spark, clean, tmp_path):
    out = str(tmp_path / "clean")
    jobs.store_clean_tables(clean, out)
    stored = jobs.read_clean_tables(spark, out)
    sizes = [r["count"] for r in stored.identified.groupBy(F.input_file_name()).count().collect()]
    assert max(sizes) < 2 * sum(sizes) / len(sizes)
    assert stored.unidentified.count() == clean.admissions.where("patient_id = 1").count()


def test_bucketed_table_is_found_by_another_session(spark, clean, tmp_path):
    out = str(tmp_path / "clean")
    jobs.store_clean_tables(clean, out)
    path = f"{store.current_folder(spark, out)}/patients"
    spark.sql(f"DROP TABLE {store._bucket_table(path)}")  # as in a session that did not write it
    assert jobs.read_clean_tables(spark, out).patients.exceptAll(clean.patients).isEmpty()


def test_stopped_reload_keeps_the_earlier_tables(spark, raw, clean, tmp_path):
    out = str(tmp_path / "clean")
    jobs.load_clean_tables(raw, out)
    before = {name: getattr(jobs.read_clean_tables(spark, out), name).count() for name in jobs.CLEAN_TABLE_NAMES}
    stop = F.raise_error(F.lit("stopped for the test")).cast("long")
    fewer = CleanTables(departments=clean.departments.limit(3), doctors=clean.doctors.limit(3), patients=clean.patients.limit(3),
                        admissions=clean.admissions.withColumn("doctor_id", stop))
    with pytest.raises(Exception, match="stopped for the test"):
        jobs.store_clean_tables(fewer, out)
    assert before == {name: getattr(jobs.read_clean_tables(spark, out), name).count() for name in jobs.CLEAN_TABLE_NAMES}


def test_unfinished_table_is_refused(spark, raw, tmp_path):
    path = str(tmp_path / "partial")
    # a folder left by a stopped write has data files but no completion marker
    raw.departments.write.parquet(f"{path}/_temporary/0")
    with pytest.raises(FileNotFoundError):
        store.read_stored(spark, path)


def test_analysis_report(spark, clean, tmp_path, sf001):
    out = str(tmp_path / "report")
    summary = jobs.analysis_report(clean, out)
    assert_same_rows(summary, jobs.ANALYSIS_REPORT_SQL, sf001)
    stored = store.read_stored(spark, f"{out}/department_performance")
    revenue = [r.total_revenue for r in stored.collect()]
    assert revenue == sorted(revenue, reverse=True)  # stated order kept when written
    assert {r.query for r in summary.collect()} == set(reports.BUSINESS_QUERIES)


def test_eda_chart_datasets(clean, tmp_path, sf001):
    summary = jobs.eda_chart_datasets(clean, str(tmp_path / "charts"))
    assert_same_rows(summary, jobs.EDA_CHART_DATASETS_SQL, sf001)


@pytest.fixture(scope="module")
def scored(spark, sf001):
    """Stands for scored cases: one made-up result per case."""
    return read_table(spark, sf001, "scoring_cases").select("case_id", F.lit("invalid").alias("status"))


def test_dashboard_panels(spark, clean, scored, tmp_path, sf001):
    out = str(tmp_path / "panels")
    summary = jobs.dashboard_panels(clean, scored, out)
    assert_same_rows(summary, jobs.DASHBOARD_PANELS_SQL, sf001)
    assert {r.panel for r in summary.collect()} == {
        "kpis", "monthly_admissions", "revenue_by_department", "insurance_split", "department_summary",
        "readmission_by_department", "stay_distribution", "diagnosis_counts", "admission_age_histogram",
        "age_group_counts", "frequent_readmitters", "filter_options", "score_cases"}
    assert_same_rows(store.read_stored(spark, f"{out}/frequent_readmitters"), dashboard.FREQUENT_READMITTERS_SQL, sf001)


def test_dashboard_panels_empty_selection(clean, scored, tmp_path):
    summary = {r.panel: r.row_count for r in
               jobs.dashboard_panels(clean, scored, str(tmp_path / "empty"), department="Nowhere").collect()}
    assert len(summary) == 13 and summary["score_cases"] > 0
    assert summary["kpis"] == 1 and summary["monthly_admissions"] == 0
    assert summary["filter_options"] == 1 and summary["frequent_readmitters"] == 0


def test_adhoc_sql_and_preview(spark, clean):
    out = jobs.adhoc_sql(clean, "SELECT count(*) AS n FROM admissions a JOIN departments d "
                                "ON a.department_id = d.department_id")
    expected = clean.admissions.join(clean.departments, "department_id").count()
    assert out.first().n == expected
    preview = jobs.preview_rows(clean.admissions, 5)
    rows = preview.collect()
    assert len(rows) == 5 and len({r.admission_id for r in rows}) == 5
    assert preview.exceptAll(clean.admissions).count() == 0
