"""Runnable queries: each takes a session and the folder of raw tables.

Every function reads the raw Parquet tables it needs from ``data_dir``
(``<data_dir>/<table>.parquet``), cleans them and returns the result as a
lazy DataFrame. Jobs that also store results write them under a fresh folder
in the cluster's shared checkpoint folder (see ``carestat.session``).
"""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat import domain
from carestat.ml import features as fx
from carestat.ml import calibration, explanation, roundtrip, scoring, selection, training
from carestat.operators.metrics import classification_report
from carestat.plans import (approx, categories, charts, cleaning, dashboard, defects, forecast, history, identity, jobs,
                            merge, reports, risk, sharing, versions)
from carestat.plans.cleaning import CleanTables
from carestat.schemas import ADMISSIONS
from carestat.session import brief_shuffles, job_dir, shared_dir
from carestat.sources import store
from carestat.sources.csv import csv_roundtrip
from carestat.sources.tables import read_raw_tables, read_table

log = logging.getLogger(__name__)


def _clean(spark: SparkSession, data_dir: str) -> CleanTables:
    return CleanTables.from_raw(read_raw_tables(spark, data_dir))


def _view(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.dashboard_view(_clean(spark, data_dir))


# Cleaning


def current_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.current_admissions(read_table(spark, data_dir, "admissions"))


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_patients(read_table(spark, data_dir, "patients"))


def clean_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_admissions(read_table(spark, data_dir, "admissions"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(read_table(spark, data_dir, "patients"),
                                   read_table(spark, data_dir, "admissions"))


def validate_admission_refs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantined admissions, as stored in their own table."""
    return jobs.quarantine_admissions(read_raw_tables(spark, data_dir), job_dir(spark, "quarantine"))


# The ten business questions


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.overview(_clean(spark, data_dir))


def department_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.department_performance(_clean(spark, data_dir))


def top_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_doctors(_clean(spark, data_dir))


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_diagnoses(_clean(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.monthly_trend(_clean(spark, data_dir))


def age_group_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.age_group_burden(_clean(spark, data_dir))


def insurance_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.insurance_billing(_clean(spark, data_dir))


def high_risk_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.high_risk_patients(_clean(spark, data_dir))


def discharge_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.discharge_breakdown(_clean(spark, data_dir))


def doctor_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.doctor_workload(_clean(spark, data_dir))


# Dashboard view and panels (no filters)


def dashboard_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return _view(spark, data_dir)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.filter_options(_view(spark, data_dir))


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.kpis(_view(spark, data_dir))


def department_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.department_summary(_view(spark, data_dir))


def department_monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.department_monthly_kpis(_view(spark, data_dir))


def revenue_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.revenue_by_department(_view(spark, data_dir))


def monthly_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.monthly_admissions(_view(spark, data_dir))


def readmission_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.readmission_by_department(_view(spark, data_dir))


def stay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.stay_distribution(_view(spark, data_dir))


def insurance_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.insurance_split(_view(spark, data_dir))


def diagnosis_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.diagnosis_counts(_view(spark, data_dir))


def admission_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.admission_age_histogram(_view(spark, data_dir))


def age_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.age_group_counts(_view(spark, data_dir))


def frequent_readmitters(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _clean(spark, data_dir)
    return dashboard.frequent_readmitters(dashboard.dashboard_view(t, with_patients=False), t.patients)


def patient_age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.patient_age_histogram(clean_patients(spark, data_dir))


def key_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return charts.key_stats(_clean(spark, data_dir))


def bi_flat_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the flat export as a headed CSV file set and return its rows."""
    tables = CleanTables.from_raw(read_raw_tables(spark, data_dir), whole_rows=True)
    return charts.store_bi_flat(tables, job_dir(spark, "bi_flat_export"))


def deidentified_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export under a new secret that is not kept, so the keys of two exports cannot be matched."""
    shared_dir(spark)  # make sure checkpoints have a home
    shared, left_out = sharing.export_deidentified(charts.bi_flat_export(_clean(spark, data_dir)),
                                                   job_dir(spark, "deidentified_export"), secrets.token_hex(32))
    log.info("rows left out of the export: %d", left_out)
    return shared


# Stays over time, identities and categories


def patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.patient_history(clean_admissions(spark, data_dir))


def observed_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.label_readmissions(clean_admissions(spark, data_dir), job_dir(spark, "observed_readmissions"))


def readmission_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.readmission_curve(clean_admissions(spark, data_dir))


def admission_history(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = versions.store_admission_history(read_table(spark, data_dir, "admissions"), job_dir(spark, "admission_history"))
    return stored.select(*versions.HISTORY_COLUMNS)


def revenue_development(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.revenue_development(read_table(spark, data_dir, "admissions"))


def forecast_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    shared_dir(spark)  # make sure checkpoints have a home
    return forecast.store_forecast(clean_admissions(spark, data_dir), job_dir(spark, "forecast"))


def department_census(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.department_census(clean_admissions(spark, data_dir))


def diagnoses_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.diagnoses_by_age_group(_clean(spark, data_dir))


def resolve_patient_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.resolve_patient_identities(read_table(spark, data_dir, "patients"),
                                               read_table(spark, data_dir, "admissions"), job_dir(spark, "identities"))


def harmonize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.harmonize_categories(read_table(spark, data_dir, "admissions"),
                                           read_table(spark, data_dir, "patients"), job_dir(spark, "categories"))


# Latent risk and its metrics


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_score(read_table(spark, data_dir, "admissions"), read_table(spark, data_dir, "patients"))


def bernoulli_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.bernoulli_label(risk_score(spark, data_dir))


def doctor_readmission_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.doctor_readmission_ratio(read_table(spark, data_dir, "admissions"), read_table(spark, data_dir, "patients"))


def _scored_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    admissions = read_table(spark, data_dir, "admissions")
    return risk.scored_risk(admissions, read_table(spark, data_dir, "patients"),
                            cleaning.clean_admissions(admissions))


def risk_score_binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_binary_metrics(_scored_risk(spark, data_dir))


def risk_score_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_roc_auc(_scored_risk(spark, data_dir))


def risk_score_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_confusion_matrix(_scored_risk(spark, data_dir))


def risk_score_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.risk_classification_report(_scored_risk(spark, data_dir))


# Readmission models


def _run(spark: SparkSession, data_dir: str):
    content = tuple(read_table(spark, data_dir, name).select(F.xxhash64("*").cast("decimal(38,0)").alias("h"))
                    .agg(F.count("*"), F.sum("h")).first() for name in ("departments", "patients", "admissions"))
    return training.training_run(_clean(spark, data_dir), (spark.sparkContext.applicationId, content))


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.build_features(_clean(spark, data_dir))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.category_codes(build_features(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.class_balance(build_features(spark, data_dir))


def _stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table, computed once for jobs that read it several times."""
    shared_dir(spark)  # make sure checkpoints have a home
    with brief_shuffles(spark):
        return build_features(spark, data_dir).checkpoint()


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.stratified_split(_stored_features(spark, data_dir))


def _train_rows(features: DataFrame) -> DataFrame:
    split = fx.stratified_split(features)
    return split.where(F.col("split") == "train").drop("split")


def feature_scaling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _stored_features(spark, data_dir)
    codes = fx.category_codes(features).checkpoint()
    return fx.scaling_stats(fx.encode(_train_rows(features), codes))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.balanced_weights(_train_rows(_stored_features(spark, data_dir)))


def logistic_regression_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).scores[domain.LOGISTIC_REGRESSION]


def decision_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).scores[domain.DECISION_TREE]


def random_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).scores[domain.RANDOM_FOREST]


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return _run(spark, data_dir).comparison


def model_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.model_metrics_long(_run(spark, data_dir).comparison)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.feature_importance(_run(spark, data_dir))


def best_model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.best_model_confusion_matrix(_run(spark, data_dir))


def best_model_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    cm = training.best_model_confusion_matrix(_run(spark, data_dir)).drop("model")
    return classification_report(cm, domain.CLASS_NAMES)


def _saved_bundle(spark: SparkSession, data_dir: str) -> str:
    path = job_dir(spark, "model_bundle")
    scoring.save_bundle(_run(spark, data_dir), path)
    return path


def model_bundle_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _run(spark, data_dir)
    return roundtrip.bundle_roundtrip(run, _saved_bundle(spark, data_dir))


def score_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle = scoring.load_bundle(spark, _saved_bundle(spark, data_dir))
    return scoring.score_cases(bundle, read_table(spark, data_dir, "scoring_cases"),
                               read_table(spark, data_dir, "departments"))


def explain_case_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle = scoring.load_bundle(spark, _saved_bundle(spark, data_dir))
    return explanation.explain_case_scores(bundle, read_table(spark, data_dir, "scoring_cases"),
                                           read_table(spark, data_dir, "departments"), _run(spark, data_dir).features)


def batch_score_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    bundle = scoring.load_bundle(spark, _saved_bundle(spark, data_dir))
    out = job_dir(spark, "batch_scores")
    store.replace_table(scoring.batch_score(bundle, _run(spark, data_dir).features), out)
    return store.read_stored(spark, out)


def calibrate_readmission_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return calibration.calibrate_readmission_model(_run(spark, data_dir), job_dir(spark, "model_bundle"))


def tune_readmission_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.tune_readmission_models(_stored_features(spark, data_dir), job_dir(spark, "tuned_model"))


def train_history_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.train_history_models(_stored_features(spark, data_dir), patient_history(spark, data_dir),
                                          current_admissions(spark, data_dir), job_dir(spark, "history_model"))


# Feeds, stored tables and whole jobs


def admissions_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.merge_upsert(spark, read_table(spark, data_dir, "admissions"), merge.DEFAULT_CUTOFF,
                              job_dir(spark, "admissions_current"))


def csv_ingest_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_roundtrip(read_table(spark, data_dir, "admissions"), job_dir(spark, "admissions_csv"), ADMISSIONS)


def load_clean_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.load_clean_tables(read_raw_tables(spark, data_dir), job_dir(spark, "clean_tables"))


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = job_dir(spark, "clean_tables")
    jobs.load_clean_tables(read_raw_tables(spark, data_dir), tables)
    return jobs.analysis_report(jobs.read_clean_tables(spark, tables), job_dir(spark, "analysis_report"))


def eda_chart_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.eda_chart_datasets(_clean(spark, data_dir), job_dir(spark, "eda_charts"))


def dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.dashboard_panels(_clean(spark, data_dir), score_cases(spark, data_dir),
                                 job_dir(spark, "dashboard_panels"))


def adhoc_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the clean tables, then run SQL text over the stored ones."""
    root = job_dir(spark, "adhoc_sql")
    jobs.store_clean_tables(_clean(spark, data_dir), root)
    return jobs.adhoc_sql(jobs.read_clean_tables(spark, root), jobs.EXAMPLE_ADHOC_SQL)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.preview_rows(clean_admissions(spark, data_dir))


# Defect injection and approximate aggregates


def inject_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return defects.inject_duplicates(current_admissions(spark, data_dir), "admission_id")


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return defects.inject_nulls(current_admissions(spark, data_dir), "admission_id", "billing_amount")


def inject_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    return defects.inject_sentinel(read_table(spark, data_dir, "patients"), "patient_id", "age", -1)


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_patients(clean_admissions(spark, data_dir))


def approx_department_bill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_department_bill_median(current_admissions(spark, data_dir))


def approx_stay_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_stay_quartiles(clean_admissions(spark, data_dir),
                                        read_table(spark, data_dir, "departments"))


def department_bill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.department_bill_median(read_table(spark, data_dir, "admissions"))


def readmission_rate_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.readmission_rate_by_age_band(_clean(spark, data_dir))


def train_readmission_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.training_job_summary(_run(spark, data_dir), job_dir(spark, "model_bundle"))


def doctor_department_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.doctor_department_mismatch(_clean(spark, data_dir))
