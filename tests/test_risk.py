"""Latent risk, hash-drawn labels and the risk-score metrics."""

import pytest

from carestat.operators.metrics import classification_report, confusion_matrix, roc_auc
from carestat.plans import risk
from carestat.plans.cleaning import clean_admissions
from carestat.sources.tables import read_raw_tables, read_table
from tests.conftest import assert_same_rows, sf_dir


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return read_raw_tables(spark, sf001)


@pytest.fixture(scope="module")
def scored(raw):
    return risk.scored_risk(raw.admissions, raw.patients, clean_admissions(raw.admissions))


def test_risk_score(raw, sf001):
    assert_same_rows(risk.risk_score(raw.admissions, raw.patients), risk.RISK_SCORE_SQL, sf001, places=12)


def test_bernoulli_label(raw, sf001):
    labels = risk.bernoulli_label(risk.risk_score(raw.admissions, raw.patients))
    assert_same_rows(labels, risk.BERNOULLI_LABEL_SQL, sf001)


def test_confusion_matrix(scored, sf001):
    assert_same_rows(risk.risk_confusion_matrix(scored), risk.RISK_SCORE_CONFUSION_MATRIX_SQL, sf001)


def test_binary_metrics(scored, sf001):
    assert_same_rows(risk.risk_binary_metrics(scored), risk.RISK_SCORE_BINARY_METRICS_SQL, sf001, places=12)


def test_roc_auc(scored, sf001):
    assert_same_rows(risk.risk_roc_auc(scored), risk.RISK_SCORE_ROC_AUC_SQL, sf001, places=12)


def test_classification_report(scored, sf001):
    assert_same_rows(risk.risk_classification_report(scored),
                     risk.RISK_SCORE_CLASSIFICATION_REPORT_SQL, sf001, places=12)


def test_small_example(spark):
    rows = [(1, 0.9), (0, 0.8), (1, 0.5), (0, 0.5), (1, 0.3), (0, 0.2)]
    df = spark.createDataFrame(rows, "label int, p double")
    auc = roc_auc(df, "label", "p").collect()[0]
    assert (auc.positives, auc.negatives) == (3, 3)
    assert auc.roc_auc == pytest.approx(5.5 / 9)
    df = df.withColumn("pred", (df.p >= 0.5).cast("int"))
    cm = {(r.actual, r.predicted): r["count"] for r in confusion_matrix(df, "label", "pred").collect()}
    assert cm == {(1, 1): 2, (0, 1): 2, (1, 0): 1, (0, 0): 1}
    report = {r.label: r for r in classification_report(confusion_matrix(df, "label", "pred"),
                                                        {0: "Not Readmitted", 1: "Readmitted"}).collect()}
    assert report["Readmitted"].precision == pytest.approx(0.5)
    assert report["Readmitted"].recall == pytest.approx(2 / 3)
    assert report["accuracy"].f1_score == pytest.approx(0.5) and report["accuracy"].precision is None


def test_auc_matches_brute_force(spark):
    import random
    rng = random.Random(3)
    rows = [(rng.randint(0, 1), round(rng.random(), 2)) for _ in range(400)]
    pos = [p for lab, p in rows if lab == 1]
    neg = [p for lab, p in rows if lab == 0]
    wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
    df = spark.createDataFrame(rows, "label int, p double")
    got = roc_auc(df, "label", "p").collect()[0].roc_auc
    assert got == pytest.approx(wins / (len(pos) * len(neg)))


def test_auc_single_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.4)], "label int, p double")
    assert roc_auc(df, "label", "p").collect()[0].roc_auc is None


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_doctor_readmission_ratio(spark, name):
    folder = sf_dir(name)
    ratios = risk.doctor_readmission_ratio(read_table(spark, folder, "admissions"), read_table(spark, folder, "patients"))
    assert_same_rows(ratios, risk.DOCTOR_READMISSION_RATIO_SQL, folder)
