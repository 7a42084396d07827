"""Calibration, tuning and history models on the sample tables."""

import pytest
from pyspark.sql import functions as F

from carestat.domain import LABEL
from carestat.ml import features as fx
from carestat.operators.metrics import roc_auc
from carestat.plans.cleaning import CleanTables, current_admissions
from carestat.sources.tables import read_raw_tables


@pytest.fixture(scope="module")
def raw(spark, sf001):
    return read_raw_tables(spark, sf001)


@pytest.fixture(scope="module")
def clean(raw):
    return CleanTables.from_raw(raw)


@pytest.fixture(scope="module")
def features(clean):
    return fx.build_features(clean).checkpoint()


def test_folds_are_exact_thirds(features):
    rows = features.unionByName(features.limit(500))  # repeated rows
    sizes = fx.stratified_folds(rows).groupBy(LABEL, "fold").count().collect()
    for label in (0, 1):
        counts = [r["count"] for r in sizes if r[LABEL] == label]
        assert len(counts) == 3 and max(counts) - min(counts) <= 1
        assert sum(counts) == rows.where(F.col(LABEL) == label).count()
    same = spark_rows(fx.stratified_folds(features.repartition(7))) == spark_rows(fx.stratified_folds(features))
    assert same


def spark_rows(df):
    return sorted(map(str, df.select("admission_id", "billing_amount", "fold").collect()))
