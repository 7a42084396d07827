"""Training table, split, weights, models, bundle round trip, scoring and its explanation."""

import dataclasses
import time
from pathlib import Path
from statistics import median

import pytest
from pyspark.sql import functions as F

from carestat import domain, entrypoints
from carestat.ml import features as fx
from carestat.ml import  training
from carestat.plans.cleaning import CleanTables
from carestat.sources.tables import read_raw_tables
from tests.conftest import assert_same_rows

LABEL = domain.LABEL


@pytest.fixture(scope="module")
def clean(spark, sf001):
    return CleanTables.from_raw(read_raw_tables(spark, sf001))


@pytest.fixture(scope="module")
def feats(clean):
    return fx.build_features(clean)


@pytest.fixture(scope="module")
def run(clean):
    return training.train_readmission_models(clean)


def test_build_features(feats, sf001):
    assert_same_rows(feats, fx.BUILD_FEATURES_SQL, sf001)


def test_category_codes(feats, sf001):
    assert_same_rows(fx.category_codes(feats), fx.CATEGORY_CODES_SQL, sf001)


def test_class_balance(feats, sf001):
    assert_same_rows(fx.class_balance(feats), fx.CLASS_BALANCE_SQL, sf001, places=12)


def test_balanced_weights(feats, sf001):
    train = fx.stratified_split(feats).where(F.col("split") == "train")
    assert_same_rows(fx.balanced_weights(train), fx.BALANCED_WEIGHTS_SQL, sf001, places=12)


def test_split_is_exact_and_stable(spark, feats):
    split = fx.stratified_split(feats)
    counts = {(r[LABEL], r.split): r["count"] for r in split.groupBy(LABEL, "split").count().collect()}
    for label in (0, 1):
        n = counts.get((label, "train"), 0) + counts.get((label, "test"), 0)
        assert counts.get((label, "test"), 0) == (2 * n + 5) // 10
    assert split.count() == feats.count()
    # the same rows in another partitioning give the same split
    again = fx.stratified_split(feats.repartition(3, "billing_amount"))
    assert split.exceptAll(again).count() == 0


def test_split_handles_duplicate_rows(spark):
    rows = [(1, 50.0, 3, 100.0, 1, 1, 0, "Male", "Private", "Discharged", 1)] * 7 + \
           [(2, 40.0, 2, 200.0, 2, 2, 1, "Female", "None", "Deceased", 0)] * 3
    df = spark.createDataFrame(rows, "admission_id long, age double, length_of_stay int, billing_amount double, "
                                     "department_id long, admission_month int, is_emergency int, gender string, "
                                     "insurance_type string, discharge_status string, readmitted_within_30_days int")
    split = fx.stratified_split(df)
    tests = {r[LABEL]: r["count"] for r in split.where("split = 'test'").groupBy(LABEL).count().collect()}
    assert tests == {1: 1, 0: 1}  # round(1.4) = 1 and round(0.6) = 1


def test_models_reach_floors(run):
    auc = {r.Model: r["ROC-AUC"] for r in run.comparison.collect()}
    assert auc[domain.LOGISTIC_REGRESSION] >= 0.65
    assert auc[domain.DECISION_TREE] >= 0.60
    assert auc[domain.RANDOM_FOREST] >= 0.65
    assert run.winner == run.comparison.first().Model


def test_scores_are_probabilities(run):
    for scores in run.scores.values():
        bad = scores.where((F.col("probability") < 0) | (F.col("probability") > 1)
                           | (F.col("prediction") != (F.col("probability") > 0.5).cast("int"))).count()
        assert bad == 0


def test_feature_importance(run):
    rows = training.feature_importance(run).collect()
    assert sorted(r.feature for r in rows) == sorted(domain.FEATURES)
    assert sum(r.importance for r in rows) == pytest.approx(1.0)
    assert all(r.importance >= 0 for r in rows)


def test_metrics_long(run):
    long = training.model_metrics_long(run.comparison)
    assert long.count() == 15
    wide = {r.Model: r for r in run.comparison.collect()}
    for r in long.collect():
        assert r.Score == wide[r.Model][r.Metric]


def test_scaling_values_by_hand(spark):
    rows = [(20.0, 4, "Female"), (40.0, 4, "Male"), (60.0, 4, "Female"), (80.0, 4, "Male")]
    df = spark.createDataFrame(rows, "age double, length_of_stay int, gender string").selectExpr(
        "*", "500.0D billing_amount", "1L department_id", "1 admission_month", "0 is_emergency",
        "'None' insurance_type", "'Discharged' discharge_status")
    stats = {r.feature: (r.mean, round(r["std"], 6), round(r.scale, 6))
             for r in fx.scaling_stats(fx.encode(df, fx.category_codes(df))).collect()}
    assert stats["age"] == (50.0, 22.36068, 22.36068)  # square root of 500
    assert stats["gender"] == (0.5, 0.5, 0.5)  # codes 0 and 1
    assert stats["length_of_stay"] == (4.0, 0.0, 1.0)  # a constant is not scaled


@pytest.mark.parametrize("rows, trees", [(0, 200), (200_000, 200), (700_000, 50), (20_000_000, 20), (10**9, 20)])
def test_forest_groups_shrink_as_rows_grow(rows, trees):
    assert training.trees_at_once(rows) == trees


@pytest.mark.parametrize("rows, models", [(0, 3), (2_000_000, 3), (3_000_000, 2), (20_000_000, 1)])
def test_many_rows_are_fitted_one_model_at_a_time(rows, models):
    assert training.fits_at_once(rows) == models


def test_storing_the_training_table_leaves_no_shuffle_files(spark, tiny):
    folders = list(spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString())
    shuffled = lambda: {path.name for folder in folders for path in Path(folder).rglob("shuffle_*")}
    before = shuffled()
    stored = entrypoints._stored_features(spark, tiny)
    end = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < end:  # Spark removes them in the background
        time.sleep(0.2)
    assert not shuffled() - before
    assert stored.count() > 0


def test_prepared_rows_hold_what_models_read_in_equal_parts_for_each_core(spark, run):
    cores = spark.sparkContext.defaultParallelism
    train = run.split.where("split = 'train'").drop("split").repartition(cores + 1)
    rows = training.prepare_rows(train, run.codes).rows
    assert rows.rdd.getNumPartitions() == 2 * cores
    assert rows.columns == [domain.LABEL, "weight", *[f"f_{c}" for c in domain.FEATURES]]
    assert rows.count() == train.count()
    rows.unpersist()


def test_forest_grown_in_groups(spark, run, tmp_path, monkeypatch):
    monkeypatch.setattr(training, "ROW_TREES", 1)
    monkeypatch.setattr(training, "FOREST_TREES", 60)  # three groups
    train = run.split.where("split = 'train'").drop("split")
    data = training.prepare_rows(train, run.codes)
    model = training.fit_model(domain.RANDOM_FOREST, data, max_depth=3)
    groups = training.classifiers(model)
    assert [group.getNumTrees for group in groups] == [20, 20, 20]
    assert len({tree.toDebugString.split("\n", 1)[1] for group in groups for tree in group.trees}) > 40  # groups differ

    test = run.split.where("split = 'test'").select("admission_id", *domain.FEATURES).limit(20)
    model.write().save(str(tmp_path / "forest"))
    loaded = training.PipelineModel.load(str(tmp_path / "forest"))
    found = {r.admission_id: r.probability for r in training.predict(loaded, run.codes, test).collect()}
    assembled = training.VectorAssembler(inputCols=[f"f_{c}" for c in domain.FEATURES], outputCol="features").transform(
        fx.encode(test, run.codes)).select("admission_id", "features").collect()
    trees = [tree for group in groups for tree in group.trees]
    for r in assembled:
        assert found[r.admission_id] == pytest.approx(sum(t.predictProbability(r.features)[1] for t in trees) / 60, abs=1e-9)

    run = dataclasses.replace(run, bundles={domain.RANDOM_FOREST: model})
    assert sum(r.importance for r in training.feature_importance(run).collect()) == pytest.approx(1.0)
