"""Fitting, evaluating and comparing the three readmission models.

The training table is checkpointed to the shared folder once (cutting the
cleaning lineage, so a lost executor re-reads it instead of recomputing the
joins), the weighted training rows are persisted for the iterative fits, and
each model becomes a ``PipelineModel`` bundle: scale (logistic regression only),
assemble, predict; the text features are coded from the code table before it. The bundle is what scoring
and saving use, so the saved model applies exactly the training transforms.
A forest over many rows is grown in groups of trees, one stage of the bundle each.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carestat import domain
from carestat.domain import FEATURES, LABEL
from carestat.ml import features as fx
from carestat.operators.metrics import binary_metrics_from_confusion, confusion_matrix, roc_auc
from carestat.plans.cleaning import CleanTables
from carestat.session import brief_shuffles, job_dir, shared_dir
from carestat.sources.store import write_version

TREE_SEED = 42
FOREST_TREES = 200
FOREST_DEPTH = 8
TREE_DEPTH = 6
LOGISTIC_MAX_ITER = 1000
# Memory for node statistics per pass: more nodes of the 200 trees are split
# per pass over the data, so fewer passes are needed.
FOREST_NODE_MEMORY_MB = 1024
# While trees grow, each row's place in the sample of every tree is stored. So many rows
# times trees are grown at once, and at least LEAST_TREES, as each group passes over the rows again.
ROW_TREES = 40_000_000
LEAST_TREES = 20
# Each fit that runs stores its own copy of the rows; together these are so many rows at most.
ROWS_STORED = 6_000_000


@dataclass
class TrainingRun:
    features: DataFrame
    codes: DataFrame
    split: DataFrame
    scaling: DataFrame
    weights: DataFrame
    bundles: dict[str, PipelineModel]
    scores: dict[str, DataFrame]
    comparison: DataFrame
    winner: str


def predict(bundle: PipelineModel, codes: DataFrame, df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Add ``probability`` (of class 1, double) to rows carrying the model's features."""
    out = bundle.transform(fx.encode(df, codes, features))
    # groups of a forest have equally many trees, so their mean is that of all trees
    found = [vector_to_array(stage.getProbabilityCol()).getItem(1) for stage in classifiers(bundle)]
    return out.select(*df.columns, (reduce(Column.__add__, found) / len(found)).alias("probability"))


def classifiers(bundle: PipelineModel) -> list:
    """The fitted stages that give probabilities: one model, or the groups of a forest."""
    return [stage for stage in bundle.stages if stage.hasParam("probabilityCol")]


def _scores(bundle: PipelineModel, codes: DataFrame, test: DataFrame) -> DataFrame:
    scored = predict(bundle, codes, test.select("admission_id", *FEATURES, LABEL))
    return scored.select(
        "admission_id", F.col(LABEL).cast("int").alias(LABEL), "probability",
        (F.col("probability") > F.lit(domain.RISK_THRESHOLD)).cast("int").alias("prediction"))


def _metrics_row(name: str, scores: DataFrame) -> DataFrame:
    basic = binary_metrics_from_confusion(confusion_matrix(scores, LABEL, "prediction"))
    auc = roc_auc(scores, LABEL, "probability")
    return basic.crossJoin(auc).select(
        F.lit(name).alias("Model"),
        F.col("accuracy").alias("Accuracy"),
        F.col("precision").alias("Precision"),
        F.col("recall").alias("Recall"),
        F.col("f1").alias("F1-Score"),
        F.col("roc_auc").alias("ROC-AUC"))


@dataclass
class TrainRows:
    """Rows ready for fitting: encoded, weighted by class and persisted, with their scaling."""

    rows: DataFrame
    features: list[str]
    weights: DataFrame
    scaling: DataFrame
    scaler: SQLTransformer
    count: int


def prepare_rows(train: DataFrame, codes: DataFrame, features: Sequence[str] = FEATURES) -> TrainRows:
    """Encode the training rows; class weights and scaling come from these rows alone."""
    spark = train.sparkSession
    weights = fx.balanced_weights(train)
    encoded = fx.encode(train, codes, features)
    scaling = fx.scaling_stats(encoded, features)
    scaler = SQLTransformer(statement=fx.scale_sql([(r.feature, r.mean, r.scale) for r in scaling.collect()]))  # a row per feature
    # the fits make many passes over the rows: every core gets equally many parts, with only the columns that are used
    cores = spark.sparkContext.defaultParallelism
    parts = cores * max(1, math.ceil(train.rdd.getNumPartitions() / cores))
    rows = (encoded.join(F.broadcast(weights.select(LABEL, "weight")), on=LABEL, how="inner")
            .select(LABEL, "weight", *[f"f_{c}" for c in features])
            .repartition(parts)
            .persist(StorageLevel.MEMORY_AND_DISK))
    return TrainRows(rows, list(features), weights, scaling, scaler, rows.count())


def trees_at_once(rows: int) -> int:
    """Trees grown together on so many rows; all groups are equally large."""
    most = max(LEAST_TREES, ROW_TREES // max(rows, 1))
    return max(n for n in range(1, FOREST_TREES + 1) if FOREST_TREES % n == 0 and n <= most)


def fits_at_once(rows: int) -> int:
    """Models fitted together on so many rows; many rows keep every core busy with one."""
    return max(1, min(len(domain.MODELS), ROWS_STORED // max(rows, 1)))


def fit_forest(rows: DataFrame, count: int, max_depth: int, **columns: str) -> list[RandomForestClassificationModel]:
    """Grow the forest's trees on ``count`` assembled rows, group after group, each from its own seed."""
    trees = trees_at_once(count)
    groups = FOREST_TREES // trees
    forest = RandomForestClassifier(**columns, numTrees=trees, maxDepth=max_depth, impurity="gini", featureSubsetStrategy="sqrt",
                                    bootstrap=True, maxMemoryInMB=FOREST_NODE_MEMORY_MB, cacheNodeIds=groups == 1, seed=TREE_SEED)
    if groups == 1:
        return [forest.fit(rows)]
    return [forest.copy({forest.seed: TREE_SEED + 1_000_003 * i, forest.probabilityCol: f"probability_{i}",
                         forest.rawPredictionCol: "", forest.predictionCol: ""}).fit(rows) for i in range(groups)]


def fit_model(name: str, data: TrainRows, penalty: float = 1.0, max_depth: int | None = None) -> PipelineModel:
    """Fit one model; ``penalty`` is the factor on half the squared norm of the logistic regression."""
    common = {"featuresCol": "features", "labelCol": LABEL, "weightCol": "weight"}
    if name == domain.LOGISTIC_REGRESSION:
        assembler = VectorAssembler(inputCols=[f"z_{c}" for c in data.features], outputCol="features")
        # the solver averages the loss over the rows
        solver = LogisticRegression(**common, maxIter=LOGISTIC_MAX_ITER, regParam=penalty / max(data.count, 1),
                                    elasticNetParam=0.0, standardization=False, fitIntercept=True)
        return PipelineModel(stages=[data.scaler, assembler, solver.fit(assembler.transform(data.scaler.transform(data.rows)))])
    assembler = VectorAssembler(inputCols=[f"f_{c}" for c in data.features], outputCol="features")
    rows = assembler.transform(data.rows)
    if name == domain.DECISION_TREE:
        solver = DecisionTreeClassifier(**common, maxDepth=max_depth or TREE_DEPTH, impurity="gini", seed=TREE_SEED)
        return PipelineModel(stages=[assembler, solver.fit(rows)])
    return PipelineModel(stages=[assembler, *fit_forest(rows, data.count, max_depth or FOREST_DEPTH, **common)])


def train_readmission_models(t: CleanTables) -> TrainingRun:
    """Build the training table, split it, fit the three models and compare them."""
    spark: SparkSession = t.admissions.sparkSession
    shared_dir(spark)  # make sure checkpoints have a home
    with brief_shuffles(spark):
        features = fx.build_features(t).checkpoint(eager=True)
        split = fx.stratified_split(features).checkpoint(eager=True)
    # codes are fitted on every row of the training table, before the split is used
    codes = fx.category_codes(split.drop("split")).checkpoint(eager=True)

    test = split.where(F.col("split") == "test").drop("split")
    data = prepare_rows(split.where(F.col("split") == "train").drop("split"), codes)
    # The three fits are independent Spark jobs; submitting them together lets
    # their stages share the executors instead of waiting for one another.
    with ThreadPoolExecutor(max_workers=fits_at_once(data.count)) as pool:
        bundles = dict(zip(domain.MODELS, pool.map(lambda name: fit_model(name, data), domain.MODELS)))
    data.rows.unpersist()
    # stored, not cached: the scores are read again for as long as the run is used
    scored = job_dir(spark, "test-scores")

    def score(name: str) -> DataFrame:
        rows = _scores(bundles[name], codes, test)
        return spark.read.schema(rows.schema).parquet(write_version(rows, f"{scored}/{domain.MODELS.index(name)}", 0))

    with ThreadPoolExecutor(max_workers=3) as pool:
        scores = dict(zip(domain.MODELS, pool.map(score, domain.MODELS)))
        metric_rows = list(pool.map(lambda item: _metrics_row(*item).first(), scores.items()))
    schema = _metrics_row(domain.LOGISTIC_REGRESSION, scores[domain.LOGISTIC_REGRESSION]).schema
    ranked = sorted(metric_rows, key=lambda r: (r["ROC-AUC"] is None, -(r["ROC-AUC"] or 0.0), r["Model"]))
    comparison = spark.createDataFrame(ranked, schema)  # three rows
    winner = ranked[0]["Model"]
    return TrainingRun(features=features, codes=codes, split=split, scaling=data.scaling, weights=data.weights,
                       bundles=bundles, scores=scores, comparison=comparison, winner=winner)


_RUNS: dict[tuple, TrainingRun] = {}


def training_run(t: CleanTables, key: tuple) -> TrainingRun:
    """Fit once per key, which names the session and the content of the input tables."""
    if key not in _RUNS:
        _RUNS[key] = train_readmission_models(t)
    return _RUNS[key]


def model_metrics_long(comparison: DataFrame) -> DataFrame:
    """One row per (Model, Metric) with its Score."""
    return comparison.unpivot("Model", domain.METRIC_NAMES, "Metric", "Score")


def feature_importance(run: TrainingRun) -> DataFrame:
    """Normalised impurity importances of the forest's nine features, largest first."""
    groups = [group.featureImportances.toArray() for group in classifiers(run.bundles[domain.RANDOM_FOREST])]
    split = [values for values in groups if values.any()] or groups  # trees without a split tell nothing
    values = (sum(split) / len(split)).tolist()
    spark = run.features.sparkSession
    df = spark.createDataFrame([(f, float(v)) for f, v in zip(FEATURES, values)],
                               "feature string, importance double")
    return df.orderBy(F.col("importance").desc(), F.col("feature"))


def best_model_confusion_matrix(run: TrainingRun) -> DataFrame:
    cm = confusion_matrix(run.scores[run.winner], LABEL, "prediction")
    return cm.select(F.lit(run.winner).alias("model"), "actual", "predicted", "count")
