"""Detector jobs: the prepared training table, baselines, classifiers, the
isolation forest, the reconstruction autoencoder and the model comparison."""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.ml.classification import GBTClassifier, LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.models import isolation, knn
from roomsense.models.artifacts import SavedDetector, activate, active_version, history_table, load_detector, save_detector
from roomsense.models.distributed import fit_network, predict
from roomsense.models.recurrent import Network, fit_folds, mean_difference, with_output
from roomsense.operators import evaluation as ev
from roomsense.operators import labels, scaling, splits
from roomsense.operators.information import neighbour_information
from roomsense.plans import history
from roomsense.plans.backfill import climate_backfill
from roomsense.sources.history import MEASURES, parse_history
from roomsense.session import checkpoint_root, scratch_path
from roomsense.sources.sinks import stage, table_exists, write_table
from roomsense.sources.tables import read_table

KEY = ["site", "device_number", "hour_start"]
FEATURES = ["device_temperature", "device_humidity", "climate_temperature", "climate_humidity", "hour_of_day"]
UNITS = ["degC", "fraction", "degC", "fraction", "hour"]
F_COLS = [f"f{i}" for i in range(len(FEATURES))]
SEED = 42
#: Rows of one partition where a fit passes over its rows hundreds of times.
FIT_ROWS = 1 << 15


# ---------------------------------------------------------------- training table

def training_table_with_scaler(spark: SparkSession, base_dir: str, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Filled hourly series -> five features, chronological split, train-fitted min-max, injected anomalies."""
    parsed = parse_history(read_table(spark, base_dir, "hourly_history"))
    return prepared_features(history.complete(history.resample_fill(parsed)), read_table(spark, base_dir, "sites"), seed)


def prepared_features(rows: DataFrame, sites: DataFrame, seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Complete hourly rows as scaled features with split and injected anomalies, and the fitted scaler."""
    rows = history.hour_of_day(rows, sites)
    rows = rows.select(*KEY, F.col("device_temperature").alias("f0"), (F.col("device_humidity") / 100.0).alias("f1"),
                       F.col("climate_temperature").alias("f2"), (F.col("climate_humidity") / 100.0).alias("f3"),
                       F.col("hour_of_day").cast("double").alias("f4"))
    rows = splits.chronological_split(rows, ["site", "device_number"], ["hour_start"]).drop("position")
    rows = stage(rows, "feature-rows")  # the scaler, the ranks behind the anomalies and the result all read them
    stats = scaling.fit_minmax(rows.where(F.col("split") == "train"), F_COLS)
    scaled = scaling.apply_minmax(rows, stats, F_COLS)
    labelled = labels.inject_anomalies(scaled, KEY, "f0", 0.1, 5.0, 2.0, seed)
    table = labelled.select(*KEY, F.array(*F_COLS).alias("features"), "is_anomaly", "split")
    names = F.array(*[F.lit(n) for n in FEATURES])
    units = F.array(*[F.lit(u) for u in UNITS])
    scaler = (stats.withColumn("position", F.regexp_extract("measure", r"(\d+)", 1).cast("int"))
              .select("position", F.get(names, F.col("position")).alias("feature"),
                      F.get(units, F.col("position")).alias("unit"), "min", "max"))
    return table, scaler


def training_table_build(spark: SparkSession, base_dir: str) -> DataFrame:
    return training_table_with_scaler(spark, base_dir)[0]


def write_training_table(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    table, scaler = training_table_with_scaler(spark, base_dir)
    write_table(table, f"{out_dir}/training_table")
    write_table(scaler.orderBy("position"), f"{out_dir}/scaler")


def comparison_split(table: DataFrame, seed: int = SEED) -> DataFrame:
    """Stratified 80/20 split by is_anomaly, stored as ``part`` ('train'/'test')."""
    return splits.stratified_split(table.drop("split"), KEY, "is_anomaly", 0.2, seed).withColumnRenamed("split", "part")


def _vec(df: DataFrame) -> DataFrame:
    return df.withColumn("v", array_to_vector("features")).withColumn("label", F.col("is_anomaly").cast("double"))


def _prob1(col="probability"):
    return vector_to_array(F.col(col))[1]


# ---------------------------------------------------------------- linear baseline

def linear_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """OLS of device temperature on climate and humidity, fitted on the random-split train rows."""
    rows = splits.random_split(history.complete_rows(spark, base_dir), history.ROW_KEY, 0.2, SEED)
    rows = rows.withColumn("v", array_to_vector(F.array("climate_temperature", "climate_humidity",
                                                         "device_humidity"))).persist()
    model = LinearRegression(featuresCol="v", labelCol="device_temperature", solver="normal", regParam=0.0,
                             standardization=False, fitIntercept=True).fit(rows.where(F.col("split") == "train"))
    test = model.transform(rows.where(F.col("split") == "test"))
    residual = F.abs(F.col("device_temperature") - F.col("prediction"))
    return test.select(*history.ROW_KEY, "device_temperature", "prediction", residual.alias("residual"),
                       (residual > 1.0).alias("is_anomaly"), "climate_temperature", "climate_humidity",
                       "device_humidity")


def linear_baseline_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return linear_baseline(spark, base_dir).select(*history.ROW_KEY, "device_temperature", "prediction",
                                                   "residual", "is_anomaly")


def write_baseline_anomalies(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    rows = linear_baseline(spark, base_dir).where("is_anomaly")
    write_table(rows.select("climate_temperature", "climate_humidity", "device_humidity"), out_dir, "csv")


def regression_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    r = linear_baseline_outliers(spark, base_dir)
    err = F.col("device_temperature") - F.col("prediction")
    agg = r.agg(F.count(F.lit(1)).alias("n"), F.avg("residual").alias("mae"), F.avg(err * err).alias("mse"),
                F.var_pop("device_temperature").alias("_v"))
    return agg.select("n", "mae", "mse", F.sqrt("mse").alias("rmse"),
                      F.when(F.col("_v") > 0, 1 - F.col("mse") / F.col("_v")).alias("r2"))


# ---------------------------------------------------------------- supervised on history rows

def _labelled_features(spark, base_dir) -> DataFrame:
    fv = history.feature_vectors(spark, base_dir)
    lab = history.sigma_labels(spark, base_dir).select(*history.ROW_KEY, "is_anomaly")
    return fv.join(lab, history.ROW_KEY)


def logistic_detector(spark: SparkSession, base_dir: str) -> DataFrame:
    """L2 logistic regression: minimizes 0.5 |w|^2 + sum of log losses (intercept unpenalized).

    MLlib averages the loss over n rows, so its ``regParam`` is 1 / n for the same minimum.
    """
    rows = _vec(_labelled_features(spark, base_dir)).persist()
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("is_anomaly").alias("pos")).first()
    n, pos = counts["n"], counts["pos"]
    if n == 0 or pos == 0 or pos == n:
        return spark.createDataFrame([], "term string, coefficient double")
    model = LogisticRegression(featuresCol="v", labelCol="label", regParam=1.0 / n, elasticNetParam=0.0,
                               standardization=False, fitIntercept=True, maxIter=1000, tol=1e-12).fit(rows)
    terms = [("intercept", float(model.intercept))] + [
        (name, float(c)) for name, c in zip(FEATURES, model.coefficients.toArray())]
    rows.unpersist()
    return spark.createDataFrame(terms, "term string, coefficient double")


def _knn_inputs(spark, base_dir):
    rows = _labelled_features(spark, base_dir)
    split = history.chronological_split(spark, base_dir).select(*history.ROW_KEY, "split")
    rows = rows.join(split, history.ROW_KEY)
    # staged once: the scaler fit, the size check and the search all read it
    wide = stage(rows.select(*history.ROW_KEY, "is_anomaly", "split", *[F.col("features")[i].alias(c)
                                                                        for i, c in enumerate(F_COLS)]), "knn-input")
    train = wide.where(F.col("split") != "test")
    stats = scaling.fit_minmax(train, F_COLS)
    scaled = scaling.apply_minmax(wide, stats, F_COLS).withColumn("features", F.array(*F_COLS))
    return scaled.where(F.col("split") != "test"), scaled.where(F.col("split") == "test")


def knn_classifier(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    train, test = _knn_inputs(spark, base_dir)
    return knn.knn_vote(spark, train, test, "features", "is_anomaly", history.ROW_KEY, k)


def approx_knn_classifier(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    train, test = _knn_inputs(spark, base_dir)
    return knn.knn_vote(spark, train, test, "features", "is_anomaly", history.ROW_KEY, k, approximate=1)


# ---------------------------------------------------------------- models on the prepared table

def _prepared(spark, base_dir) -> DataFrame:
    return comparison_split(training_table_build(spark, base_dir)).persist()


def gathered(rows: DataFrame) -> DataFrame:
    """The rows in partitions of about ``FIT_ROWS``, dealt and ordered by their keys.

    Every pass of a fit is a Spark job with one task per partition, so over
    many small partitions starting the tasks takes longer than their work.
    """
    return rows.repartition(max(1, -(-rows.count() // FIT_ROWS)), *KEY).sortWithinPartitions(*KEY)


def fit_random_forest(train: DataFrame, seed: int = SEED):
    return RandomForestClassifier(featuresCol="v", labelCol="label", numTrees=100, featureSubsetStrategy="sqrt",
                                  maxDepth=10, seed=seed).fit(_vec(train))


def fit_boosted_trees(train: DataFrame, seed: int = SEED):
    return GBTClassifier(featuresCol="v", labelCol="label", lossType="logistic", maxIter=50, maxDepth=4,
                         seed=seed).fit(_vec(gathered(train)))


def _probabilities(model, test: DataFrame) -> DataFrame:
    out = model.transform(_vec(test))
    p = _prob1()
    return out.select(*KEY, "is_anomaly", p.alias("probability"))


def random_forest_detector(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _prepared(spark, base_dir)
    scored = _probabilities(fit_random_forest(d.where(F.col("part") == "train")), d.where(F.col("part") == "test"))
    return scored.select(*KEY, "probability", (F.col("probability") >= 0.5).alias("is_anomaly_predicted"))


def boosted_trees_detector(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _prepared(spark, base_dir)
    scored = _probabilities(fit_boosted_trees(d.where(F.col("part") == "train")), d.where(F.col("part") == "test"))
    return scored.select(*KEY, "probability", (F.col("probability") >= 0.5).alias("is_anomaly_predicted"))


def isolation_scores(spark: SparkSession, prepared: DataFrame, contamination: float = 0.1) -> DataFrame:
    """Scores of every row, and the cut-off exceeded by ``contamination`` of training rows."""
    train = prepared.where(F.col("part") == "train")
    forest = isolation.fit_isolation_forest(spark, train, "features", KEY, 100, 256, SEED)
    scored = isolation.score_isolation(spark, prepared, "features", forest)
    cut = (scored.where(F.col("part") == "train")
           .agg(F.percentile_approx("score", 1 - contamination, 100000).alias("threshold")))
    threshold = cut.first()["threshold"]
    return scored.withColumn("threshold", F.lit(threshold))


def isolation_forest_detector(spark: SparkSession, base_dir: str) -> DataFrame:
    s = isolation_scores(spark, _prepared(spark, base_dir)).where(F.col("part") == "test")
    return s.select(*KEY, "score", "threshold", (F.col("score") > F.col("threshold")).alias("is_flagged"))


def rff_features(df: DataFrame, dim: int, gamma: float, components: int = 200, seed: int = SEED) -> DataFrame:
    """Random Fourier features sqrt(2/D) cos(W x + b) approximating an RBF kernel exp(-gamma |x - y|^2).

    (Rahimi and Recht, 2007.)  The projection is one matrix product per Arrow batch.
    """
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2 * gamma), size=(components, dim))
    b = rng.uniform(0, 2 * np.pi, size=components)
    scale = float(np.sqrt(2.0 / components))

    @F.pandas_udf("array<double>")
    def project(x: pd.Series) -> pd.Series:
        if len(x) == 0:
            return pd.Series([], dtype=object)
        m = np.stack([np.asarray(v, dtype=float) for v in x.to_numpy()])
        return pd.Series(list(scale * np.cos(m @ w.T + b)))

    return df.withColumn("rff", project(F.col("features")))


def rbf_svm_scores(train: DataFrame, test: DataFrame, dim: int = 5) -> DataFrame:
    """Kernel SVM approximation: random Fourier features, a linear SVM, and Platt scaling of its margin."""
    gamma = 1.0 / dim
    # Both fits pass over the training rows once per iteration; keeping the projected
    # rows runs the Python projection once instead of once per pass.
    tr = rff_features(gathered(train), dim, gamma).select(
        array_to_vector("rff").alias("v"), F.col("is_anomaly").cast("double").alias("label")) \
        .persist(StorageLevel.MEMORY_AND_DISK)
    te = rff_features(test, dim, gamma).withColumn("v", array_to_vector("rff"))
    svm = LinearSVC(featuresCol="v", labelCol="label", regParam=0.001, maxIter=200).fit(tr)
    margin = vector_to_array(F.col("rawPrediction"))[1]
    tr_m = svm.transform(tr).select(array_to_vector(F.array(margin)).alias("m"), "label") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    platt = LogisticRegression(featuresCol="m", labelCol="label", regParam=0.0).fit(tr_m)
    tr_m.unpersist()
    tr.unpersist()
    te_m = svm.transform(te).withColumn("margin", margin).withColumn("m", array_to_vector(F.array("margin")))
    return platt.transform(te_m.drop("rawPrediction", "prediction", "probability")) \
        .select(*KEY, "is_anomaly", "margin", _prob1().alias("probability"))


def rbf_svm_detector(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _prepared(spark, base_dir)
    s = rbf_svm_scores(d.where(F.col("part") == "train"), d.where(F.col("part") == "test"))
    return s.select(*KEY, "margin", "probability", (F.col("probability") >= 0.5).alias("is_anomaly_predicted"))


def model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Forest, kernel, neighbour, logistic and isolation models fitted on one split, one row each."""
    d = _prepared(spark, base_dir)
    train, test = d.where(F.col("part") == "train"), d.where(F.col("part") == "test")
    rf = _probabilities(fit_random_forest(train), test).withColumnRenamed("probability", "score")
    svm = rbf_svm_scores(train, test).withColumnRenamed("probability", "score")
    kn = knn.knn_vote(spark, train, test, "features", "is_anomaly", KEY, 5).select(
        *KEY, F.col("probability").alias("score")).join(test.select(*KEY, "is_anomaly"), KEY)
    rows = _vec(gathered(train)).persist()
    lr = LogisticRegression(featuresCol="v", labelCol="label", regParam=1.0 / max(rows.count(), 1), standardization=False,
                            maxIter=200).fit(rows)
    rows.unpersist()
    lo = lr.transform(_vec(test)).select(*KEY, "is_anomaly", _prob1().alias("score"))
    iso = isolation_scores(spark, d).where(F.col("part") == "test")
    parts = [scored.select(F.lit(model).alias("model"), "score", threshold.cast("double").alias("threshold"), F.col("is_anomaly").cast("int").alias("label"))
             for model, scored, threshold in (("random_forest", rf, F.lit(0.5)), ("rbf_svm", svm, F.lit(0.5)), ("knn_5", kn, F.lit(0.5)),
                                              ("logistic", lo, F.lit(0.5)), ("isolation_forest", iso, F.col("threshold")))]
    # staged once: counts and curves both read the scores, and no model scores its rows twice
    scores = stage(reduce(DataFrame.unionByName, parts), "comparison-scores")
    d.unpersist()
    counts = ev.confusion(scores, ["model", "threshold"], F.col("threshold"))
    auc = ev.roc_auc(ev.score_points(scores, ["model"]), ["model"]).select("model", "auc")
    p, r, f1 = ev.prf(*(F.col(c).cast("double") for c in ("tp", "fp", "fn")))
    return counts.join(auc, "model").select("model", "threshold", p.alias("precision"), r.alias("recall"), f1.alias("f1"), "auc",
                                            "tp", "fp", "fn", "tn")


def write_model_comparison(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    write_table(model_comparison(spark, base_dir).orderBy("model"), out_dir, "csv")


# ---------------------------------------------------------------- autoencoder

# Deployed shape: a one-step recurrent encoder (64 and 32 units) and decoder (32 and 16 units), to which one output per feature is added.
AUTOENCODER = [("lstm", 64, "relu"), ("dropout", 0.2), ("lstm", 32, "relu"), ("lstm", 32, "relu"), ("dropout", 0.2), ("lstm", 16, "relu"), ("last",)]


@dataclass
class DetectorRun:
    """A trained autoencoder, and what its training gave."""

    network: Network
    threshold: float
    history: DataFrame
    held_out: DataFrame  # scores of each fold's rows by the network that did not learn from them


def _reconstructed(rows: DataFrame, net: Network) -> DataFrame:
    return with_output(rows, "features", net, "recon").withColumn("score", mean_difference("features", "recon")).drop("recon")


def fit_detector(table: DataFrame, folds: int = 5, steps: int = 100) -> DetectorRun:
    """Fit the autoencoder to the 'train' rows of ``table`` fold by fold.

    The threshold is the mean over folds of the swept threshold that does best
    on the held-out rows.  The network of the fold with the lowest validation
    error is the one to deploy.  Its outputs stay within the scaled range of the
    training rows, so it cannot learn to reproduce the anomalies among them.
    """
    spark = table.sparkSession
    train = stage(splits.assign_folds(table.where(F.col("split") == "train"), KEY, folds, SEED), "detector-folds")
    width = len(table.select("features").first()[0])
    samples = train.select(*KEY, "fold", F.col("features").alias("x"), F.col("features").alias("y"))
    fitted = fit_folds(samples, Network([*AUTOENCODER, ("dense", width, "sigmoid")], width), list(range(folds)), KEY, 20, 0.0005, 64, 3, SEED)
    held = reduce(DataFrame.unionByName, [_reconstructed(train.where(F.col("fold") == f), net) for f, net in fitted.items()])
    held = stage(held.select(*KEY, "fold", "is_anomaly", "score"), "held-out-scores")
    sweep = ev.threshold_sweep(held.withColumn("label", F.col("is_anomaly").cast("int")), ["fold"], steps)
    thresholds = [r.threshold for r in ev.best_threshold(sweep, ["fold"]).collect()]
    best = min(fitted.values(), key=lambda net: min(h[2] if h[2] is not None else h[1] for h in net.history))
    return DetectorRun(best, sum(thresholds) / max(len(thresholds), 1), history_table(spark, fitted), held)


def detector_scores(rows: DataFrame, net: Network, threshold: float) -> DataFrame:
    """Score and flag of every row."""
    return _reconstructed(rows, net).select(*KEY, "is_anomaly", "score", F.lit(threshold).alias("threshold"), (F.col("score") >= threshold).alias("is_flagged"))


def train_and_save_autoencoder(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Fit the autoencoder on the stored history and save it with its scaler, metric, threshold, history and held-out scores.

    Returns the prepared training table.
    """
    table, scaler = training_table_with_scaler(spark, base_dir)
    table = stage(table, "training-table")
    run = fit_detector(table)
    run.held_out.write.mode("overwrite").parquet(f"{path}/heldout_scores")
    save_detector(spark, path, run.network, scaler, run.history, "mse", run.threshold)
    return table


def autoencoder_detector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test rows scored and flagged by the autoencoder that this job trains and saves."""
    path = scratch_path(spark, "autoencoder")
    table = train_and_save_autoencoder(spark, base_dir, path)
    saved = load_detector(spark, path)
    return detector_scores(table.where(F.col("split") == "test"), saved.network, saved.threshold)


def autoencoder_training_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Errors per fold and epoch that the detector's training stored with the model."""
    path = scratch_path(spark, "autoencoder")
    train_and_save_autoencoder(spark, base_dir, path)
    return spark.read.parquet(f"{path}/history")


def saved_autoencoder(spark: SparkSession, base_dir: str) -> SavedDetector:
    """The autoencoder trained on ``base_dir``'s history, from the model store under the checkpoint root."""
    key = hashlib.sha1(base_dir.rstrip("/").encode()).hexdigest()[:12]
    path = f"{checkpoint_root(spark)}/models/autoencoder-{key}"
    if not table_exists(spark, f"{path}/meta/_SUCCESS"):
        train_and_save_autoencoder(spark, base_dir, path)
    return load_detector(spark, path)


def save_version(spark: SparkSession, store: str, run: DetectorRun, scaler: DataFrame) -> str:
    """Add a trained detector to a model store, without making it active; returns its version."""
    version = uuid.uuid4().hex[:12]
    save_detector(spark, f"{store}/versions/{version}", run.network, scaler, run.history, "mse", run.threshold)
    return version


def _rescaled(rows: DataFrame, old: SavedDetector, new: SavedDetector) -> DataFrame:
    """Features scaled for ``old``, turned back to their units and scaled for ``new``."""
    limits = [float(x) for x in (*old.divisor, *old.low, *new.low, *new.divisor)]
    n = len(old.low)
    return rows.withColumn("features", F.array(*[(F.col("features")[i] * limits[i] + limits[n + i] - limits[2 * n + i]) / limits[3 * n + i] for i in range(n)]))


def retrain_detector(hourly: DataFrame, sites: DataFrame, store: str) -> DataFrame:
    """Train a detector on complete hourly rows and let it replace the store's active one if it ranks anomalies better.

    Both score the same test rows, each scaled its own way.  The better area
    under the ROC curve wins, and a tie leaves the active one in place.  The
    store keeps both.  Returns one comparison row per candidate.
    """
    spark = hourly.sparkSession
    current = load_detector(spark, active_version(spark, store))
    table, scaler = prepared_features(hourly, sites)
    table = stage(table, "training-table")
    version = save_version(spark, store, fit_detector(table), scaler)
    retrained = load_detector(spark, f"{store}/versions/{version}")
    test = table.where(F.col("split") == "test")
    scores = [detector_scores(rows, model.network, model.threshold).withColumn("candidate", F.lit(name))
              for name, model, rows in (("current", current, _rescaled(test, retrained, current)), ("retrained", retrained, test))]
    labelled = stage(scores[0].unionByName(scores[1]), "candidate-scores").withColumn("label", F.col("is_anomaly").cast("int"))
    auc = ev.roc_auc(ev.score_points(labelled, ["candidate"]), ["candidate"]).select("candidate", "auc")
    found = {r.candidate: r.auc for r in auc.collect()}
    wins = found.get("retrained") is not None and (found["current"] is None or found["retrained"] > found["current"])
    if wins:
        activate(spark, store, version)
    counts = ev.confusion(labelled, ["candidate", "threshold"], F.col("threshold")).join(auc, "candidate")
    precision, recall, _ = ev.prf(*(F.col(c).cast("double") for c in ("tp", "fp", "fn")))
    return counts.select("candidate", F.expr("tp + fp + fn + tn").alias("n_test"), F.expr("tp + fn").alias("n_anomalies"), "threshold",
                         precision.alias("precision"), recall.alias("recall"), "auc", (F.col("candidate") == ("retrained" if wins else "current")).alias("is_active"))


def detector_retrain(spark: SparkSession, base_dir: str) -> DataFrame:
    """The detector of the stored history against one that has also seen the newly captured hours."""
    store = scratch_path(spark, "detector-store")
    table, scaler = training_table_with_scaler(spark, base_dir)
    activate(spark, store, save_version(spark, store, fit_detector(stage(table, "training-table")), scaler))
    hourly = history.complete(climate_backfill(spark, base_dir).where("hour_start is not null and device_number is not null"))
    return retrain_detector(stage(hourly, "completed-hours"), read_table(spark, base_dir, "sites"), store)


FEATURE_SETS = {"with_climate": [0, 1, 2, 3, 4], "device_only": [0, 1]}


def detector_study_scores(table: DataFrame) -> DataFrame:
    """Test scores of one autoencoder per feature set, all trained on the same rows, as ``feature_set``, ``n_features`` and the score columns."""
    parts = []
    for name, positions in FEATURE_SETS.items():
        rows = stage(table.withColumn("features", F.array(*[F.col("features")[i] for i in positions])), "study-rows")
        run = fit_detector(rows)
        scores = detector_scores(rows.where(F.col("split") == "test"), run.network, run.threshold)
        parts.append(scores.select(F.lit(name).alias("feature_set"), F.lit(len(positions)).alias("n_features"), "*"))
    return stage(reduce(DataFrame.unionByName, parts), "study-scores")


def detector_study(scores: DataFrame) -> DataFrame:
    """One comparison row per feature set."""
    key = ["feature_set", "n_features", "threshold"]
    labelled = scores.withColumn("label", F.col("is_anomaly").cast("int"))
    counts = ev.confusion(labelled, key, F.col("threshold"))
    auc = ev.roc_auc(ev.score_points(labelled, ["feature_set"]), ["feature_set"]).select("feature_set", "auc")
    precision, recall, f1 = ev.prf(*(F.col(c).cast("double") for c in ("tp", "fp", "fn")))
    return counts.join(auc, "feature_set").select(*["feature_set", "n_features", "threshold"], precision.alias("precision"), recall.alias("recall"), f1.alias("f1"),
                                                  "auc", "tp", "fp", "fn", "tn")


def detector_climate_study(spark: SparkSession, base_dir: str) -> DataFrame:
    """Do outdoor climate and hour of day help the autoencoder find anomalies, against device measures alone?"""
    return detector_study(detector_study_scores(training_table_build(spark, base_dir)))


def write_detector_climate_study(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Store the comparison as CSV in ``<out_dir>/comparison``, and a paired t-test of both sets' test scores in ``<out_dir>/t_test``."""
    scores = detector_study_scores(training_table_build(spark, base_dir))
    detector_study(scores).coalesce(1).write.option("header", True).csv(f"{out_dir}/comparison")
    with_climate, device_only = (scores.where(F.col("feature_set") == name).select(*KEY, F.col("score").alias(name)) for name in FEATURE_SETS)
    difference = F.col("with_climate") - F.col("device_only")
    pairs = with_climate.join(device_only, KEY).agg(F.lit("with_climate").alias("model_a"), F.lit("device_only").alias("model_b"), F.count("*").alias("n"),
                                                    F.avg(difference).alias("mean_difference"), F.var_samp(difference).alias("variance"))
    ev.paired_t(pairs).write.parquet(f"{out_dir}/t_test")


def threshold_calibration(spark: SparkSession, base_dir: str, tolerance: float = 5.0) -> DataFrame:
    """Loss of the saved autoencoder as device temperature moves -10..+10 around base rows.

    Base rows: the last feature row of each series plus the fixed row (25, 0.5, 25, 0.5, 12).
    ``tolerance_threshold`` is the greatest loss among offsets within +/- ``tolerance``.
    """
    model = saved_autoencoder(spark, base_dir)
    rows = history.hour_of_day(history.complete_rows(spark, base_dir), read_table(spark, base_dir, "sites"))
    last = (rows.groupBy("site", "device_number")
            .agg(F.max_by(F.struct(*[F.col(c) for c in ("device_temperature", "device_humidity",
                                                          "climate_temperature", "climate_humidity",
                                                          "hour_of_day")]), "hour_start").alias("r"))
            .select(F.concat_ws("/", "site", F.col("device_number").cast("string")).alias("base_id"),
                    F.col("r.device_temperature").alias("t"), (F.col("r.device_humidity") / 100.0).alias("h"),
                    F.col("r.climate_temperature").alias("ct"), (F.col("r.climate_humidity") / 100.0).alias("ch"),
                    F.col("r.hour_of_day").cast("double").alias("hod")))
    fixed = spark.createDataFrame([("fixed", 25.0, 0.5, 25.0, 0.5, 12.0)], "base_id string, t double, h double, "
                                  "ct double, ch double, hod double")
    base = last.unionByName(fixed)
    grid = base.withColumn("offset", F.explode(F.sequence(F.lit(-10), F.lit(10))))
    grid = grid.withColumn("device_temperature", F.col("t") + F.col("offset"))
    lo, rng = model.low, model.divisor
    raw = [F.col("device_temperature"), F.col("h"), F.col("ct"), F.col("ch"), F.col("hod")]
    grid = grid.withColumn("x", F.array(*[(c - F.lit(float(lo[i]))) / F.lit(float(rng[i])) for i, c in enumerate(raw)]))
    rec = with_output(grid, "x", model.network, "recon")
    loss = mean_difference("x", "recon", "mae")
    out = rec.select("base_id", F.col("offset").cast("int"), "device_temperature", loss.alias("loss"))
    near = F.when(F.abs("offset") <= tolerance, F.col("loss"))
    return out.withColumn("tolerance_threshold", F.max(near).over(Window.partitionBy("base_id")))


# ---------------------------------------------------------------- regressor, ensemble, scoring, ranking

# One-step recurrent regressor: 64 then 32 relu units and a linear output.
REGRESSOR = [("lstm", 64, "relu"), ("lstm", 32, "relu"), ("dense", 1, "linear")]
# One-step recurrent classifier: 64 relu units and a sigmoid output.
CLASSIFIER = [("lstm", 64, "relu"), ("dense", 1, "sigmoid")]


def regressor_anomaly_scores(spark: SparkSession, base_dir: str, p: float = 0.95) -> DataFrame:
    """Predict scaled device temperature from the other four features; the absolute error is the score."""
    table = training_table_build(spark, base_dir).withColumn("x", F.slice("features", 2, 4)) \
        .withColumn("y", F.col("features")[0]).persist()
    net = fit_network(spark, table.where(F.col("split") == "train"), "x", "y", REGRESSOR, "mse", epochs=20,
                      lr=0.001, batch=64, seed=SEED, validation=table.where(F.col("split") == "validation"),
                      patience=3, key_cols=KEY)
    test = predict(spark, table.where(F.col("split") == "test"), "x", net.spec, net.params, "p")
    scored = test.select(*KEY, "is_anomaly", F.col("p")[0].alias("prediction"),
                         F.abs(F.col("p")[0] - F.col("y")).alias("score"))
    cut = ev.exact_percentile(scored.withColumn("g", F.lit(1)), ["g"], p).first()["threshold"]
    return scored.select(*KEY, "prediction", "score", (F.col("score") >= F.lit(cut)).alias("is_flagged"))


def sigma_ensemble_detector(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three-sigma labels on the prepared table; a recurrent classifier's probability stacked into
    a random forest and gradient-boosted trees, whose probabilities are averaged (soft vote)."""
    table = training_table_build(spark, base_dir).withColumn("t0", F.col("features")[0])
    labelled = labels.sigma_labels(table, "t0", name="sigma_label").persist()
    train = labelled.where(F.col("split") != "test")
    test = labelled.where(F.col("split") == "test")
    lab = F.col("sigma_label").cast("double")
    net = fit_network(spark, train.withColumn("y", lab), "features", "y", CLASSIFIER, "bce", epochs=20,
                      lr=0.001, batch=64, seed=SEED, key_cols=KEY)

    def stacked(df):
        p = predict(spark, df, "features", net.spec, net.params, "_p")
        return p.withColumn("lstm_probability", F.col("_p")[0]).withColumn(
            "features", F.concat("features", F.array("lstm_probability"))).drop("_p") \
            .withColumn("is_anomaly", F.col("sigma_label"))

    # kept: both fits and both scorings read the network's probabilities
    tr, te = (stacked(part).persist(StorageLevel.MEMORY_AND_DISK) for part in (train, test))
    if tr.where("sigma_label").limit(1).count() == 0:
        return te.select(*KEY, "sigma_label", "lstm_probability", F.lit(0.0).alias("forest_probability"),
                         F.lit(0.0).alias("boosted_probability"), F.lit(0.0).alias("probability"),
                         F.lit(False).alias("is_anomaly_predicted"))
    rf = _probabilities(fit_random_forest(tr), te).withColumnRenamed("probability", "forest_probability")
    gb = _probabilities(fit_boosted_trees(tr), te).withColumnRenamed("probability", "boosted_probability")
    out = te.select(*KEY, "sigma_label", "lstm_probability").join(rf.drop("is_anomaly"), KEY).join(
        gb.drop("is_anomaly"), KEY)
    prob = (F.col("forest_probability") + F.col("boosted_probability")) / 2
    return out.select(*KEY, "sigma_label", "lstm_probability", "forest_probability", "boosted_probability",
                      prob.alias("probability"), (prob >= 0.5).alias("is_anomaly_predicted"))


def score_with(model, df: DataFrame) -> DataFrame:
    """Apply any fitted MLlib model: its anomaly probability, else its margin, else its label."""
    out = model.transform(df)
    if "probability" in out.columns:
        return out.withColumn("score", _prob1()).withColumn("score_kind", F.lit("probability"))
    if "rawPrediction" in out.columns:
        return out.withColumn("score", vector_to_array(F.col("rawPrediction"))[1]).withColumn(
            "score_kind", F.lit("margin"))
    return out.withColumn("score", F.col("prediction").cast("double")).withColumn("score_kind", F.lit("label"))


def score_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the comparison's random forest, load it back, and score every row of the prepared table."""
    from pyspark.ml.classification import RandomForestClassificationModel

    d = _prepared(spark, base_dir)
    path = scratch_path(spark, "random-forest-model")
    fit_random_forest(d.where(F.col("part") == "train")).save(path)
    model = RandomForestClassificationModel.load(path)
    scored = score_with(model, _vec(d))
    return scored.select(*KEY, "part", "is_anomaly", "score", "score_kind")


def _ranked_features(information: DataFrame) -> DataFrame:
    """Names of the features at ``feature`` (a position), the most telling one first."""
    order = Window.orderBy(F.col("mutual_information").desc(), F.col("feature"))
    return information.select(F.get(F.array(*[F.lit(f) for f in FEATURES]), F.col("feature")).alias("feature"), "mutual_information",
                              F.row_number().over(order).alias("rank"))


def mutual_information_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prepared features by their mutual information (nats) with the anomaly label, from distances to three neighbours."""
    table = training_table_build(spark, base_dir)
    return _ranked_features(neighbour_information(table.select(F.col("is_anomaly").alias("label"), F.posexplode("features").alias("feature", "value"))))


def approx_mutual_information_ranking(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """As ``mutual_information_ranking``, from counts in bins: one aggregation, but blind to differences within a bin.

    Each feature is cut into ``bins`` equal-width bins over its range; the
    joint counts come from one aggregate over all features at once.
    """
    table = training_table_build(spark, base_dir)
    long = table.select("is_anomaly", F.posexplode("features").alias("pos", "value"))
    rng = long.groupBy("pos").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = F.when(F.col("hi") > F.col("lo"), (F.col("hi") - F.col("lo")) / bins).otherwise(F.lit(1.0))
    binned = long.join(F.broadcast(rng), "pos").withColumn(
        "bin", F.least(F.floor((F.col("value") - F.col("lo")) / width), F.lit(bins - 1)))
    joint = binned.groupBy("pos", "bin", "is_anomaly").agg(F.count(F.lit(1)).alias("n_bl"))
    n = joint.groupBy("pos").agg(F.sum("n_bl").alias("n"))
    nb = joint.groupBy("pos", "bin").agg(F.sum("n_bl").alias("n_b"))
    nl = joint.groupBy("pos", "is_anomaly").agg(F.sum("n_bl").alias("n_l"))
    j = joint.join(n, "pos").join(nb, ["pos", "bin"]).join(nl, ["pos", "is_anomaly"])
    term = F.col("n_bl") / F.col("n") * F.log(F.col("n_bl") * F.col("n") / (F.col("n_b") * F.col("n_l")))
    return _ranked_features(j.groupBy(F.col("pos").alias("feature")).agg(F.sum(term).alias("mutual_information")))
