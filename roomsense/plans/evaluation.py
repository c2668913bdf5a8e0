"""Evaluation jobs over stored held-out scores and training histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.operators import evaluation as ev
from roomsense.sources.tables import read_table

RUN = ev.RUN
LIVE_THRESHOLD = 0.35


def _scored(spark, base_dir) -> DataFrame:
    return ev.scored_rows(read_table(spark, base_dir, "heldout_scores"))


def confusion_counts(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """2x2 counts per model run at a fixed threshold (score >= threshold is an anomaly)."""
    return ev.confusion(_scored(spark, base_dir), RUN, threshold)


def classification_report(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    return ev.classification_report(confusion_counts(spark, base_dir, threshold), RUN)


def _points(spark, base_dir) -> DataFrame:
    return ev.score_points(_scored(spark, base_dir), RUN)


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.roc_auc(_points(spark, base_dir), RUN)


def roc_curve_points(spark: SparkSession, base_dir: str) -> DataFrame:
    pts = ev.roc_points(_points(spark, base_dir))
    return pts.select(*RUN, F.col("score").alias("threshold"), F.col("tp").cast("bigint"),
                      F.col("fp").cast("bigint"), "tpr", "fpr")


def precision_recall_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    pts = ev.pr_points(_points(spark, base_dir))
    return pts.select(*RUN, F.col("score").alias("threshold"), "precision", "recall")


def average_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.average_precision(_points(spark, base_dir), RUN)


def brier_score(spark: SparkSession, base_dir: str) -> DataFrame:
    d = _scored(spark, base_dir)
    return d.groupBy(*RUN).agg(F.count(F.lit(1)).alias("n"),
                               F.avg(F.pow(F.col("label") - F.col("score"), 2)).alias("mse"))


def threshold_sweep(spark: SparkSession, base_dir: str, steps: int = 100) -> DataFrame:
    return ev.threshold_sweep(_scored(spark, base_dir), RUN, steps)


def best_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.best_threshold(threshold_sweep(spark, base_dir), RUN)


def cv_thresholds(scored: DataFrame) -> DataFrame:
    """Per model with validation folds: mean best threshold and mean per-fold maximum precision and recall."""
    val = scored.where((F.col("split") == "validation") & F.col("fold").isNotNull())
    sweep = ev.threshold_sweep(val, RUN)
    best = ev.best_threshold(sweep, RUN)
    maxima = sweep.groupBy(*RUN).agg(F.max("precision").alias("_mp"), F.max("recall").alias("_mr"))
    per_fold = ev.join_runs(best, maxima, RUN)
    return per_fold.groupBy("model").agg(F.avg("threshold").alias("threshold"),
                                         F.avg("_mp").alias("max_precision"), F.avg("_mr").alias("max_recall"))


def cross_validated_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean best validation threshold over folds, and test counts, precision and recall at it."""
    scored = _scored(spark, base_dir)
    cv = cv_thresholds(scored)
    test = scored.where(F.col("split") == "test").join(cv.select("model", "threshold"), "model")
    counts = ev.confusion(test, ["model"], F.col("threshold"))
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    p, r, _ = ev.prf(tp, fp, fn)
    out = cv.join(counts, "model", "left").fillna(0, ["tp", "fp", "fn", "tn"])
    return out.select("model", "threshold", *[F.col(c).cast("bigint") for c in ("tp", "fp", "fn", "tn")],
                      p.alias("precision"), r.alias("recall"), "max_precision", "max_recall")


def percentile_threshold(spark: SparkSession, base_dir: str, p: float = 0.95) -> DataFrame:
    scored = _scored(spark, base_dir)
    thr = ev.exact_percentile(scored, RUN, p)
    flagged = ev.join_runs(scored.select(*RUN, "score"), thr.select(*RUN, "threshold"))
    counts = flagged.groupBy(*RUN).agg(F.count_if(F.col("score") >= F.col("threshold")).alias("flagged"))
    return ev.join_runs(thr, counts).select(*RUN, "n", "threshold", "flagged")


def approx_percentile_threshold(spark: SparkSession, base_dir: str, p: float = 0.95,
                                accuracy: int = 10000) -> DataFrame:
    """Sketch-based percentile (rank error at most n / accuracy), for very large score tables."""
    return _scored(spark, base_dir).groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("score", p, accuracy).alias("threshold"))


def flag_scores(spark: SparkSession, base_dir: str, threshold: float = LIVE_THRESHOLD,
                inclusive: bool = False) -> DataFrame:
    """Flag every stored score; the live rule (strictly above) by default; null for a missing score."""
    s = read_table(spark, base_dir, "heldout_scores")
    ok = F.col("score").isNotNull() & ~F.isnan("score")
    hit = F.col("score") >= threshold if inclusive else F.col("score") > threshold
    return s.select("score_id", "model", "score", F.when(ok, hit).alias("is_flagged"))


def model_scoreboard(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per model on its test rows, at its cross-validated threshold or 0.5."""
    scored = _scored(spark, base_dir)
    cv = cv_thresholds(scored).select("model", "threshold")
    test = (scored.where(F.col("split") == "test").join(cv, "model", "left")
            .withColumn("threshold", F.coalesce(F.col("threshold"), F.lit(0.5))))
    counts = ev.confusion(test, ["model", "threshold"], F.col("threshold"))
    pts = ev.score_points(test.withColumn("_one", F.lit(1)), ["model"])
    auc = ev.roc_auc(pts, ["model"]).select("model", "auc")
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    p, r, f1 = ev.prf(tp, fp, fn)
    return counts.join(auc, "model").select("model", "threshold", p.alias("precision"), r.alias("recall"),
                                            f1.alias("f1"), "auc", "tp", "fp", "fn", "tn")


def paired_t_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paired t-test of test-score differences for every two models sharing samples.

    Scores are pivoted to one row per sample with a column per model (models
    are few), and every pair's count, mean and variance come from one aggregate,
    so no pairs of rows are ever joined.
    """
    s = read_table(spark, base_dir, "heldout_scores")
    test = s.where((F.col("split") == "test") & F.col("score").isNotNull() & ~F.isnan("score"))
    first = test.groupBy("model", "sample_id").agg(F.min_by("score", "score_id").alias("score"))
    models = sorted(r["model"] for r in first.select("model").distinct().collect())
    if len(models) < 2:
        return spark.createDataFrame([], "model_a string, model_b string, n bigint, mean_difference double, "
                                         "t double, p double")
    wide = first.groupBy("sample_id").pivot("model", models).agg(F.first("score")).toDF("sample_id", *(f"m{i}" for i in range(len(models))))
    stats = []
    for i, a in enumerate(models):
        for j, b in enumerate(models[i + 1:], i + 1):
            d = F.col(f"m{i}") - F.col(f"m{j}")
            stats.append(F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"), F.count(d).alias("n"),
                                  F.avg(d).alias("mean_difference"), F.var_samp(d).alias("variance")))
    pairs = wide.agg(F.array(*stats).alias("pairs")).select(F.inline("pairs")).where("n > 0")
    return ev.paired_t(pairs)


def mean_learning_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean training and validation loss per model and epoch across runs."""
    h = read_table(spark, base_dir, "training_history").dropDuplicates(["run_id", "epoch"])
    return h.groupBy("model", "epoch").agg(F.count_distinct("run_id").alias("runs"), F.avg("loss").alias("mean_loss"),
                                           F.avg("val_loss").alias("mean_val_loss"))
