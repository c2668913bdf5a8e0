"""Evaluation of stored anomaly scores: confusion counts, reports, ROC and PR
curves, threshold sweeps and selection, percentiles and paired t-tests.

Scores are grouped by model run (model, split, fold); a null fold is its own
group, so joins on run keys use null-safe equality.  Per-threshold statistics
are running sums over distinct scores computed with ``running_sums``, which
never sorts a whole run in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomsense.operators.cumulative import running_sums
from roomsense.operators.keys import join_null_safe

RUN = ["model", "split", "fold"]


def scored_rows(scores: DataFrame) -> DataFrame:
    """Rows with a label and a finite score."""
    return scores.where(F.col("label").isNotNull() & F.col("score").isNotNull() & ~F.isnan("score"))


def join_runs(left: DataFrame, right: DataFrame, keys: Sequence[str] = RUN, how: str = "inner") -> DataFrame:
    """Join on run keys treating null folds as equal."""
    return join_null_safe(left, right, keys, how)


def _safe_div(a: Column, b: Column, zero=0.0) -> Column:
    return F.when(b == 0, F.lit(zero)).otherwise(a / b)


def confusion(df: DataFrame, keys: Sequence[str], threshold: Column | float = 0.5,
              inclusive: bool = True) -> DataFrame:
    """tp, fp, fn, tn per group, anomaly (label 1) positive, predicted when score >= threshold."""
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    pred = (F.col("score") >= t) if inclusive else (F.col("score") > t)
    actual = F.col("label") == 1
    return df.groupBy(*keys).agg(
        F.count_if(pred & actual).alias("tp"), F.count_if(pred & ~actual).alias("fp"),
        F.count_if(~pred & actual).alias("fn"), F.count_if(~pred & ~actual).alias("tn"))


def prf(tp: Column, fp: Column, fn: Column) -> tuple[Column, Column, Column]:
    """Precision, recall, F1 with zero divisors giving 0."""
    p = _safe_div(tp, tp + fp)
    r = _safe_div(tp, tp + fn)
    f1 = _safe_div(2 * p * r, p + r)
    return p, r, f1


def classification_report(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: rows 'anomaly', 'normal', 'accuracy', 'macro avg', 'weighted avg'."""
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    pa, ra, fa = prf(tp, fp, fn)
    pn, rn, fn_ = prf(tn, fn, fp)
    total = tp + fp + fn + tn
    sa, sn = tp + fn, tn + fp
    acc = _safe_div(tp + tn, total)
    wide = counts.select(
        *keys, pa.alias("pa"), ra.alias("ra"), fa.alias("fa"), pn.alias("pn"), rn.alias("rn"), fn_.alias("fn1"),
        sa.alias("sa"), sn.alias("sn"), total.alias("tot"), acc.alias("acc"))
    rows = ("'anomaly', pa, ra, fa, sa, 'normal', pn, rn, fn1, sn, "
            "'accuracy', cast(null as double), cast(null as double), acc, tot, "
            "'macro avg', (pa + pn) / 2, (ra + rn) / 2, (fa + fn1) / 2, tot, "
            "'weighted avg', if(tot = 0, 0d, (pa * sa + pn * sn) / tot), if(tot = 0, 0d, (ra * sa + rn * sn) / tot), "
            "if(tot = 0, 0d, (fa * sa + fn1 * sn) / tot), tot")
    return wide.selectExpr(*keys, f"stack(5, {rows}) as (row_label, precision, recall, f1, support)") \
        .withColumn("support", F.col("support").cast("bigint"))


def score_points(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per group and distinct score: tp and fp at threshold ``score >= t``, and group totals."""
    per_score = (df.groupBy(*keys, "score")
                 .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg")))
    cum = running_sums(per_score, keys, "score", ["pos", "neg"], descending=True)
    totals = per_score.groupBy(*keys).agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"))
    return join_runs(cum, totals, keys).withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")


def roc_points(points: DataFrame) -> DataFrame:
    return points.withColumns({
        "tpr": F.when(F.col("positives") > 0, F.col("tp") / F.col("positives")),
        "fpr": F.when(F.col("negatives") > 0, F.col("fp") / F.col("negatives"))})


def roc_auc(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact AUC with ties counting one half: sum over scores of pos * (negatives below + neg / 2) / (P N)."""
    below = F.col("negatives") - F.col("fp")
    contrib = F.col("pos") * (below + F.col("neg") / 2.0)
    agg = points.groupBy(*keys).agg(F.sum(contrib).alias("_u"), F.first("positives").alias("positives"),
                                    F.first("negatives").alias("negatives"))
    auc = F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                 F.col("_u") / (F.col("positives") * F.col("negatives")))
    return agg.select(*keys, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"), auc.alias("auc"))


def pr_points(points: DataFrame) -> DataFrame:
    return points.withColumns({
        "precision": F.col("tp") / (F.col("tp") + F.col("fp")),
        "recall": F.when(F.col("positives") > 0, F.col("tp") / F.col("positives"))})


def average_precision(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Step sum of (recall increase) x precision over distinct thresholds, highest first."""
    contrib = F.col("pos") / F.col("positives") * (F.col("tp") / (F.col("tp") + F.col("fp")))
    agg = points.groupBy(*keys).agg(F.sum(contrib).alias("_ap"), F.first("positives").alias("_p"))
    return agg.select(*keys, F.when(F.col("_p") > 0, F.col("_ap")).alias("average_precision"))


def threshold_sweep(df: DataFrame, keys: Sequence[str], steps: int = 100) -> DataFrame:
    """Precision and recall at thresholds ``t_i = M i / (steps - 1)``, M the group's top score.

    Each row falls in the bucket of the largest i with t_i <= score (thresholds
    are non-decreasing in i when M >= 0), so counting rows per bucket and
    summing buckets from the top gives every threshold in one pass.
    """
    k = steps - 1
    tops = df.groupBy(*keys).agg(F.max("score").alias("_m"), F.count_if(F.col("label") == 1).alias("_pos"))
    rows = join_runs(df.select(*keys, "score", "label"), tops, keys)
    m = F.col("_m")
    guess = F.when(m > 0, F.floor(F.col("score") * k / m)).otherwise(F.lit(k))
    guess = F.least(F.greatest(guess, F.lit(-1)), F.lit(k)).cast("int")

    def t_at(i):
        return F.when(i == k, m).otherwise(m * i / k)

    fixed = (F.when((guess >= 0) & (t_at(guess) > F.col("score")), guess - 1)
             .when((guess < k) & (t_at(guess + 1) <= F.col("score")), guess + 1)
             .otherwise(guess))
    # with a top score of 0 or less only the rows that have it reach a threshold
    top_idx = F.when(m > 0, fixed).otherwise(F.when(F.col("score") >= m, F.lit(k)).otherwise(F.lit(-1)))
    per_bucket = (rows.withColumn("_i", top_idx).where(F.col("_i") >= 0)
                  .groupBy(*keys, "_i")
                  .agg(F.count_if(F.col("label") == 1).alias("_bp"), F.count_if(F.col("label") != 1).alias("_bn")))
    grid = tops.select(*keys, "_m", "_pos", F.explode(F.sequence(F.lit(0), F.lit(k))).alias("step"))
    g = join_runs(grid, per_bucket.withColumnRenamed("_i", "step"), [*keys, "step"], "left")
    w = Window.partitionBy(*keys).orderBy(F.col("step").desc()).rowsBetween(Window.unboundedPreceding, 0)
    # below zero the last threshold is the lowest one, and no score reaches the others
    reached = {c: F.when(F.col("_m") < 0, F.col(c)).otherwise(F.sum(c).over(w)) for c in ("_bp", "_bn")}
    g = g.withColumns({"tp": F.coalesce(reached["_bp"], F.lit(0)), "fp": F.coalesce(reached["_bn"], F.lit(0))})
    threshold = F.when(F.col("step") == k, F.col("_m")).otherwise(F.col("_m") * F.col("step") / k)
    return g.select(*keys, F.col("step").cast("int"), threshold.alias("threshold"),
                    _safe_div(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                    _safe_div(F.col("tp"), F.col("_pos")).alias("recall"))


def best_threshold(sweep: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Highest precision x recall; the lowest threshold wins ties."""
    pick = F.min_by(F.struct("threshold", "precision", "recall"),
                    F.struct((-(F.col("precision") * F.col("recall"))).alias("a"), F.col("threshold").alias("b")))
    return sweep.groupBy(*keys).agg(pick.alias("_b")).select(*keys, "_b.*")


def exact_percentile(df: DataFrame, keys: Sequence[str], p: float = 0.95) -> DataFrame:
    """Linear-interpolated percentile at position (n - 1) p, from running counts over distinct scores."""
    per_score = df.groupBy(*keys, "score").agg(F.count(F.lit(1)).alias("_c"))
    cum = running_sums(per_score, keys, "score", ["_c"])
    n = per_score.groupBy(*keys).agg(F.sum("_c").alias("n"))
    pos = F.col("n").cast("double") - 1
    lo = F.floor(pos * F.lit(p)).cast("bigint")
    framed = join_runs(cum, n.select(*keys, "n", lo.alias("_lo"),
                                     (pos * F.lit(p) - F.floor(pos * F.lit(p))).alias("_frac")), keys)

    def holds(i):
        # the distinct score holding 0-based position i satisfies cum - c <= i < cum
        return (F.col("cum__c") - F.col("_c") <= i) & (i < F.col("cum__c"))

    picked = framed.groupBy(*keys).agg(
        F.max(F.when(holds(F.col("_lo")), F.col("score"))).alias("_v_lo"),
        F.max(F.when(holds(F.least(F.col("_lo") + 1, F.col("n") - 1)), F.col("score"))).alias("_v_hi"),
        F.first("n").alias("n"), F.first("_frac").alias("_frac"))
    between = F.col("_v_lo") + F.col("_frac") * (F.col("_v_hi") - F.col("_v_lo"))
    thr = F.when((F.col("_frac") == 0) | (F.col("_v_lo") == F.col("_v_hi")), F.col("_v_lo")).otherwise(between)
    return picked.select(*keys, F.col("n").cast("bigint"), thr.alias("threshold"))


def _t_two_sided_p(t: np.ndarray, df: np.ndarray) -> np.ndarray:
    """Two-sided Student-t p-value: I_{df/(df+t^2)}(df/2, 1/2)."""
    out = np.full(len(t), np.nan)
    for i, (tv, dv) in enumerate(zip(t, df)):
        if tv is None or dv is None or not np.isfinite(tv) or dv <= 0:
            continue
        out[i] = _betainc(dv / 2.0, 0.5, dv / (dv + tv * tv))
    return out


def _betainc(a: float, b: float, x: float) -> float:
    """Regularized incomplete beta by Lentz's continued fraction."""
    if x <= 0:
        return 0.0
    if x >= 1:
        return 1.0
    lbeta = math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b)
    front = math.exp(lbeta + a * math.log(x) + b * math.log1p(-x))
    if x > (a + 1) / (a + b + 2):
        return 1.0 - _betainc(b, a, 1.0 - x)
    tiny = 1e-300
    f, c, d = 1.0, 1.0, 0.0
    for i in range(400):
        m = i // 2
        if i == 0:
            num = 1.0
        elif i % 2 == 0:
            num = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        else:
            num = -((a + m) * (a + b + m) * x) / ((a + 2 * m) * (a + 2 * m + 1))
        d = 1.0 + num * d
        d = tiny if abs(d) < tiny else d
        d = 1.0 / d
        c = 1.0 + num / c
        c = tiny if abs(c) < tiny else c
        f *= c * d
        if abs(1.0 - c * d) < 1e-15:
            break
    return front * (f - 1.0) / a


@F.pandas_udf(T.DoubleType())
def t_test_p_value(t: pd.Series, dof: pd.Series) -> pd.Series:
    """Vectorized over the aggregated rows (one per model pair)."""
    tv = t.to_numpy(dtype=float, na_value=np.nan)
    dv = dof.to_numpy(dtype=float, na_value=np.nan)
    return pd.Series(_t_two_sided_p(tv, dv))


def paired_t(pairs: DataFrame) -> DataFrame:
    """From count, mean and variance of the differences per pair: t and two-sided p (null if n < 2 or zero deviation)."""
    n, mean, sd = F.col("n"), F.col("mean_difference"), F.sqrt("variance")
    t = F.when((n > 1) & (sd > 0), mean / (sd / F.sqrt(n)))
    out = pairs.select("model_a", "model_b", n.cast("bigint").alias("n"), mean,
                       t.alias("t"))
    return out.withColumn("p", F.when(F.col("t").isNotNull(), t_test_p_value(F.col("t"), F.col("n") - 1)))
