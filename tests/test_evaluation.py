"""Evaluation operators against hand-computed values."""

import pytest

from roomsense.operators import evaluation as ev
from roomsense.plans import evaluation
from roomsense.plans.capture import write_hourly_csv

RUN = ["g"]


def _scores(spark, rows):
    return spark.createDataFrame([("a", s, l) for s, l in rows], "g string, score double, label int")


def test_auc_and_average_precision(spark):
    df = _scores(spark, [(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)])
    pts = ev.score_points(df, RUN)
    assert abs(ev.roc_auc(pts, RUN).first()["auc"] - 0.75) < 1e-12
    assert abs(ev.average_precision(pts, RUN).first()["average_precision"] - 0.8333333333) < 1e-9


def test_auc_ties_count_half(spark):
    df = _scores(spark, [(0.5, 0), (0.5, 1)])
    assert ev.roc_auc(ev.score_points(df, RUN), RUN).first()["auc"] == 0.5


def test_exact_percentile(spark):
    df = _scores(spark, [(1.0, 0), (2.0, 0), (10.0, 1)])
    assert abs(ev.exact_percentile(df, RUN, 0.95).first()["threshold"] - 9.2) < 1e-12


def test_report_from_counts(spark):
    counts = spark.createDataFrame([("a", 19, 0, 3, 212)], "g string, tp long, fp long, fn long, tn long")
    rep = {r["row_label"]: r for r in ev.classification_report(counts, RUN).collect()}
    assert rep["anomaly"]["precision"] == 1.0
    assert abs(rep["anomaly"]["recall"] - 0.8636363636) < 1e-9
    assert rep["accuracy"]["precision"] is None


@pytest.mark.parametrize("shift", [0.0, -1.95, -5.0])
def test_sweep_matches_brute_force(spark, shift):
    rows = [(0.05 * i + shift, int(i % 3 == 0)) for i in range(40)]
    df = _scores(spark, rows)
    sweep = {r["step"]: r for r in ev.threshold_sweep(df, RUN, 100).collect()}
    top = max(s for s, _ in rows)
    for i in (0, 7, 50, 98, 99):
        t = top if i == 99 else top * i / 99
        pred = [(s >= t, l) for s, l in rows]
        tp = sum(1 for p, l in pred if p and l)
        fp = sum(1 for p, l in pred if p and not l)
        pos = sum(l for _, l in rows)
        assert abs(sweep[i]["precision"] - (tp / (tp + fp) if tp + fp else 0.0)) < 1e-12
        assert abs(sweep[i]["recall"] - tp / pos) < 1e-12


def test_infinite_scores_rank_first_and_last(spark):
    df = _scores(spark, [(float("-inf"), 0), (-1.0, 0), (1.0, 1), (float("inf"), 1)])
    assert ev.roc_auc(ev.score_points(df, RUN), RUN).first()["auc"] == 1.0
    assert ev.exact_percentile(df, RUN, 1.0).first()["threshold"] == float("inf")


def test_paired_t(spark):
    pairs = spark.createDataFrame([("a", "b", 3, 2.0, 1.0), ("a", "c", 3, 0.0, 0.0), ("a", "d", 1, 2.0, None)],
                                  "model_a string, model_b string, n long, mean_difference double, variance double")
    got = {r["model_b"]: r for r in ev.paired_t(pairs).collect()}
    assert abs(got["b"]["t"] - 3.4641016) < 1e-6
    assert abs(got["b"]["p"] - 0.0742) < 1e-4
    assert got["c"]["t"] is None and got["c"]["p"] is None and got["d"]["t"] is None


def test_paired_t_of_constant_differences(spark, tmp_path):
    """Differences of exactly 0.25 have no deviation; model names may hold quotes."""
    scores = [(i / 64, i) for i in range(40)]
    rows = [(2 * i + k, name, "test", i, s + 0.25 * k) for s, i in scores for k, name in enumerate(("it's", "a`b"))]
    spark.createDataFrame(rows, "score_id long, model string, split string, sample_id long, score double").write.parquet(f"{tmp_path}/heldout_scores.parquet")
    row = evaluation.paired_t_test(spark, str(tmp_path)).first()
    assert (row["model_a"], row["model_b"], row["n"], row["mean_difference"]) == ("a`b", "it's", 40, 0.25)
    assert row["t"] is None and row["p"] is None


def test_files_are_written_in_order(spark, tmp_path):
    rows = [("s", f"f{i % 3}", f"2026-01-{i % 28 + 1:02d}T{i % 24:02d}", float(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "site string, file_name string, time string, device_temperature double").repartition(7)
    write_hourly_csv(df, f"{tmp_path}/out")
    files = list(tmp_path.glob("out/site=s/file_name=*/*.csv"))
    assert len(files) == 3
    for file in files:
        times = [line.split(",")[0] for line in file.read_text().splitlines()[1:]]
        assert len(times) == 100 and times == sorted(times)
