import numpy as np
import pytest
from pyspark.sql import functions as F

from roomsense.llm import vector_search
from roomsense.llm.vector_search import KdTree, chi_square, nearest_neighbours, reach


def brute_force(rows, count=10):
    """Every query against every other row of its length."""
    usable = {i: np.array(v, float) for i, v, *_ in rows if v is not None and None not in v and np.isfinite(v).all() and any(v)}
    out = {}
    for q, x in usable.items():
        if q % 100 == 0:
            away = sorted((float(np.sqrt(((y - x) ** 2).sum())), i) for i, y in usable.items() if i != q and len(y) == len(x))
            out |= {(q, rank): (i, d) for rank, (d, i) in enumerate(away[:count], 1)}
    return out


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1, 2.0) for i, v in rows],
                                 "vec_id long, embedding array<double>, width int, score double").repartition(3)


def test_few_rows_and_odd_vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(100 * i, rng.normal(size=5).tolist()) for i in range(6)]
    copy = rng.normal(size=7).tolist()
    rows += [(i, copy) for i in range(1001, 1030)] + [(1100, copy), (1000, copy)]
    rows += [(2000, None), (2100, []), (2200, [0.0] * 5), (2300, [1, None, 2, 3, 4]), (2400, [float("nan")] * 5), (2500, [1, float("inf"), 1, 1, 1]), (2600, [3.0] * 9)]
    found = nearest_neighbours(table(spark, rows), F.col("vec_id") % 100 == 0).collect()
    expected = brute_force(rows)
    assert {(r.query_id, r.rank): r.vec_id for r in found} == {k: i for k, (i, _) in expected.items()}
    assert all(r.score == pytest.approx(expected[r.query_id, r.rank][1], rel=1e-14) for r in found)
    assert nearest_neighbours(table(spark, rows).where("false"), F.lit(True)).count() == 0
    assert nearest_neighbours(table(spark, rows), F.lit(False)).count() == 0


@pytest.mark.parametrize("spread", [0.05, 0.5, 3.0])
def test_recall_over_many_cells(spark, monkeypatch, spread):
    for name, value in {"SHARD": 250, "QUERIES": 10, "LEAF": 16}.items():
        monkeypatch.setattr(vector_search, name, value)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 32))
    # A third of the vectors are near copies of one, and some are exact copies.
    x = centres[np.where(np.arange(4000) % 3 == 0, 0, np.arange(4000) % 20)] + spread * rng.normal(size=(4000, 32))
    x[1::40] = x[1]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    expected = brute_force(rows)
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest_neighbours(table(spark, rows), F.col("vec_id") % 100 == 0).collect()}
    assert found.keys() == expected.keys()
    pairs = {(q, i) for (q, _), (i, _) in expected.items()}
    assert len(pairs & {(q, i) for (q, _), (i, _) in found.items()}) >= 0.95 * len(pairs)
    assert all(score >= expected[k][1] * (1 - 1e-12) for k, (_, score) in found.items())


def test_tree_boxes_hold_their_points():
    points = np.random.default_rng(3).normal(size=(1000, vector_search.DIMENSIONS))
    tree = KdTree(points, 5)
    leaves = tree.leaves(points)
    assert (tree.gaps(points)[np.arange(1000), leaves] == 0).all() and np.bincount(leaves).max() <= 40
    assert ((tree.low[leaves] <= points) & (points <= tree.high[leaves])).all()


def test_stopping_bound_follows_the_chi_square_distribution():
    assert chi_square(reach(0.9)) == pytest.approx(0.9)
    draws = (np.random.default_rng(4).normal(size=(200_000, vector_search.DIMENSIONS)) ** 2).sum(axis=1)
    assert (draws < reach(0.9)).mean() == pytest.approx(0.9, abs=0.005)
