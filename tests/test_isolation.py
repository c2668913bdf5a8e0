import numpy as np
import pytest

from roomsense.models import isolation


def _walk(tree, row):
    """Path length of one row, node by node."""
    node, depth = 0, 0
    while tree[node, 0] >= 0:
        f = int(tree[node, 0])
        node = int(tree[node, 2] if row[f] < tree[node, 1] else tree[node, 3])
        depth += 1
    return depth + isolation.c_factor(tree[node, 4])


def test_c_factors_match_scalar():
    n = np.array([0, 1, 2, 3, 7, 255, 256, 10_000], dtype=float)
    assert np.allclose(isolation.c_factors(n), [isolation.c_factor(v) for v in n])


def test_path_lengths_match_walk():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 3))
    # repeated rows cannot be split and end in one leaf of size > 1
    x[:5] = x[0]
    tree = isolation.grow_tree(x[:64], rng, 6)
    got = isolation.path_lengths(tree, x)
    assert np.allclose(got, [_walk(tree, row) for row in x])


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(11)
    normal = rng.normal(0.0, 1.0, size=(2000, 2))
    far = np.array([[9.0, 9.0], [-9.0, 8.0], [10.0, -9.5], [-8.5, -9.0]])
    x = np.vstack([normal, far, normal[:3]])
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    return len(normal), spark.createDataFrame(rows, "id long, x array<double>")


@pytest.mark.parametrize("trees,sample_size", [(20, 16), (30, 256)])
def test_far_points_score_highest(spark, points, trees, sample_size):
    # (20, 16) keeps a row pool smaller than the table; (30, 256) takes every row into the pool
    n_normal, df = points
    forest = isolation.fit_isolation_forest(spark, df, "x", ["id"], trees, sample_size, 7)
    assert len(forest) == trees
    assert all(1 <= n <= sample_size for _, n in forest)
    scores = {r["id"]: r["score"] for r in isolation.score_isolation(spark, df, "x", forest).collect()}
    assert len(scores) == df.count()
    assert all(0.0 < s < 1.0 for s in scores.values())
    far = [scores[i] for i in range(n_normal, n_normal + 4)]
    normal = sorted(scores[i] for i in range(n_normal))
    assert min(far) > normal[int(0.99 * len(normal))]


def test_fit_is_repeatable(spark, points):
    _, df = points
    a = isolation.fit_isolation_forest(spark, df, "x", ["id"], 4, 32, 5)
    b = isolation.fit_isolation_forest(spark, df, "x", ["id"], 4, 32, 5)
    assert all(np.array_equal(ta, tb) and na == nb for (ta, na), (tb, nb) in zip(a, b))
