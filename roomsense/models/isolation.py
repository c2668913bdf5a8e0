"""Isolation forest (Liu, Ting and Zhou, 2008) as a Spark job.

Each tree's 256-row sample is drawn by seeded hashes: one per row picks a
uniform pool of about four times the rows all trees need, and one per (tree,
row) of the pool picks the tree's rows, so the sampling is a map-side filter
that expands only the pool; the samples are grouped by tree and each
tree is grown in its own task with ``applyInPandas``.  The forest (100 trees
of at most 511 nodes, a bound fixed by the sample size) is broadcast and rows
are scored in Arrow batches.
"""

from __future__ import annotations

import io
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EULER = 0.5772156649015329


def c_factor(n: float) -> float:
    """Average path length of an unsuccessful binary-search-tree lookup over n points."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (np.log(n - 1.0) + EULER) - 2.0 * (n - 1.0) / n


def c_factors(n: np.ndarray) -> np.ndarray:
    """``c_factor`` of every entry of ``n`` at once."""
    n = np.asarray(n, dtype=float)
    big = np.maximum(n, 3.0)
    out = 2.0 * (np.log(big - 1.0) + EULER) - 2.0 * (big - 1.0) / big
    return np.where(n <= 1, 0.0, np.where(n == 2, 1.0, out))


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> np.ndarray:
    """Flat tree: rows (feature, threshold, left, right, size); feature -1 marks a leaf."""
    nodes = []

    def build(idx, depth):
        me = len(nodes)
        nodes.append([-1, 0.0, -1, -1, len(idx)])
        if depth >= max_depth or len(idx) <= 1:
            return me
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.where(hi > lo)[0]
        if len(usable) == 0:
            return me
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        left = idx[sub[:, f] < t]
        right = idx[sub[:, f] >= t]
        nodes[me][0], nodes[me][1] = f, t
        nodes[me][2] = build(left, depth + 1)
        nodes[me][3] = build(right, depth + 1)
        return me

    build(np.arange(len(x)), 0)
    return np.array(nodes, dtype=float)


def path_lengths(tree: np.ndarray, x: np.ndarray) -> np.ndarray:
    out = np.zeros(len(x))
    leaf_extra = c_factors(tree[:, 4])
    node = np.zeros(len(x), dtype=int)
    depth = np.zeros(len(x))
    active = np.ones(len(x), dtype=bool)
    while active.any():
        feat = tree[node, 0].astype(int)
        leaf = feat < 0
        done = active & leaf
        out[done] = depth[done] + leaf_extra[node[done]]
        active &= ~leaf
        if not active.any():
            break
        ids = np.where(active)[0]
        f = feat[ids]
        go_left = x[ids, f] < tree[node[ids], 1]
        node[ids] = np.where(go_left, tree[node[ids], 2], tree[node[ids], 3]).astype(int)
        depth[ids] += 1
    return out


def fit_isolation_forest(spark: SparkSession, df: DataFrame, x_col: str, key_cols: Sequence[str],
                         trees: int = 100, sample_size: int = 256, seed: int = 42) -> list[np.ndarray]:
    """Grow ``trees`` isolation trees, each on about ``sample_size`` hash-sampled rows."""
    n = df.count()
    p = min(1.0, sample_size / max(n, 1))
    # A row-level pool of about four times the rows all trees need is kept first, so only the pool
    # is expanded per tree; within it a row joins a tree with chance p / pool, i.e. p overall.
    pool = min(1.0, 4.0 * trees * p)
    keys = [F.col(k) for k in key_cols]

    def unit(*salt):
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *salt, *keys), 11).cast("double") / F.lit(float(2 ** 53))

    tree_ids = F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
    sampled = (df.select(*key_cols, x_col).where(unit(F.lit(-1)) < F.lit(pool))
               .withColumn("tree", tree_ids)
               .where(unit(F.col("tree")) < F.lit(p / pool)).select("tree", F.col(x_col).alias("x")))
    depth = int(np.ceil(np.log2(max(sample_size, 2))))

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        x = np.stack([np.asarray(v, dtype=float) for v in pdf["x"].to_numpy()])
        rng = np.random.default_rng(seed * 1000 + t)
        if len(x) > sample_size:
            x = x[rng.choice(len(x), sample_size, replace=False)]
        tree = grow_tree(x, rng, depth)
        buf = io.BytesIO()
        np.save(buf, tree)
        return pd.DataFrame({"tree": [t], "n": [len(x)], "blob": [buf.getvalue()]})

    rows = sampled.groupBy("tree").applyInPandas(grow, "tree int, n long, blob binary").collect()
    forest = []
    for r in sorted(rows, key=lambda r: r["tree"]):
        forest.append((np.load(io.BytesIO(r["blob"])), int(r["n"])))
    return forest


def score_isolation(spark: SparkSession, df: DataFrame, x_col: str, forest, out_col: str = "score") -> DataFrame:
    """Anomaly score 2^(-E[h(x)] / c(psi)): higher means easier to isolate."""
    bc = spark.sparkContext.broadcast(forest)
    schema = T.StructType(df.schema.fields + [T.StructField(out_col, T.DoubleType())])

    def run(batches):
        f = bc.value
        psi = float(np.mean([n for _, n in f])) if f else 1.0
        c = c_factor(psi) or 1.0
        for pdf in batches:
            if len(pdf) == 0:
                pdf[out_col] = pd.Series([], dtype=float)
                yield pdf
                continue
            x = np.stack([np.asarray(v, dtype=float) for v in pdf[x_col].to_numpy()])
            h = np.mean([path_lengths(tree, x) for tree, _ in f], axis=0)
            pdf[out_col] = np.power(2.0, -h / c)
            yield pdf

    return df.mapInPandas(run, schema)
