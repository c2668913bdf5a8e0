"""Near-duplicate embeddings through a pivot-permutation index.

A vector is described by its nearest reference points (pivots) in order of
nearness.  Vectors that point the same way rank the same pivots first, so each
pivot has an inverted list of the vectors near it.  Members of a list that
share enough pivots are then compared by their true cosine, block against
block, and only link counts and spanning links leave the task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.llm.components import connected_components
from roomsense.llm.tables import read_table
from roomsense.sources.sinks import stage

LEAST_COSINE = 0.93
#: Vectors of one length drawn as pivots, at most.
PIVOTS = 128
#: Pivots are less alike than this.  Near copies would rank pivots among themselves almost at random.
PIVOT_COSINE = 0.8
#: Nearest pivots kept of each vector, and how many of them two vectors must share to be compared.
NEAREST, SHARED = 6, 2
#: Members of one list that are compared in one task; longer lists are cut into such blocks.
BLOCK = 2_000


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the column that have a direction, and those vectors scaled to length 1."""
    rows, vectors = [], []
    for i, v in enumerate(column):
        if v.is_valid and len(v):
            x = v.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(x).all() and x.any():
                x = x / np.abs(x).max()
                rows.append(i)
                vectors.append(x / np.sqrt(x @ x))
    return np.array(rows, np.int64), vectors


def apart(vectors: list[np.ndarray], count: int) -> np.ndarray:
    """The first ``count`` of the unit vectors that are not close to one taken before."""
    taken = np.empty((0, len(vectors[0])))
    for v in vectors:
        if len(taken) < count and (taken @ v < PIVOT_COSINE).all():
            taken = np.vstack((taken, v))
    return taken


def draw_pivots(embeddings: DataFrame, count: int = PIVOTS) -> dict[int, np.ndarray]:
    """For each vector length, at most ``count`` valid vectors that lie apart.

    They are those whose ids hash lowest, out of four times as many rows.
    """
    valid = F.forall("embedding", lambda x: F.abs(x) < float("inf")) & F.exists("embedding", lambda x: x != 0)
    by_hash = Window.partitionBy("width").orderBy("hash", "vec_id")
    rows = (embeddings.where(valid).select("vec_id", "embedding", F.size("embedding").alias("width"), F.xxhash64("vec_id").alias("hash"))
            .withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= 4 * count).orderBy("width", "place").select("embedding").toArrow())
    by_width: dict[int, list[np.ndarray]] = {}
    for v in unit_vectors(rows["embedding"].combine_chunks())[1] if rows.num_rows else []:
        by_width.setdefault(len(v), []).append(v)
    return {width: apart(vectors, count) for width, vectors in by_width.items()}


def pivot_lists(embeddings: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Inverted lists: each vector once for each of its nearest pivots of the same length, with all of them."""

    def entries(batches):
        for batch in batches:
            rows, vectors = unit_vectors(batch["embedding"])
            widths = np.array([len(v) for v in vectors], np.int64)
            for width in np.unique(widths).tolist():
                fits = np.flatnonzero(widths == width)
                x, taken = np.array([vectors[i] for i in fits]), batch.take(pa.array(rows[fits]))
                nearest = np.argsort(-(x @ pivots[width].T), axis=1, kind="stable")[:, :NEAREST]
                at = pa.array(np.repeat(np.arange(len(fits)), nearest.shape[1]))
                yield pa.record_batch([taken["vec_id"].take(at), taken["label"].cast(pa.int64()).take(at), pa.array(np.full(len(at), width)), pa.array(nearest.ravel()),
                                       pa.array(list(nearest), pa.list_(pa.int64())).take(at), pa.array(list(x), pa.list_(pa.float64())).take(at)],
                                      ["vec_id", "label", "width", "pivot", "nearest", "unit"])

    return embeddings.where("label is not null").select("vec_id", "label", "embedding").mapInArrow(
        entries, "vec_id long, label long, width long, pivot long, nearest array<long>, unit array<double>")


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest member of each node's component, from its links (a, b)."""
    root = np.arange(n)
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _compared(pivot_count: int, least_cosine: float):
    def compared(group: pd.DataFrame) -> pd.DataFrame:
        """Links among one list's members, or between two blocks of a long list."""
        group = group.sort_values("vec_id", ignore_index=True)
        x, near = np.stack(group["unit"]), np.stack(group["nearest"])
        low, high, pivot = (int(group[c].iat[0]) for c in ("low", "high", "pivot"))
        shares = np.zeros((len(group), pivot_count), np.float32)
        np.put_along_axis(shares, near, 1, axis=1)
        first, second = (np.flatnonzero(group["block"] == side) for side in (low, high))
        found = (x[first] @ x[second].T >= least_cosine) & (shares[first] @ shares[second].T >= min(SHARED, near.shape[1]))
        i, j = np.nonzero(found)
        a, b = first[i], second[j]
        keep = a < b if low == high else np.full(len(a), True)
        a, b = a[keep], b[keep]
        # A pair meets in the list of every pivot it shares; it counts in the first of them.
        counts = np.concatenate([(shares[p] * shares[q]).argmax(axis=1) == pivot
                                 for p, q in zip(np.array_split(a, len(a) // 65_536 + 1), np.array_split(b, len(b) // 65_536 + 1), strict=True)])
        a, b = a[counts], b[counts]
        ids = group["vec_id"].to_numpy()
        out = pd.DataFrame({"vec_id": ids, "root": ids[_roots(len(ids), a, b)], "links": np.bincount(np.concatenate((a, b)), minlength=len(ids))})
        return out[out["links"] > 0]

    return compared


def near_duplicate_vectors(embeddings: DataFrame, least_cosine: float = LEAST_COSINE, pivot_count: int = PIVOTS) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``embeddings``.

    Vectors of one label and length are linked when their cosine, in double
    precision, is ``least_cosine`` or more.  Vectors that are null, zero or not
    finite, and those without a label, are linked with nothing.  ``vec_id`` must be distinct; other columns are not read.
    """
    pivots = draw_pivots(embeddings, pivot_count)
    lists = stage(pivot_lists(embeddings, pivots), "pivot-lists")
    sizes = lists.groupBy("label", "width", "pivot").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    blocks = (lists.join(sizes, ["label", "width", "pivot"]).withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).withColumn("other", other)
              .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    links = stage(blocks.groupBy("label", "width", "pivot", "low", "high").applyInPandas(
        _compared(pivot_count, least_cosine), "vec_id long, root long, links long"), "vector-links")
    components = connected_components(links.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    return (embeddings.select("vec_id").join(counts, "vec_id", "left").join(components.withColumnRenamed("id", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings that point almost the same way, within each label."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))
