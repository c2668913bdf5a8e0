"""Approximate nearest neighbours through stable random projections.

Every vector is projected to a few dimensions with normally distributed
weights, so the squared distance of two projections, divided by that of the
vectors themselves, follows a chi-square distribution.  A kd-tree gives the
projections in order of nearness.  Their vectors are compared with the query
one leaf at a time, until the chi-square distribution says that a nearer
vector would almost certainly have come up before.

The same kind of tree, fitted on a bounded sample, deals the vectors to cells.
A query first searches its own cell.  What it finds there bounds the distance,
and only cells within reach of that bound are searched after it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.llm.tables import read_table
from roomsense.sources.sinks import stage

NEIGHBOURS = 10
#: Dimensions of a projection; the distribution below needs an even number.
DIMENSIONS = 8
#: How certain it must be that a nearer vector would have been seen.
CERTAINTY = 0.98
#: Vectors of one length on which the division into cells is fitted, at most, and the most cells that it has.
SAMPLE, CELLS = 8_192, 4_096
#: Vectors and queries that one task compares at a time, and vectors in a leaf of its tree.
SHARD, QUERIES, LEAF = 16_384, 4_096, 256


def chi_square(x: float, dimensions: int = DIMENSIONS) -> float:
    """Share of a chi-square distribution below ``x``, for an even number of dimensions."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(dimensions // 2))


def reach(certainty: float) -> float:
    """Squared projected distance, for two vectors at distance 1, that is not exceeded with this certainty."""
    low, high = 0.0, 1e3
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square(middle) < certainty else (low, middle)
    return high


class KdTree:
    """Boxes of about equally many points, cut at medians of the widest dimension."""

    def __init__(self, points: np.ndarray, depth: int):
        self.depth, self.axis, self.cut = depth, np.zeros(2**depth - 1, np.int64), np.zeros(2**depth - 1)
        self.low = np.full((2**depth, DIMENSIONS), -np.inf)
        self.high = np.full((2**depth, DIMENSIONS), np.inf)
        parts = [points]
        for node in range(2**depth - 1):
            part, level = parts[node], (node + 1).bit_length() - 1
            axis = int(np.ptp(part, axis=0).argmax()) if len(part) else 0
            cut = float(np.median(part[:, axis])) if len(part) else 0.0
            self.axis[node], self.cut[node] = axis, cut
            left = part[:, axis] < cut
            parts += [part[left], part[~left]]
            width = 2 ** (depth - level)
            first = (node + 1 - 2**level) * width
            self.high[first:first + width // 2, axis] = np.minimum(self.high[first:first + width // 2, axis], cut)
            self.low[first + width // 2:first + width, axis] = np.maximum(self.low[first + width // 2:first + width, axis], cut)

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Number of the box around each point."""
        node = np.zeros(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] >= self.cut[node])
        return node - (2**self.depth - 1)

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Squared distance from every point to every box."""
        gaps = np.zeros((len(points), 2**self.depth))
        for i in range(DIMENSIONS):
            x = points[:, i:i + 1]
            gaps += np.maximum(np.maximum(self.low[:, i] - x, x - self.high[:, i]), 0) ** 2
        return gaps


def _within(gaps: np.ndarray, points: np.ndarray, distances: np.ndarray, certainty: float) -> np.ndarray:
    """Gaps behind which a vector nearer than the given distance may still lie; equal vectors may be projected a rounding error apart."""
    slack = 1e-18 * (points**2).sum(axis=1)
    return gaps <= (reach(certainty) * distances**2 + slack).reshape(-1, *[1] * (gaps.ndim - 1))


def search(ids: np.ndarray, vectors: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, query_points: np.ndarray,
           bounds: np.ndarray, count: int, certainty: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and distances of each query's nearest vectors, nearest first; places left over have an infinite distance."""
    tree = KdTree(points, max(0, math.ceil(math.log2(len(points) / LEAF))))
    leaf = tree.leaves(points)
    order = np.argsort(leaf, kind="stable")
    starts = np.searchsorted(leaf[order], np.arange(2**tree.depth + 1))
    gaps = tree.gaps(query_points)
    by_gap = np.argsort(gaps, axis=1, kind="stable")
    found, distances = np.zeros((len(queries), count), np.int64), np.full((len(queries), count), np.inf)
    active = np.arange(len(queries))
    for step in range(2**tree.depth):
        at = by_gap[active, step]
        more = _within(gaps[active, at], query_points[active], np.minimum(distances[active, -1], bounds[active]), certainty)
        active, at = active[more], at[more]
        for box in np.unique(at):
            rows = order[starts[box]:starts[box + 1]]
            asking = active[at == box]
            for q in np.array_split(asking, 1 + len(asking) * len(rows) * vectors.shape[1] // 4_000_000):
                away = np.sqrt(((vectors[rows] - queries[q, None]) ** 2).sum(axis=2))
                away[ids[rows] == query_ids[q, None]] = np.inf
                all_ids = np.concatenate((found[q], np.broadcast_to(ids[rows], away.shape)), axis=1)
                away = np.concatenate((distances[q], away), axis=1)
                nearest = np.lexsort((all_ids, away), axis=1)[:, :count]
                found[q], distances[q] = np.take_along_axis(all_ids, nearest, 1), np.take_along_axis(away, nearest, 1)
    return found, distances


def _matrix(column: pa.ChunkedArray | pa.Array, width: int = DIMENSIONS) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), width)


def projected(embeddings: DataFrame) -> DataFrame:
    """``vec_id``, ``vector``, its length ``width`` and its projection ``point``, for all vectors that are finite and not zero."""

    def project(batches):
        for batch in batches:
            widths = batch["width"].to_numpy()
            for width in np.unique(widths).tolist():
                part = batch.take(pa.array(np.flatnonzero(widths == width)))
                weights = np.random.default_rng(width).normal(size=(width, DIMENSIONS))
                yield part.append_column("point", pa.array(list(_matrix(part["vector"], width) @ weights), pa.list_(pa.float64())))

    valid = F.forall("embedding", lambda x: F.abs(x) < float("inf")) & F.exists("embedding", lambda x: x != 0)
    vectors = embeddings.where(valid).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"), F.size("embedding").alias("width"))
    return vectors.mapInArrow(project, "vec_id long, vector array<double>, width int, point array<double>")


def fit_cells(vectors: DataFrame) -> dict[int, KdTree]:
    """For each vector length, the division into cells, fitted on the vectors whose ids hash lowest."""
    by_hash = Window.partitionBy("width").orderBy(F.xxhash64("vec_id"), "vec_id")
    sample = vectors.select("width", "point", "vec_id").withColumn("place", F.row_number().over(by_hash)).where(F.col("place") <= SAMPLE).select("width", "point").toArrow()
    widths, points = sample["width"].to_numpy(), _matrix(sample["point"])
    sizes = {r.width: r["count"] for r in vectors.groupBy("width").count().collect()}
    return {width: KdTree(points[widths == width], min(int(math.log2(CELLS)), max(0, math.ceil(math.log2(size / SHARD))))) for width, size in sizes.items()}


def _with_cells(vectors: DataFrame, cells: dict[int, KdTree]) -> DataFrame:
    def assign(batches):
        for batch in batches:
            widths, points, cell = batch["width"].to_numpy(), _matrix(batch["point"]), np.zeros(batch.num_rows, np.int64)
            for width in np.unique(widths).tolist():
                cell[widths == width] = cells[width].leaves(points[widths == width])
            yield batch.append_column("cell", pa.array(cell))

    return vectors.mapInArrow(assign, "vec_id long, vector array<double>, width int, point array<double>, cell long")


def _cells_in_reach(queries: DataFrame, cells: dict[int, KdTree], certainty: float) -> DataFrame:
    """Each query once for every other cell that may hold a vector nearer than ``bound``."""

    def visits(batches):
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                part = batch.slice(i, 256)
                widths, points = part["width"].to_numpy(), _matrix(part["point"])
                for width in np.unique(widths).tolist():
                    rows = np.flatnonzero(widths == width)
                    near = _within(cells[width].gaps(points[rows]), points[rows], part["bound"].to_numpy()[rows], certainty)
                    near[np.arange(len(rows)), part["cell"].to_numpy()[rows]] = False
                    row, cell = np.nonzero(near)
                    yield part.take(pa.array(rows[row])).set_column(part.schema.get_field_index("cell"), "cell", pa.array(cell))

    return queries.mapInArrow(visits, queries.schema)


def _found(vectors: DataFrame, visits: DataFrame, count: int, certainty: float) -> DataFrame:
    """What each visiting query finds in a cell: at most ``count`` vectors for every shard of it."""

    def compare(rows: pa.Table, asking: pa.Table) -> pa.Table:
        names, ids = ["query_id", "vec_id", "score"], asking["vec_id"].to_numpy()
        if not rows.num_rows or not asking.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        width = rows["width"][0].as_py()
        found, distances = search(rows["vec_id"].to_numpy(), _matrix(rows["vector"], width), _matrix(rows["point"]), ids, _matrix(asking["vector"], width),
                                  _matrix(asking["point"]), asking["bound"].to_numpy(), count, certainty)
        query, place = np.nonzero(distances < np.inf)
        return pa.table([ids[query], found[query, place], distances[query, place]], names)

    key = ["width", "cell"]
    blocks = (vectors.groupBy(key).agg(F.ceil(F.count("*") / SHARD).alias("shards"))
              .join(visits.groupBy(key).agg(F.ceil(F.count("*") / QUERIES).alias("turns")), key))
    rows = (vectors.join(blocks, key).withColumn("shard", F.pmod(F.xxhash64("vec_id"), "shards"))
            .withColumn("turn", F.explode(F.sequence(F.lit(0), F.col("turns") - 1))))
    asking = (visits.join(blocks, key).withColumn("turn", F.pmod(F.xxhash64("vec_id"), "turns"))
              .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))))
    group = [*key, "shard", "turn"]
    return (rows.select(*group, "vec_id", "vector", "point").groupBy(group)
            .cogroup(asking.select(*group, "vec_id", "vector", "point", "bound").groupBy(group))
            .applyInArrow(compare, "query_id long, vec_id long, score double"))


def _nearest(found: DataFrame, count: int) -> DataFrame:
    by_distance = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= count)


def nearest_neighbours(embeddings: DataFrame, is_query, count: int = NEIGHBOURS, certainty: float = CERTAINTY) -> DataFrame:
    """The ``count`` nearest other vectors of every row of ``embeddings`` that satisfies ``is_query``.

    ``is_query`` is a condition on ``vec_id``, which must be distinct.  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, the Euclidean
    distance in double precision; ties go to the smaller ``vec_id``.  Vectors
    are compared with those of the same length.  Null and zero vectors and
    those with null or non-finite components neither ask nor are found.
    A nearer vector may be missed, the more rarely the higher ``certainty``.
    """
    # Of equal vectors only the smallest ids can be among the nearest, so large groups of copies shrink before the search.
    copies = Window.partitionBy(F.xxhash64("embedding"), F.hash("embedding"), F.size("embedding")).orderBy("vec_id")
    rows = embeddings.select("vec_id", "embedding").withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= count + 1)
    vectors = stage(projected(rows), "projected-vectors")
    cells = fit_cells(vectors)
    vectors = stage(_with_cells(vectors, cells), "vector-cells")
    queries = _with_cells(projected(embeddings.where(is_query)), cells).withColumn("bound", F.lit(float("inf")))

    home = stage(_nearest(_found(vectors, queries, count, certainty), count), "home-neighbours")
    bounds = home.where(F.col("rank") == count).select(F.col("query_id").alias("vec_id"), F.col("score").alias("nearest"))
    bounded = queries.join(bounds, "vec_id", "left").withColumn("bound", F.coalesce("nearest", "bound")).drop("nearest")
    others = _found(vectors, stage(_cells_in_reach(bounded, cells, certainty), "cell-visits"), count, certainty)
    return _nearest(home.drop("rank").unionByName(others), count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding."""
    return nearest_neighbours(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 100 == 0)
