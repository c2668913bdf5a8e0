"""Document quality scores from histogram gradient-boosted trees.

A document is described by statistics of its text alone.  The trees are fitted
on a bounded sample of labelled documents, flattened into arrays, and walked
for a whole Arrow batch at a time while the corpus streams through the tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomsense.llm.tables import read_table
from roomsense.llm.text import RangeHashes, bounded_batches, lowered, spaced_words, utf8, word_spans

#: Labelled documents the trees are fitted on, at most.
TRAINING_ROWS = 20_000
#: A document is accepted from this score on.
ACCEPTED = 0.7

_CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "lower": b"abcdefghijklmnopqrstuvwxyz", "digit": b"0123456789",
            "space": b" \t", "line": b"\n\r", "stop": b".,;:'\"-", "mark": b"!?", "bar": b"|<>{}[]()=/\\_"}


def _byte_classes() -> np.ndarray:
    table = np.full(256, len(_CLASSES), np.int64)  # other ASCII symbols
    for i, members in enumerate(_CLASSES.values()):
        table[list(members)] = i
    table[128:] = len(_CLASSES) + 1
    return table


def _shares(total: np.ndarray, of: np.ndarray) -> np.ndarray:
    return total / np.maximum(of, 1)


def _repetition(values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per row: the share of distinct values, and of the most frequent one."""
    n, rows = np.diff(first), len(first) - 1
    if not len(values):
        return np.ones(rows), np.zeros(rows)
    owner = np.repeat(np.arange(rows, dtype=np.uint64), n)
    keys = np.sort((owner << np.uint64(40)) | (values >> np.uint64(24)))
    heads = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    runs, owner = np.diff(np.append(heads, len(keys))), (keys[heads] >> np.uint64(40)).astype(np.int64)
    most = np.zeros(rows)
    np.maximum.at(most, owner, runs)
    return np.where(n > 0, _shares(np.bincount(owner, minlength=rows), n), 1.0), _shares(most, n)


def text_statistics(column: pa.Array) -> np.ndarray:
    """One row of statistics for each text; a null text counts as an empty one."""
    data, offsets = utf8(column)
    rows, n_bytes = len(offsets) - 1, np.diff(offsets)
    width = len(_CLASSES) + 2
    owner = np.repeat(np.arange(rows, dtype=np.int64) * width, n_bytes)
    classes = np.bincount(owner + _byte_classes()[data], minlength=rows * width).reshape(rows, width)
    hashes = RangeHashes(data, lowered())
    starts, ends, first = word_spans(data, offsets, spaced_words())
    words, n_words = hashes.of(starts, ends), np.diff(first)
    lengths = np.concatenate(([0], np.cumsum(ends - starts)))
    letters = np.zeros(256, bool)
    letters[65:91] = letters[97:123] = letters[128:] = True
    tails = np.concatenate(([0], np.cumsum(~letters[data[ends - 1]]))) if len(ends) else np.zeros(1)
    pairs = words[:-1] * np.uint64(3) + words[1:] if len(words) > 1 else np.empty(0, np.uint64)
    same = np.concatenate(([0, 0], np.cumsum(words[1:] == words[:-1]))) if len(words) else np.zeros(1)
    pair_first = np.minimum(first, len(pairs))
    line_bytes = np.ones(256, bool)
    line_bytes[10] = False
    line_starts, line_ends, line_first = word_spans(data, offsets, line_bytes)
    distinct, top = _repetition(words, first)
    pair_distinct, pair_top = _repetition(pairs, pair_first)
    line_distinct, line_top = _repetition(hashes.of(line_starts, line_ends), line_first)
    features = [np.log1p(n_bytes), np.log1p(n_words), _shares(lengths[first[1:]] - lengths[first[:-1]], n_words),
                _shares(tails[first[1:]] - tails[first[:-1]], n_words), _shares(same[first[1:]] - same[first[:-1]], n_words),
                distinct, top, pair_distinct, pair_top, line_distinct, line_top, _shares(n_words, np.diff(line_first)),
                *_shares(classes, n_bytes[:, None]).T]
    return np.column_stack(features).astype(np.float32)


@dataclass(frozen=True)
class Trees:
    """Complete binary trees: node i has the children 2i + 1 (up to the cut) and 2i + 2 (above it)."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    start: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        depth = int(self.leaf.shape[1]).bit_length() - 1 if len(self.leaf) else 0
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, bins: int = 64, rate: float = 0.15,
              penalty: float = 1.0, min_rows: int = 20) -> Trees:
    """Boost ``trees`` trees on the logistic loss, choosing cuts from per-bin gradient sums.

    Without rows every score is 0.5; with one label only, all rows get the
    same score near that label.
    """
    nodes, width = 2**depth - 1, x.shape[1]
    base = (y.sum() + 0.5) / (len(y) + 1)
    start = float(np.log(base / (1 - base)))
    if not len(y) or y.min() == y.max():
        return Trees(np.zeros((0, nodes), np.int64), np.zeros((0, nodes)), np.zeros((0, nodes + 1)), start)
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(width)]
    binned = np.column_stack([np.searchsorted(e, x[:, j], side="left") for j, e in enumerate(edges)])
    usable = np.array([[b < len(e) for b in range(bins)] for e in edges])
    shifted = binned + np.arange(width) * bins
    value = np.full(len(y), start)
    features, cuts, leaves = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-value))
        gradient, weight = y - p, p * (1 - p)
        node, feature, cut = np.zeros(len(y), np.int64), np.zeros(nodes, np.int64), np.full(nodes, np.inf)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            at = ((node - first)[:, None] * (width * bins) + shifted).ravel()
            g, h, n = (np.cumsum(np.bincount(at, np.repeat(v, width), count * width * bins).reshape(count, width, bins), axis=2)
                       for v in (gradient, weight, np.ones(len(y))))
            side = lambda a, b: a**2 / (b + penalty)
            gain = side(g, h) + side(g[..., -1:] - g, h[..., -1:] - h) - side(g[..., -1:], h[..., -1:])
            gain[~(usable & (n >= min_rows) & (n[..., -1:] - n >= min_rows))] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            for i, b in enumerate(best):
                if gain[i].flat[b] > 1e-9:
                    feature[first + i], cut[first + i] = b // bins, edges[b // bins][b % bins]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > cut[node])
        g, h = (np.bincount(node - nodes, v, nodes + 1) for v in (gradient, weight))
        leaf = rate * g / (h + penalty)
        value += leaf[node - nodes]
        features.append(feature), cuts.append(cut), leaves.append(leaf)
    return Trees(np.array(features), np.array(cuts), np.array(leaves), start)


def _held_out(key: str) -> F.Column:
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees:
    """Fit on at most ``rows`` labelled documents, the ones whose id hashes lowest.

    A quarter of the ids, chosen by checksum, is held out for evaluation.
    Labels that are null, or that contradict each other for one document, are
    not used.
    """
    sample = (labels.where(F.col("quality").isin(0, 1) & ~_held_out("doc_id"))
              .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
              .where("quality = other").drop("other")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "quality", "text")

    def statistics(batches):
        for batch in bounded_batches(batches, "text"):
            table = text_statistics(batch["text"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "quality": batch["quality"].cast(pa.int32()),
                                   "x": pa.array(list(table), pa.list_(pa.float32()))})

    found = labelled.mapInArrow(statistics, "doc_id long, quality int, x array<float>").toArrow().sort_by("doc_id")
    width = text_statistics(pa.array([""])).shape[1]
    x = found["x"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    return fit_trees(x, found["quality"].to_numpy().astype(float))


def score_documents(docs: DataFrame, model: Trees) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: better) for every row; only the text is looked at."""

    def scored(batches):
        for batch in bounded_batches(batches, "text"):
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": model.scores(text_statistics(batch["text"]))})

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def accepted_documents(docs: DataFrame, model: Trees, threshold: float = ACCEPTED) -> DataFrame:
    """The rows of ``docs`` whose text scores ``threshold`` or more, with all their columns."""

    def accepted(batches):
        for batch in bounded_batches(batches, "text"):
            yield batch.filter(pa.array(model.scores(text_statistics(batch["text"])) >= threshold))

    return docs.mapInArrow(accepted, T.StructType(docs.schema.fields))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, with the held-out quarter of ids marked."""
    docs = read_table(spark, sf_dir, "documents")
    scores = score_documents(docs, fit_quality(docs, read_table(spark, sf_dir, "labels")))
    return scores.select("doc_id", _held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
