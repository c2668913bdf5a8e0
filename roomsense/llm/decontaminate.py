"""Benchmark passages in training text, found through a positional inverted index.

The corpus is indexed in segments of a few megabytes.  A segment row holds, for
each indexed term, the ascending positions at which it stands, so an exact
phrase is the intersection of its terms' position lists, each shifted by the
term's offset in the phrase.  Lists are intersected from the rarest term on,
which empties most searches after one or two steps.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomsense.llm.tables import read_table
from roomsense.llm.text import alphanumeric_words, bounded_batches, word_hashes
from roomsense.sources.sinks import stage

#: Words of a benchmark item that must follow each other in a document.
WINDOW_WORDS = 13
SEGMENT_BYTES = 4 << 20
#: Windows that are searched for at a time, about; so many travel to the index together.
BLOCK_WINDOWS = 50_000
#: Terms to index are told apart by this many bits of their hashes, so the set of them takes 2 MB at most.
TERM_BITS = 24
INDEX_SCHEMA = "doc_ids array<long>, first array<int>, terms array<long>, starts array<int>, positions array<int>"


class Segment:
    """Postings of some documents: ``positions[starts[i]:starts[i + 1]]`` belong to ``terms[i]``."""

    def __init__(self, first: np.ndarray, terms: np.ndarray, starts: np.ndarray, positions: np.ndarray):
        self.first, self.terms, self.starts, self.positions = first, terms, starts, positions

    @classmethod
    def build(cls, words: np.ndarray, first: np.ndarray, wanted: np.ndarray | None) -> Segment:
        positions = np.arange(len(words), dtype=np.int32)
        if wanted is not None:
            slot = words >> np.uint64(64 - TERM_BITS)
            found = (wanted[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
            words, positions = words[found], positions[found]
        order = np.argsort(words, kind="stable")
        terms, starts = np.unique(words[order], return_index=True)
        return cls(first, terms, np.append(starts, len(words)), positions[order])

    def postings(self, term: int) -> np.ndarray:
        i = np.searchsorted(self.terms, term)
        if i == len(self.terms) or self.terms[i] != term:
            return self.positions[:0]
        return self.positions[self.starts[i]:self.starts[i + 1]]

    def document(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, positions, side="right") - 1

    def phrase(self, terms: np.ndarray) -> np.ndarray:
        """Every position at which the terms follow each other inside one document."""
        lists = [self.postings(t) for t in terms]
        order = sorted(range(len(terms)), key=lambda i: len(lists[i]))
        found = lists[order[0]].astype(np.int64) - order[0]
        for i in order[1:]:
            if not len(found):
                break
            at = np.minimum(np.searchsorted(lists[i], found + i), len(lists[i]) - 1)
            found = found[lists[i][at] == found + i]
        return found[self.document(found) == self.document(found + len(terms) - 1)]

    def near(self, terms: np.ndarray, distance: int) -> np.ndarray:
        """Positions of the rarest term that have all the others within ``distance`` words in the same document."""
        lists = sorted((self.postings(t) for t in terms), key=len)
        found = lists[0].astype(np.int64)
        for other in lists[1:]:
            low = np.maximum(found - distance, self.first[self.document(found)])
            high = np.minimum(found + distance + 1, self.first[self.document(found) + 1])
            found = found[np.searchsorted(other, high) > np.searchsorted(other, low)]
        return found


def _hashed_words(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """``word_hashes`` of a segment's texts, taken a megabyte at a time, as hashing needs many times a text's size."""
    parts = [word_hashes(part["text"], alphanumeric_words()) for part in bounded_batches([batch], "text")]
    before = np.cumsum([0] + [len(words) for words, _ in parts])
    return np.concatenate([words for words, _ in parts]), np.concatenate([[0], *(first[1:] + n for (_, first), n in zip(parts, before, strict=False))])


def build_index(docs: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """Positional index of ``docs`` (``doc_id``, ``text``), one row per segment.

    ``wanted`` (from ``term_set``) limits the postings to terms that will be
    searched for, and a few others.  Null and empty texts have no words; repeated rows are
    indexed as often as they occur.
    """

    def segments(batches):
        for batch in bounded_batches(batches, "text", SEGMENT_BYTES):
            words, first = _hashed_words(batch)
            s = Segment.build(words, first, wanted)
            yield pa.record_batch({
                "doc_ids": pa.array([batch["doc_id"].to_numpy(zero_copy_only=False)], pa.list_(pa.int64())),
                "first": pa.array([s.first.astype(np.int32)], pa.list_(pa.int32())),
                "terms": pa.array([s.terms.view(np.int64)], pa.list_(pa.int64())),
                "starts": pa.array([s.starts.astype(np.int32)], pa.list_(pa.int32())),
                "positions": pa.array([s.positions], pa.list_(pa.int32()))})

    return docs.select("doc_id", "text").mapInArrow(segments, INDEX_SCHEMA)


def _segments(batches):
    for batch in batches:
        for i in range(batch.num_rows):
            doc_ids, first, terms, starts, positions = (batch[name][i].values.to_numpy() for name in ("doc_ids", "first", "terms", "starts", "positions"))
            yield doc_ids, Segment(first, terms.view(np.uint64), starts, positions)


def phrase_matches(index: DataFrame, phrases: dict[str, list[str]]) -> DataFrame:
    """``doc_id``, ``phrase`` and word ``position`` of every exact occurrence of the named phrases."""
    return _matches(index, phrases, lambda segment, terms: segment.phrase(terms))


def proximity_matches(index: DataFrame, groups: dict[str, list[str]], distance: int) -> DataFrame:
    """As ``phrase_matches``, for terms in any order within ``distance`` words of the rarest one."""
    return _matches(index, groups, lambda segment, terms: segment.near(terms, distance))


def _matches(index: DataFrame, named: dict[str, list[str]], search) -> DataFrame:
    terms = {k: word_hashes(pa.array([" ".join(v)]), alphanumeric_words())[0] for k, v in named.items()}

    def matches(batches):
        for doc_ids, segment in _segments(batches):
            for name, hashes in terms.items():
                if len(hashes) and len(found := search(segment, hashes)):
                    doc = segment.document(found)
                    yield pa.record_batch({"doc_id": doc_ids[doc], "phrase": pa.array([name] * len(found)),
                                           "position": (found - segment.first[doc]).astype(np.int64)})

    return index.mapInArrow(matches, "doc_id long, phrase string, position long")


def benchmark_windows(items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The distinct windows of each benchmark item: ``item_id``, as text and empty for null, and ``terms``, their hashes.

    An item shorter than ``size`` words is one window, one without words none.
    """

    def windows(batches):
        for batch in bounded_batches(batches, "text"):
            words, first = word_hashes(batch["text"], alphanumeric_words())
            words = words.view(np.int64)
            for item, a, b in zip(batch["item_id"], first[:-1], first[1:], strict=True):
                if b > a:
                    cut = np.lib.stride_tricks.sliding_window_view(words[a:b], min(size, b - a))
                    for part in np.array_split(cut, len(cut) // 10_000 + 1):
                        yield pa.record_batch({"item_id": pa.array([item.as_py()] * len(part)), "terms": pa.array(list(part), pa.list_(pa.int64()))})

    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text")
    return named.mapInArrow(windows, "item_id string, terms array<long>").distinct()


def term_set(windows: DataFrame) -> np.ndarray:
    """A bit for each possible start of a term's hash, set if a window has such a term."""
    start = F.shiftrightunsigned("term", 64 - TERM_BITS)
    words = (windows.select(F.explode("terms").alias("term")).select(start.alias("start")).distinct()
             .groupBy(F.shiftright("start", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(start & 63 as int)))").alias("bits")).toArrow())
    wanted = np.zeros(1 << TERM_BITS - 6, np.uint64)
    wanted[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return wanted


def _window_hits(index: DataFrame, windows: DataFrame) -> DataFrame:
    """Where the given windows occur: ``spans`` of hit words and ``items`` of each document of a segment that has any."""
    by_window: dict[bytes, tuple[np.ndarray, list[str]]] = {}
    rows = windows.toArrow()
    for item, terms in zip(rows["item_id"].to_pylist(), rows["terms"], strict=True):
        window = terms.values.to_numpy().view(np.uint64)
        by_window.setdefault(window.tobytes(), (window, []))[1].append(item)

    def hits(batches):
        for batch in batches:
            for segment_id, (_, segment) in zip(batch["segment"].to_pylist(), _segments([batch]), strict=True):
                marks = np.zeros(int(segment.first[-1]) + 1, np.int32)
                items_of: dict[int, set[str]] = {}
                for window, names in by_window.values():
                    found = segment.phrase(window)
                    if len(found):
                        np.add.at(marks, found, 1)
                        np.add.at(marks, found + len(window), -1)
                        for doc in np.unique(segment.document(found)):
                            items_of.setdefault(int(doc), set()).update(names)
                hit = np.cumsum(marks) > 0
                for doc, names in items_of.items():
                    a, b = segment.first[doc:doc + 2]
                    edges = np.flatnonzero(np.diff(np.concatenate(([False], hit[a:b], [False]))))
                    yield pa.record_batch({"segment": pa.array([segment_id]), "doc": pa.array([doc], pa.int32()), "items": pa.array([sorted(names)]),
                                           "starts": pa.array([edges[::2]], pa.list_(pa.int64())), "ends": pa.array([edges[1::2]], pa.list_(pa.int64()))})

    return index.mapInArrow(hits, "segment string, doc int, items array<string>, starts array<long>, ends array<long>")


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """For each document, how many of its words lie in a benchmark window, and of which items.

    A document counts as contaminated when a twentieth of its words or more
    are hit.  Documents without words have no hits, items without words none
    either, and an item without an id goes by an empty one.  Windows are
    searched for in blocks, so a task never holds a whole large benchmark.
    """
    windows = stage(benchmark_windows(items, size), "benchmark-windows")
    index = stage(build_index(docs, term_set(windows)).withColumn("segment", F.expr("uuid()")), "term-postings")
    blocks = windows.count() // BLOCK_WINDOWS + 1
    block = F.pmod(F.xxhash64("item_id", "terms"), F.lit(blocks))
    hits = reduce(DataFrame.unionByName, (stage(_window_hits(index, windows.where(block == i)), "window-hits") for i in range(blocks)))

    document = ["segment", "doc"]
    earlier = Window.partitionBy(*document).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.select(*document, F.inline(F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end"))))
    fresh = F.col("end") - F.greatest("start", F.max("end").over(earlier))
    words = spans.withColumn("fresh", F.greatest(fresh, F.lit(0))).groupBy(*document).agg(F.sum("fresh").alias("n_hit"))
    found = hits.groupBy(*document).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    bounds = F.arrays_zip(F.col("doc_ids").alias("doc_id"), F.col("first").alias("start"), F.slice("first", 2, F.size("doc_ids")).alias("end"))
    texts = (index.select("segment", F.posexplode(bounds).alias("doc", "of")).where("of.end is not null")
             .select(*document, "of.doc_id", (F.col("of.end") - F.col("of.start")).cast("long").alias("n_words")))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return texts.join(words.join(found, document), document, "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"), ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overlap of every training document with the benchmark's items."""
    return contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
