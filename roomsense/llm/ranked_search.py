"""Ranked search: the documents that match each item's words best.

A document's impact for a term grows with the term's occurrences and falls with
the document's length; a term's weight falls with the number of documents that
hold it.  An item's score is the sum of impact times weight over its terms.
For many items at once that is a matrix product: tiles of document impacts are
multiplied with tiles of the items' own vocabulary.  Impacts and weights are
integers, and every tile is cut so that its sums stay below 2^53, where float64
is exact.  So scores are exact integers and ties are true ties.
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

BEST = 20
#: Items, and bytes of their texts, that are searched for in one pass over the documents, on average.
BLOCK_ITEMS, BLOCK_BYTES = 512, 1 << 18
#: Documents and terms in one tile.
TILE_DOCUMENTS, TILE_TERMS = 512, 4_096
#: An impact is below a million, so sums of weights up to this give scores below 2^53.
TILE_WEIGHT = 2**53 // 10**6


class ItemBlock:
    """Items as a sparse matrix: ``times[i]`` occurrences of term ``slot[i]`` in item ``item[i]``."""

    def __init__(self, texts: pa.ChunkedArray):
        words, first = word_hashes(texts, alphanumeric_words())
        self.size = len(first) - 1
        self.vocabulary, slots = np.unique(words, return_inverse=True)
        entries, self.times = np.unique(np.repeat(np.arange(self.size), np.diff(first)) * len(self.vocabulary) + slots, return_counts=True)
        self.item, self.slot = np.divmod(entries, max(len(self.vocabulary), 1))

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Occurrences of the block's terms in each text (row, slot and number), and each text's number of words."""
        words, first = word_hashes(texts, alphanumeric_words())
        n = len(self.vocabulary)
        slot = np.minimum(np.searchsorted(self.vocabulary, words), max(n - 1, 0))
        known = self.vocabulary[slot] == words if n else np.zeros(len(words), bool)
        entries, times = np.unique(np.repeat(np.arange(len(first) - 1), np.diff(first))[known] * n + slot[known], return_counts=True)
        return *np.divmod(entries, max(n, 1)), times, np.diff(first)

    def tiles(self, weights: np.ndarray):
        """Ranges of terms with their dense matrix of weights for all items, which sum up to every item's weights."""
        left = self.times * weights[self.slot]
        while left.any():
            now = np.minimum(left, TILE_WEIGHT)
            left = left - now
            greatest = np.zeros(len(self.vocabulary), np.int64)
            np.maximum.at(greatest, self.slot, now)
            start = 0
            while start < len(greatest):
                stop = min(start + TILE_TERMS, start + max(1, int(np.searchsorted(np.cumsum(greatest[start:start + TILE_TERMS]), TILE_WEIGHT, side="right"))))
                dense, inside = np.zeros((stop - start, self.size)), (self.slot >= start) & (self.slot < stop)
                dense[self.slot[inside] - start, self.item[inside]] = now[inside]
                yield start, stop, dense
                start = stop


class Best:
    """The highest-scoring documents of every item so far; equal scores go to the smaller ``doc_id``."""

    def __init__(self, items: int, count: int):
        self.count, self.least = count, np.ones(items, np.int64)
        self.item, self.doc_id, self.score = (np.empty(0, np.int64) for _ in range(3))

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        row, item = np.nonzero(scores >= self.least)
        items, ids, found = (np.concatenate(x) for x in ((self.item, item), (self.doc_id, doc_ids[row]), (self.score, scores[row, item])))
        order = np.lexsort((ids, -found, items))
        place = np.arange(len(order)) - np.searchsorted(items[order], items[order])
        order = order[place < self.count]
        self.item, self.doc_id, self.score = items[order], ids[order], found[order]
        last = place[place < self.count] == self.count - 1
        self.least[self.item[last]] = self.score[last]


def document_frequencies(docs: DataFrame, block: ItemBlock) -> tuple[int, int, np.ndarray]:
    """Documents with a word, words in all documents, and the documents that hold each term of the block."""

    def count(batches):
        totals = np.zeros(len(block.vocabulary) + 2, np.int64)
        for batch in bounded_batches(batches, "text"):
            _, slot, _, lengths = block.counts(batch["text"])
            totals[2:] += np.bincount(slot, minlength=len(block.vocabulary))
            totals[:2] += (lengths > 0).sum(), lengths.sum()
        found = np.flatnonzero(totals)
        yield pa.record_batch({"place": found, "n": totals[found]})

    totals = np.zeros(len(block.vocabulary) + 2, np.int64)
    for place, n in docs.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n")).collect():
        totals[place] = n
    return int(totals[0]), int(totals[1]), totals[2:]


def _search(docs: DataFrame, item_ids: pa.Array, block: ItemBlock, count: int, id_type: str) -> DataFrame:
    """The best documents of each item in every task."""
    documents, words, frequencies = document_frequencies(docs, block)
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * frequencies + 1))).astype(np.int64)

    def search(batches):
        best, tiles = Best(block.size, count), list(block.tiles(weights))
        for batch in bounded_batches(batches, "text"):
            row, slot, times, lengths = block.counts(batch["text"])
            norm = 12 * (75 + 25 * lengths * documents // max(words, 1))
            impact = 1_000_000_000 * times // (1000 * times + norm[row])
            doc_ids = batch["doc_id"].to_numpy(zero_copy_only=False)
            for first in range(0, batch.num_rows, TILE_DOCUMENTS):
                here = slice(*np.searchsorted(row, (first, first + TILE_DOCUMENTS)))
                ids = doc_ids[first:first + TILE_DOCUMENTS]
                scores = np.zeros((len(ids), block.size), np.int64)
                for start, stop, dense in tiles:
                    impacts, inside = np.zeros((len(ids), stop - start)), (slot[here] >= start) & (slot[here] < stop)
                    impacts[row[here][inside] - first, slot[here][inside] - start] = impact[here][inside]
                    scores += (impacts @ dense).astype(np.int64)
                best.add(ids, scores)
        yield pa.record_batch([item_ids.take(pa.array(best.item)), pa.array(best.doc_id), pa.array(best.score)], ["item_id", "doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(search, f"item_id {id_type}, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, count: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``count`` documents that match each item best.

    ``docs`` needs a long ``doc_id`` and ``text``, ``items`` an ``item_id`` and
    ``text``; other columns are not read.  Words are runs of ASCII letters and
    digits and of all other characters beyond ASCII, A-Z in lower case; null
    has none.  Only scores above 0 are listed, equal ones by ``doc_id``.  Rows
    of one ``item_id``, null included, are one item with all their different
    texts.  A repeated document is ranked as often as it occurs.

    Items pass through the driver in blocks of bounded size, and every block is
    searched for in all documents.
    """
    items = stage(items.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), "\n").alias("text")), "search-items")
    rows, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = max(1, -(-rows // BLOCK_ITEMS), -(-size // BLOCK_BYTES))
    found = []
    for i in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).toArrow()
        ids = block["item_id"].combine_chunks()
        found.append(_search(docs, ids, ItemBlock(block["text"]), count, items.schema["item_id"].dataType.simpleString()))

    # Tasks leave their own best; those are thinned out in groups before all of an item's meet.
    best_first = [F.desc("score"), "doc_id"]
    few = (reduce(DataFrame.unionByName, found).withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(256)))
           .withColumn("rank", F.row_number().over(Window.partitionBy("item_id", "part").orderBy(*best_first))).where(F.col("rank") <= count))
    return (few.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*best_first))).where(F.col("rank") <= count)
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 documents of the corpus that match each benchmark item best."""
    return ranked_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
