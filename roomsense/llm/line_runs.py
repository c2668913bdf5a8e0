"""Removal of repeated runs of lines, such as boilerplate blocks and pasted passages.

The corpus is a sequence of line ids per document.  Distributed prefix doubling
sorts its suffixes: once they are ranked by their first 1, 2, 4, ... lines, the
ranks at two places that far apart rank them by twice as many.  Suffixes that
share their first lines are neighbours in this order, an interval with that
common prefix.  The first place of an interval in the corpus is the original,
and its run of lines goes at all later ones.

The intervals looked up are those of the shortest long enough runs that start
at a line and that end at a line.  The former reach the first line of every
maximal repeated run, the latter its last one, and together they leave no line
of it out.  So suffixes need no ranks by more lines than such a run has, and a
suffix leaves the sorting when no other one starts with the same lines.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roomsense.llm.tables import read_table
from roomsense.llm.text import RangeHashes, bounded_batches, spaced_words, utf8, word_spans
from roomsense.sources.sinks import stage

#: A run of lines counts as repeated text from this many words on; shorter ones recur by nature.
LEAST_WORDS = 50
#: A key that holds more than this share of all rows is looked up in a broadcast table, which has fewer than 1,000 rows for that reason.
HOT_SHARE = 0.001
#: A line's place.  Rows with the same id and text are one document.
PLACE = ["doc_id", "version", "line"]


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    line_bytes = np.ones(256, bool)
    line_bytes[10] = False
    return word_spans(data, offsets, line_bytes)


def shortest_runs(before: np.ndarray, first: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Number of lines of the shortest run with ``least_words`` words from each line on, and up to each line.

    ``before`` counts the words before each line and in all, ``first`` is the
    index of each document's first line (one entry more than documents).  Where
    no such run lies inside the document, or the second is also the first of
    another line, the number is 0.
    """
    lines, rows = np.arange(len(before) - 1), np.diff(first)
    last = np.searchsorted(before, before[:-1] + least_words) - 1
    start = np.searchsorted(before, before[1:] - least_words, side="right") - 1
    upward = (start >= np.repeat(first[:-1], rows)) & (last[start] != lines)
    return np.where(last < np.repeat(first[1:], rows), last - lines + 1, 0), np.where(upward, lines - start + 1, 0)


def doublings(onward: np.ndarray, upward: np.ndarray) -> np.ndarray:
    """How often the ranks at each line must be doubled for the runs it lies in; -1 outside of all runs.

    A run is covered by two runs of the longest power of two in it.
    """
    lines = np.arange(len(onward))
    starts = np.concatenate((lines, lines - upward + 1))
    lengths = np.concatenate((onward, upward))
    starts, lengths = starts[lengths > 0], lengths[lengths > 0]
    needed, power = np.full(len(lines), -1, np.int64), np.frexp(lengths)[1] - 1
    for p in np.unique(power):
        a, n = starts[power == p], lengths[power == p]
        inside = np.bincount(a, minlength=len(lines) + 1) - np.bincount(a + n, minlength=len(lines) + 1)
        needed[np.cumsum(inside[:-1]) > 0] = p
    return needed


def line_table(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every line that lies in a run of ``least_words`` words: its place, 128-bit id, and the runs from it on and up to it.

    Empty lines are no lines.
    """

    def lines(batches):
        for batch in bounded_batches(batches, "text"):
            data, offsets = utf8(batch["text"])
            start, end, first = _lines(data, offsets)
            word_start = word_spans(data, offsets, spaced_words())[0]
            onward, upward = shortest_runs(np.searchsorted(word_start, np.append(start, len(data))), first, least_words)
            needed = doublings(onward, upward)
            at = np.flatnonzero(needed >= 0)
            doc = np.searchsorted(first, at, side="right") - 1
            ids = [RangeHashes(data, salt=salt).of(start[at], end[at]).view(np.int64) for salt in (0, 1)]
            yield pa.record_batch({
                "doc_id": batch["doc_id"].take(pa.array(doc)), "version": batch["version"].take(pa.array(doc)), "line": at - first[doc],
                "id": ids[0], "id_2": ids[1], "onward": onward[at], "upward": upward[at], "doublings": needed[at]})

    return docs.select("doc_id", F.xxhash64("text").alias("version"), "text").mapInArrow(
        lines, "doc_id long, version long, line long, id long, id_2 long, onward long, upward long, doublings long")


def with_repeated(rows: DataFrame, key: list[str], groups: DataFrame, value: str) -> DataFrame:
    """``rows`` with the ``value`` that ``groups`` (one row per key, of ``n`` rows) has for their key; rows without one go.

    Rows of very frequent keys find it in a broadcast table and are spread over
    all tasks, so that no task gets more than a small share of them.
    """
    least = (groups.agg(F.sum("n")).first()[0] or 0) * HOT_SHARE
    hot = groups.where(F.col("n") > least).select(*key, F.col(value).alias("hot"))
    rest = groups.where(F.col("n") <= least).select(F.col(key[0]).alias("spread"), *key[1:], F.col(value).alias("cold"))
    spread = F.when(F.col("hot").isNull(), F.col(key[0])).otherwise(F.xxhash64(*PLACE))
    return (rows.join(F.broadcast(hot), key, "left").withColumn("spread", spread).join(rest, ["spread", *key[1:]], "left")
            .withColumn(value, F.coalesce("hot", "cold")).where(F.col(value).isNotNull()).drop("hot", "cold", "spread"))


def ranked(rows: DataFrame, key: list[str]) -> DataFrame:
    """``rows`` with the ``rank`` of their key in place of it.  Rows whose key no other row has go."""
    repeated = rows.groupBy(key).agg(F.count("*").alias("n")).where("n > 1").orderBy(key)
    ranks = stage(repeated.withColumn("new_rank", F.monotonically_increasing_id()), "line-ranks")
    return with_repeated(rows, key, ranks, "new_rank").drop(*key).withColumnRenamed("new_rank", "rank")


def suffix_ranks(lines: DataFrame) -> list[DataFrame]:
    """Ranks of the corpus's suffixes by their first 1, 2, 4, ... lines, as far as the runs of ``lines`` need them.

    Each table is written before the next is derived from it, so a lost
    executor costs one doubling at most.
    """
    ranks = [stage(ranked(lines, ["id", "id_2"]).dropDuplicates(PLACE), "suffix-ranks")]
    for power in range(ranks[0].agg(F.max("doublings")).first()[0] or 0):
        following = ranks[-1].select("doc_id", "version", (F.col("line") - (1 << power)).alias("line"), F.col("rank").alias("next_rank"))
        pairs = ranks[-1].where(F.col("doublings") > power).select(*PLACE, "doublings", "rank").join(following, PLACE)
        ranks.append(stage(ranked(stage(pairs, "rank-pairs"), ["rank", "next_rank"]), "suffix-ranks"))
    return ranks


def later_copies(lines: DataFrame) -> DataFrame:
    """Place and ``length`` of every run of ``lines`` that also starts earlier in the corpus.

    A run of any length is a common prefix of suffixes that have equal ranks,
    by the longest power of two in it, at its start and so far before its end.
    """
    tables = suffix_ranks(lines)
    upward = F.struct((F.col("line") - F.col("upward") + 1).alias("line"), F.col("upward").alias("length"))
    runs = (tables[0].select("doc_id", "version", F.explode(F.array(F.struct("line", F.col("onward").alias("length")), upward)).alias("run"))
            .select("doc_id", "version", "run.*").where("length > 0").withColumn("power", F.length(F.bin("length")) - 1)
            .withColumn("tail", F.expr("line + length - shiftleft(1L, power)")))
    ranks = reduce(DataFrame.unionByName, [t.select(*PLACE, "rank", F.lit(power).alias("power")) for power, t in enumerate(tables)])
    tails = ranks.select("doc_id", "version", F.col("line").alias("tail"), "power", F.col("rank").alias("tail_rank"))
    prefix = ["rank", "tail_rank", "length"]
    prefixes = stage(runs.join(ranks, [*PLACE, "power"]).join(tails, ["doc_id", "version", "tail", "power"]).select(*PLACE, *prefix), "run-prefixes")
    intervals = stage(prefixes.groupBy(prefix).agg(F.min(F.struct(PLACE)).alias("origin"), F.count("*").alias("n")).where("n > 1"), "prefix-intervals")
    return with_repeated(prefixes, prefix, intervals, "origin").where(F.struct(PLACE) != F.col("origin")).select(*PLACE, "length")


def without_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` with later copies of repeated line runs deleted, and ``n_lines`` and ``n_removed`` added.

    A line goes when it lies in a run of ``least_words`` words or more that
    also starts earlier: in a document of smaller ``doc_id``, or further up in
    the same one.  Copies are judged on the given texts, not on what is left.
    Null texts stay null and empty ones empty, without lines.  Rows equal in
    id and text are one document and get the same result each.  All other
    columns stay as they are, whatever their names, but for columns named
    ``n_lines`` or ``n_removed``, which are replaced.
    """
    copies = (later_copies(stage(line_table(docs, least_words), "corpus-lines"))
              .groupBy("doc_id", "version").agg(F.collect_list(F.struct("line", "length")).alias("copied_runs")))
    fields = [f for f in docs.schema.fields if f.name not in ("n_lines", "n_removed")]
    names = [f.name for f in fields]
    # Numbered columns cannot clash with those of the copies.
    numbered = docs.select(*(F.col(f"`{name}`").alias(f"column_{i}") for i, name in enumerate(names)))
    doc_id, text = (F.col(f"column_{names.index(name)}") for name in ("doc_id", "text"))
    text_column = f"column_{names.index('text')}"

    def cleaned(batches):
        for batch in bounded_batches(batches, text_column):
            data, offsets = utf8(batch[text_column])
            start, _, first = _lines(data, offsets)
            edges, texts, removed = np.append(start, len(data)), batch[text_column].to_pylist(), np.zeros(batch.num_rows, np.int64)
            for i, copied in enumerate(batch["copied_runs"]):
                if not copied.is_valid:
                    continue
                marks = np.zeros(first[i + 1] - first[i] + 1, np.int64)
                lines, lengths = (copied.values.field(k).to_numpy() for k in (0, 1))
                np.add.at(marks, lines, 1)
                np.add.at(marks, lines + lengths, -1)
                gone = np.cumsum(marks[:-1]) > 0
                line_edges = np.append(edges[first[i]:first[i + 1]], offsets[i + 1])
                keep = np.repeat(np.concatenate(([True], ~gone)), np.diff(np.concatenate(([offsets[i]], line_edges))))
                texts[i], removed[i] = data[offsets[i]:offsets[i + 1]][keep].tobytes().decode(), gone.sum()
            columns = [pa.array(texts, pa.string()) if name == "text" else batch[f"column_{i}"] for i, name in enumerate(names)]
            yield pa.record_batch([*columns, pa.array(np.diff(first)), pa.array(removed)], [*names, "n_lines", "n_removed"])

    schema = T.StructType([*fields, T.StructField("n_lines", T.LongType()), T.StructField("n_removed", T.LongType())])
    same = (doc_id == F.col("doc_id")) & (F.xxhash64(text) == F.col("version"))
    return numbered.join(copies, same, "left").drop("doc_id", "version").mapInArrow(cleaned, schema)


def line_deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without line runs that the corpus had before."""
    return without_repeated_lines(read_table(spark, sf_dir, "documents")).select("doc_id", "n_lines", "n_removed", "text")
