"""Exact removal of byte strings that the corpus had before, by suffix arrays.

Every window of ``WINDOW`` bytes picks an anchor: the short string in it whose
hash is smallest.  Equal windows pick equal anchors, so only stretches around
anchors that occur more than once can hold repeated text.  A stretch that is
equal to an earlier one as a whole is settled by that.  The others are cut out
of their documents and brought together by anchor in shards; each shard sorts
its text into a suffix array, and suffixes with a common prefix of a window or
more show where a string occurs again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.tables import read_table
from roomsense.llm.text import RangeHashes, bounded_batches, utf8
from roomsense.sources.sinks import stage

#: Length in bytes from which a repeated string is removed.
WINDOW = 100
ANCHOR = 20
#: Bytes of text that one suffix array holds, about.
SHARD_BYTES = 2 << 20
#: Stretches around one anchor that one shard takes; those of more frequent anchors are dealt over several.
SHARD_STRETCHES = 10_000
#: Windows at neighbouring places around an anchor that shards are merged by at first.
NEIGHBOURS = 9


def suffix_array(text: np.ndarray, depth: int = WINDOW) -> np.ndarray:
    """Positions of ``text`` in the order of their first ``depth`` bytes or more.

    Suffixes are sorted by eight bytes, then groups of equal ones are refined
    by the rank of the suffix that follows the bytes compared so far, which
    doubles them each time.  Groups of one take no further part.
    """
    n = len(text)
    padded = np.concatenate((text, np.zeros(8, np.uint8)))
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:n + i]
    order = np.argsort(key, kind="stable")
    key = key[order]
    heads = np.concatenate(([True], key[1:] != key[:-1])) if n else np.empty(0, bool)
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(heads, np.arange(n), 0))
    width = 8
    while width < depth:
        at = np.flatnonzero(~(heads & np.append(heads[1:], True)))  # places in groups of two or more
        if not len(at):
            break
        members = order[at]
        group, following = rank[members], rank[np.minimum(members + width, n)]
        finer = np.argsort(group * (n + 1) + following + 1, kind="stable")
        order[at], group, following = members[finer], group[finer], following[finer]
        heads[at] = np.concatenate(([True], (group[1:] != group[:-1]) | (following[1:] != following[:-1])))
        rank[order[at]] = np.maximum.accumulate(np.where(heads[at], at, 0))
        width *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int = WINDOW) -> np.ndarray:
    """Bytes, up to ``depth``, that each suffix in ``order`` shares with the one before it.

    Where a suffix and its neighbour follow equal bytes, the suffixes one byte
    earlier are neighbours too and share one byte more (Kasai's rule).  So only
    the other places are compared byte by byte, and the rest count down from them.
    """
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    derived = np.zeros(n, bool)
    derived[1:] = (before[1:] > 0) & (before[:-1] == before[1:] - 1) & (text[:-1] == text[np.maximum(before[1:] - 1, 0)])
    shared = np.zeros(n, np.int64)
    open_ = np.flatnonzero(~derived & (before >= 0))
    limit = depth + int(np.diff(np.flatnonzero(np.append(~derived, True))).max(initial=1))
    while len(open_):
        a, b = open_ + shared[open_], before[open_] + shared[open_]
        inside = np.maximum(a, b) < n
        open_, a, b = open_[inside], a[inside], b[inside]
        open_ = open_[text[a] == text[b]]
        shared[open_] += 1
        open_ = open_[shared[open_] < limit]
    source = np.maximum.accumulate(np.where(derived, 0, at))
    return np.minimum(np.maximum(shared[source] - (at - source), 0), depth)[order]


def _stretches(docs: DataFrame) -> DataFrame:
    """One row per anchor place: the anchor's hash, the range of the windows that picked it, that range's hash,
    and how many bytes lead up to the anchor."""

    def stretches(batches):
        reach = WINDOW - ANCHOR + 1
        for batch in bounded_batches(batches, "text"):
            data, offsets = utf8(batch["text"])
            if len(data) < WINDOW:
                continue
            hashes = RangeHashes(data)
            low = hashes.windows(ANCHOR) & ~np.uint64(2**31 - 1)
            low |= np.arange(len(low), dtype=np.uint64)
            span = 1
            while 2 * span <= reach:
                low = np.minimum(low[:-span], low[span:])
                span *= 2
            low = np.minimum(low[:len(low) - (reach - span)], low[reach - span:]) & np.uint64(2**31 - 1)
            doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
            starts = np.flatnonzero(doc[:len(low)] == doc[WINDOW - 1:])
            anchor, doc = low[starts].astype(np.int64), doc[starts]
            if not len(starts):
                continue
            heads = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1]))))
            first, end = starts[heads], starts[np.append(heads[1:], len(starts)) - 1] + WINDOW
            anchor, doc = anchor[heads], doc[heads]
            yield pa.record_batch({
                "anchor": hashes.of(anchor, anchor + ANCHOR, 1).view(np.int64), "content": hashes.of(first, end, 2).view(np.int64),
                "doc_id": batch["doc_id"].take(pa.array(doc)), "start": first - offsets[doc], "length": end - first, "lead": anchor - first})

    return docs.select("doc_id", "text").mapInArrow(stretches, "anchor long, content long, doc_id long, start long, length long, lead long")


def _cut_out(docs: DataFrame, stretches: DataFrame) -> DataFrame:
    """The text of the given stretches, with their shard."""
    wanted = stretches.groupBy(F.col("doc_id").alias("cut_in")).agg(F.collect_list(F.struct("shard", "dealt", "lead", "start", "length")).alias("cuts"))

    def cut(batches):
        for batch in bounded_batches(batches, "text"):
            data, offsets = utf8(batch["text"])
            cuts = batch["cuts"].combine_chunks() if isinstance(batch["cuts"], pa.ChunkedArray) else batch["cuts"]
            counts, values = np.diff(cuts.offsets.to_numpy()), cuts.flatten()
            shard, dealt, lead, start, length = values.flatten()
            row = np.repeat(np.arange(batch.num_rows), counts)
            begin, length = offsets[row] + start.to_numpy(), length.to_numpy()
            ends = np.cumsum(length)
            places = np.arange(ends[-1]) + np.repeat(begin - ends + length, length)
            pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(np.append(0, ends).astype(np.int64)), pa.py_buffer(data[places])])
            yield pa.record_batch({"shard": shard, "dealt": dealt, "lead": lead, "doc_id": batch["doc_id"].take(pa.array(row)), "start": start, "piece": pieces.cast(pa.binary())})

    return (docs.select("doc_id", "text").join(wanted, F.col("doc_id") == F.col("cut_in")).drop("cut_in")
            .mapInArrow(cut, "shard long, dealt boolean, lead long, doc_id long, start long, piece binary"))


def repeated_in_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """Ranges of a shard's documents that are covered by windows with an earlier copy in it.

    Windows of dealt stretches that have none are named, so that shards with
    the same anchor can be merged.  Neighbouring ones share a row, with the name
    of the bytes common to all windows at these places around the anchor: where
    no other shard has those bytes, it has none of the windows.
    """
    shard = shard.sort_values(["doc_id", "start"], ignore_index=True)
    text, lengths = np.frombuffer(b"".join(shard["piece"]), np.uint8), shard["piece"].str.len().to_numpy()
    order = suffix_array(text)
    groups = np.cumsum(common_prefixes(text, order) < WINDOW)
    row = np.repeat(np.arange(len(shard)), lengths)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    whole = offset + WINDOW <= lengths[row]
    doc, doc_id = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)[::-1]
    place = (doc[row].astype(np.int64) << 34) + shard["start"].to_numpy()[row] + offset
    order, groups = order[whole[order]], groups[whole[order]]
    first = np.minimum.reduceat(place[order], heads := np.flatnonzero(np.diff(groups, prepend=-1)))
    later = place[order] != np.repeat(first, np.diff(np.append(heads, len(order))))
    again = np.unique(place[order[later]])
    cut = np.flatnonzero(np.diff(again, prepend=-2) != 1)
    start, last = again[cut], again[np.append(cut[1:], len(again)) - 1] if len(again) else again
    ranges = pd.DataFrame({"doc_id": doc_id[start >> 34], "start": start & (2**34 - 1), "length": last - start + WINDOW})
    alone = np.sort(order[~later])
    alone = alone[shard["dealt"].to_numpy()[row[alone]]]
    if not len(alone):
        return ranges.assign(name=0, name_2=0, windows=None, windows_2=None)
    before_anchor = shard["lead"].to_numpy()[row[alone]] - offset[alone]
    places = before_anchor // NEIGHBOURS
    heads = np.flatnonzero(np.concatenate(([True], (np.diff(places) != 0) | (np.diff(alone) != 1))))
    core = alone[heads] + before_anchor[heads] - places[heads] * NEIGHBOURS
    hashes = [RangeHashes(text, salt=salt) for salt in (0, 1)]
    name, name_2 = (h.of(core, core + WINDOW - NEIGHBOURS + 1).view(np.int64) for h in hashes)
    windows, windows_2 = (np.split(h.of(alone, alone + WINDOW).view(np.int64), heads[1:]) for h in hashes)
    open_ = pd.DataFrame({"doc_id": shard["doc_id"].to_numpy()[row[alone[heads]]], "start": place[alone[heads]] & (2**34 - 1), "length": 0,
                          "name": name, "name_2": name_2, "windows": windows, "windows_2": windows_2})
    return pd.concat([ranges.assign(name=0, name_2=0, windows=None, windows_2=None), open_], ignore_index=True)


def repeated_ranges(docs: DataFrame, shard_bytes: int = SHARD_BYTES, shard_stretches: int = SHARD_STRETCHES) -> DataFrame:
    """``doc_id``, ``start`` and ``length`` of ranges whose windows all start earlier too; ranges may overlap."""
    stretches = stage(_stretches(docs), "anchored-stretches")
    frequent = stretches.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    stretches = stage(stretches.join(frequent, "anchor", "left_semi"), "repeated-anchors")
    first = stretches.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "length", "lead")).alias("first"), F.count("*").alias("n"))
    first = stage(first, "distinct-stretches")
    copies = (stretches.join(first.where("n > 1").drop("n"), ["anchor", "content"])
              .where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") != F.col("first.start"))).select("doc_id", "start", "length"))

    several = first.groupBy("anchor").agg(F.count("*").alias("n"), F.sum("first.length").alias("bytes")).where("n > 1")
    shards = 1 + (several.agg(F.sum("bytes")).first()[0] or 0) // shard_bytes
    part = F.when(F.col("dealt"), F.pmod(F.xxhash64("first"), F.ceil(F.col("n") / shard_stretches))).otherwise(0)
    unsettled = (first.drop("n").join(several, "anchor").withColumn("dealt", F.col("n") > shard_stretches)
                 .select("dealt", "first.*", F.pmod(F.xxhash64("anchor", part), F.lit(shards)).alias("shard")))
    found = stage(_cut_out(docs, unsettled).groupBy("shard").applyInPandas(
        repeated_in_shard, "doc_id long, start long, length long, name long, name_2 long, windows array<long>, windows_2 array<long>"), "shard-repeats")
    return copies.unionByName(found.where("length > 0").select("doc_id", "start", "length")).unionByName(_merged(found))


def _merged(found: DataFrame) -> DataFrame:
    """Windows that are first in their shard but not in all shards."""
    names, open_ = ["name", "name_2"], found.where("length = 0")
    shared = open_.groupBy(names).agg(F.count("*").alias("n")).where("n > 1").select(names)
    alone = (open_.join(shared, names, "left_semi").select("doc_id", "start", F.posexplode(F.arrays_zip("windows", "windows_2")))
             .select("doc_id", (F.col("start") + F.col("pos")).alias("start"), F.col("col.windows").alias("name"), F.col("col.windows_2").alias("name_2")))
    first = alone.groupBy(names).agg(F.min(F.struct("doc_id", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return alone.join(first, names).where(F.struct("doc_id", "start") != F.col("first")).select("doc_id", "start", F.lit(WINDOW).cast("long").alias("length"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Each document without the bytes that a window with an earlier copy covers.

    A window is any string of ``WINDOW`` bytes inside one document; a copy is
    earlier in a document of smaller ``doc_id`` or further up in the same one.
    Windows are judged on the given texts.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (the
    remaining bytes, which a cut may leave inside a character).  Null texts
    are empty; ``doc_id`` must be distinct.
    """
    ranges = (repeated_ranges(docs).groupBy(F.col("doc_id").alias("repeats_in")).agg(F.collect_list(F.struct("start", "length")).alias("ranges")))

    def removed(batches):
        for batch in bounded_batches(batches, "text"):
            data, offsets = utf8(batch["text"])
            n_removed, n_spans, kept = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64), []
            for i, found in enumerate(batch["ranges"]):
                text = data[offsets[i]:offsets[i + 1]]
                if found.is_valid:
                    start, length = (found.values.field(k).to_numpy() for k in (0, 1))
                    marks = np.zeros(len(text) + 1, np.int64)
                    np.add.at(marks, start, 1)
                    np.add.at(marks, start + length, -1)
                    gone = np.cumsum(marks[:-1]) > 0
                    n_removed[i], n_spans[i] = gone.sum(), (np.diff(gone, prepend=False) & gone).sum()
                    text = text[~gone]
                kept.append(text.tobytes())
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_bytes": np.diff(offsets), "n_removed": n_removed, "n_spans": n_spans, "kept": kept})

    return (docs.select("doc_id", "text").join(ranges, F.col("doc_id") == F.col("repeats_in"), "left").drop("repeats_in")
            .mapInArrow(removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def text_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes or more that came before are removed."""
    kept = without_repeats(read_table(spark, sf_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
