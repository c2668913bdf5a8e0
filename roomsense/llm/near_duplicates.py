"""Near-duplicate documents by MinHash, confirmed on their full shingle sets.

Documents with equal shingle sets are one text from the start.  Signatures of
the remaining ones are cut into bands; documents that agree on a whole band
share a bucket.  First every document is compared with one mate, of the
smallest id in a bucket, and then with the most central one, which joins large
groups of copies with few comparisons each.  Only pairs of a bucket that still
lie in different components are then compared with each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsense.llm.components import connected_components
from roomsense.llm.tables import read_table
from roomsense.llm.text import bounded_batches, mixed, spaced_words, word_hashes
from roomsense.sources.sinks import stage

SHINGLE_WORDS = 5
#: Share of common shingles, in percent, from which two documents are linked.
SIMILAR_PERCENT = 75
#: With 32 bands of 4 minima a pair at the threshold misses every bucket 5 times in a million.
BANDS, BAND_ROWS = 32, 4
#: Equal minima of a linked pair: below this in fewer than one of a million (five deviations).
LEAST_EQUAL_MINIMA = 71

_FACTORS = mixed(np.arange(BANDS * BAND_ROWS, dtype=np.uint64), 1) | np.uint64(1)
_TERMS = mixed(np.arange(BANDS * BAND_ROWS, dtype=np.uint64), 2)
#: A signature keeps 4 bits of each minimum, followed by a free bit, and 12 such lanes in a long.
_LANES, _LANE_BITS = 12, 5
_ALL_LOW = sum(15 << _LANE_BITS * i for i in range(_LANES))
_ALL_FREE = sum(16 << _LANE_BITS * i for i in range(_LANES))
_LONGS = -(-BANDS * BAND_ROWS // _LANES)


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words.

    A text of fewer words is one shingle; one without words, or null, has none.
    """
    words, first = word_hashes(texts, spaced_words())
    runs = np.zeros(len(words), np.uint64)
    for i in range(min(size, len(words))):
        runs[:len(words) - i] = runs[:len(words) - i] * np.uint64(0x9E3779B97F4A7C15) + words[i:]
    runs = mixed(runs)
    sets = []
    for a, b in zip(first[:-1], first[1:], strict=True):
        if b - a >= size:
            sets.append(np.unique(runs[a:b - size + 1]))
        else:
            whole = np.uint64(b - a)
            for word in words[a:b]:
                whole = mixed(np.array([whole ^ word]), 3)[0]
            sets.append(np.array([whole] if b > a else [], np.uint64))
    return sets


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each universal hash function."""
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 512):
        np.minimum(least, (_FACTORS[:, None] * shingles[None, i:i + 512] + _TERMS[:, None]).min(axis=1), out=least)
    return least >> np.uint64(16)


def signature(least: np.ndarray) -> np.ndarray:
    """The low bits of the minima, packed into longs."""
    lanes = np.zeros(_LONGS * _LANES, np.int64)
    lanes[:len(least)] = (least & np.uint64(15)).astype(np.int64)
    return (lanes.reshape(_LONGS, _LANES) << _LANE_BITS * np.arange(_LANES)).sum(axis=1)


def _profiles(docs: DataFrame) -> DataFrame:
    """Per document: set size, a 128-bit digest of the set, band keys and a short signature."""

    def profiles(batches):
        salts = np.arange(1, BANDS + 1, dtype=np.uint64)
        for batch in bounded_batches(batches, "text"):
            sizes, sums, marks, bands, signatures = [], [], [], [], []
            for s in shingle_sets(batch["text"]):
                sizes.append(len(s))
                sums.append(s.sum(dtype=np.uint64))
                marks.append(np.bitwise_xor.reduce(mixed(s, 4), initial=np.uint64(0)))
                least = minima(s) if len(s) else np.empty(0, np.uint64)
                keys = salts[:len(least) // BAND_ROWS]
                for column in least.reshape(-1, BAND_ROWS).T:
                    keys = mixed(keys ^ column, 5)
                bands.append(keys.view(np.int64))
                signatures.append(signature(least))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_shingles": np.array(sizes, np.int64),
                "set_sum": np.array(sums, np.uint64).view(np.int64), "set_mark": np.array(marks, np.uint64).view(np.int64),
                "bands": pa.array(bands, pa.list_(pa.int64())), "signature": pa.array(signatures, pa.list_(pa.int64()))})

    return docs.mapInArrow(
        profiles, "doc_id long, n_shingles long, set_sum long, set_mark long, bands array<long>, signature array<long>")


def _sets(docs: DataFrame) -> DataFrame:
    def sets(batches):
        for batch in bounded_batches(batches, "text"):
            yield pa.record_batch({"id": batch["doc_id"], "shingles": pa.array([s.view(np.int64) for s in shingle_sets(batch["text"])], pa.list_(pa.int64()))})

    return docs.drop("id").mapInArrow(sets, "id long, shingles array<long>")


def _side(table: DataFrame, end: str, column: str) -> DataFrame:
    return table.select(F.col("id").alias(end), F.col(column).alias(f"{column}_{end}"))


def _may_match(a: Column, b: Column) -> Column:
    """Whether two signatures agree in as many minima as those of linked documents do.

    Adding all low bits to the difference of two longs carries into the free
    bit of just those lanes that differ.  Unequal minima may agree in their low
    bits, which lets a pair through but never rules one out.
    """
    unequal = sum((F.bit_count((a[i].bitwiseXOR(b[i]) + F.lit(_ALL_LOW)).bitwiseAND(F.lit(_ALL_FREE))) for i in range(_LONGS)), F.lit(0))
    return unequal <= BANDS * BAND_ROWS - LEAST_EQUAL_MINIMA


def _alike(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Pairs whose signatures do not rule a link out."""
    return (pairs.join(_side(signatures, "a", "signature"), "a").join(_side(signatures, "b", "signature"), "b")
            .where(_may_match(F.col("signature_a"), F.col("signature_b"))).select("a", "b"))


def _similar(percent: int) -> Column:
    """Whether ``shingles_a`` and ``shingles_b``, full sets, are similar enough for a link."""
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return (100 + percent) * common >= percent * (F.size("shingles_a") + F.size("shingles_b"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full shingle sets are similar enough."""
    return (pairs.join(_side(sets, "a", "shingles"), "a").join(_side(sets, "b", "shingles"), "b")
            .where(_similar(percent)).select("a", "b"))


def _several_parts(placed: DataFrame) -> DataFrame:
    """Members of the buckets that hold documents of more than one component."""
    split = placed.groupBy("bucket").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
    return placed.join(split.select("bucket"), "bucket", "left_semi")


def _with_sizes(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Add each member's set size ``n`` and how many of its shingles a document of another component has too (``common``)."""
    shingles = (members.select("id", "part").distinct().join(sets, "id")
                .select("id", "part", F.explode("shingles").alias("shingle")))
    crossing = shingles.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("shingle")
    common = shingles.join(crossing, "shingle", "left_semi").groupBy("id").agg(F.count("*").alias("common"))
    sizes = sets.select("id", F.size("shingles").alias("n")).join(common, "id", "left").select("id", "n", F.coalesce("common", F.lit(0)).alias("common"))
    return members.join(sizes, "id")


def _central_pairs(members: DataFrame) -> DataFrame:
    """Each member with its bucket's most central one: edited copies differ from their original less than from each other."""
    centre = members.groupBy("bucket").agg(F.min(F.struct((1 - F.col("common") / F.col("n")).alias("own"), "id", "part")).alias("centre"))
    return (members.join(centre, "bucket").where("part != centre.part")
            .select(F.least("id", "centre.id").alias("a"), F.greatest("id", "centre.id").alias("b")).distinct())


def _open_links(members: DataFrame, signatures: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between bucket mates of different components.

    A shingle that only one component has cannot be common to such a pair.  So
    the shingles a document shares with other components bound its similarity,
    and that bound rules out most mates in a large group of edited copies:
    first those that not even the shortest mate could match, then single pairs.
    The remaining mates are compared where they meet, in the first bucket they
    share: by signature, and then by their full sets.  So only links leave a
    bucket, however many edited copies just below the threshold it holds.
    """
    shortest = members.groupBy("bucket").agg(F.min("n").alias("shortest"))
    members = members.join(shortest, "bucket").where((100 + percent) * F.col("common") >= percent * (F.col("n") + F.col("shortest")))
    members = stage(_several_parts(members), "open-buckets")
    members = members.join(members.groupBy("id").agg(F.collect_set("bucket").alias("buckets")).join(signatures, "id").join(sets, "id"), "id")
    columns = ("id", "part", "n", "common", "buckets", "signature", "shingles")
    a, b = (members.select("bucket", *(F.col(c).alias(f"{c}_{end}") for c in columns)) for end in "ab")
    possible = (100 + percent) * F.least("common_a", "common_b") >= percent * (F.col("n_a") + F.col("n_b"))
    first_shared = F.col("bucket") == F.array_min(F.array_intersect("buckets_a", "buckets_b"))
    alike = _may_match(F.col("signature_a"), F.col("signature_b"))
    return (a.join(b, "bucket").where((F.col("id_a") < F.col("id_b")) & (F.col("part_a") != F.col("part_b")) & possible & alike & first_shared & _similar(percent))
            .select(F.col("id_a").alias("a"), F.col("id_b").alias("b")))


def near_duplicate_groups(docs: DataFrame, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    ``docs`` needs distinct long ``doc_id`` and ``text``; other columns are not
    read.  Documents that links connect share the smallest of their ids as
    ``component_id``, and that one is kept.  Texts without words are linked
    with nothing.
    """
    docs = docs.select("doc_id", "text")
    profiles = stage(_profiles(docs), "shingle-profiles")
    content = ["n_shingles", "set_sum", "set_mark"]
    first = profiles.where("n_shingles > 0").groupBy(content).agg(F.min("doc_id").alias("id"))
    distinct = profiles.join(first.select("id"), F.col("doc_id") == F.col("id"), "left_semi")
    signatures = distinct.select(F.col("doc_id").alias("id"), "signature")

    # Buckets with more than one document, their members and the smallest of them.
    entries = distinct.select(F.col("doc_id").alias("id"), F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.min("id").alias("a"), F.count("*").alias("members")).where("members > 1")
    members = stage(entries.join(shared, "bucket").select("bucket", "a", F.col("id").alias("b")), "bucket-members")
    candidates = members.select(F.col("b").alias("id")).distinct()
    sets = stage(_sets(docs.join(candidates, F.col("doc_id") == F.col("id"), "left_semi")), "shingle-sets")

    mates = members.where("a < b").groupBy("a", "b").agg(F.count("*").alias("shared"))
    closest = mates.groupBy("b").agg(F.max_by("a", F.struct("shared", -F.col("a"))).alias("a"))
    links = stage(_linked(_alike(closest, signatures), sets, percent), "first-links")

    so_far = connected_components(links)
    placed = (members.join(so_far, F.col("b") == F.col("id"), "left")
              .select("bucket", F.col("b").alias("id"), F.coalesce("component", "b").alias("part")))
    open_members = stage(_with_sizes(_several_parts(stage(placed, "bucket-parts")), sets), "open-members")
    central = stage(_linked(_alike(_central_pairs(open_members), signatures), sets, percent), "central-links")

    joined = connected_components(central.join(so_far.select(F.col("id").alias("a"), F.col("component").alias("part_a")), "a", "left")
                                  .join(so_far.select(F.col("id").alias("b"), F.col("component").alias("part_b")), "b", "left")
                                  .select(F.coalesce("part_a", "a").alias("a"), F.coalesce("part_b", "b").alias("b")))
    open_members = (open_members.join(joined.withColumnRenamed("id", "part"), "part", "left")
                    .withColumn("part", F.coalesce("component", "part")).drop("component"))
    open_members = _several_parts(stage(open_members.select("bucket", "id", "part"), "open-members"))
    more = stage(_open_links(stage(_with_sizes(open_members, sets), "open-members"), signatures, sets, percent), "further-links")
    components = connected_components(links.unionByName(central).unionByName(more))

    grouped = (profiles.select("doc_id", *content).join(first, content, "left")
               .select("doc_id", "n_shingles", F.coalesce("id", "doc_id").alias("id"))
               .join(components, "id", "left").select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id")))
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of near-duplicate documents in the corpus, and which document of each stays."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))
