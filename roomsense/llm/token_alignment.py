"""Which tokens of two vocabularies cover the same text.

Both tokenizers' tokens are laid over the text's bytes.  Where a token of each
ends at the same byte, the text is cut; the tokens between two cuts form a
group, and inside it every two tokens that overlap are linked.  Counting in how
many documents two ids are linked tells which id of one vocabulary stands for
which of the other, as needed to move embeddings or log-probabilities across.

No token of either vocabulary reaches over the edge between a character and a
space after it.  So text is aligned word by word, and words seen before are
taken from memory.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from roomsense.llm.tables import read_table
from roomsense.llm.text import bounded_batches
from roomsense.sources.sinks import stage

#: Links found in at least one of this many are looked up in a broadcast table, which so has no more rows than this.
COMMON_LINKS = 1 << 18
#: Words and links that a worker remembers.
_CACHED_WORDS, _CACHED_LINKS = 500_000, 8_000_000

_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])
ALIGNED_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, links array<struct<a:int,b:int,times:int>>"


def common_cuts(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of a and of b end up to each place where a token of both ends."""
    a_at = dict(zip(a_ends.tolist(), range(1, len(a_ends) + 1), strict=True))
    b_at = dict(zip(b_ends.tolist(), range(1, len(b_ends) + 1), strict=True))
    ends = sorted(a_at.keys() & b_at.keys())
    return tuple(np.fromiter(map(at.__getitem__, ends), np.int64, len(ends)) for at in (a_at, b_at))


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, b_cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all overlapping tokens: the text between two ends, of whichever token, lies in one of each."""
    ends = np.sort(np.concatenate((a_ends, np.delete(b_ends, b_cuts - 1))), kind="stable")
    return np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)


def _signs() -> dict[str, int]:
    """The byte behind each character in which byte-level vocabularies are written."""
    seen = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordAlignments:
    """Aligned tokens of words, each led by a space, from a byte-level (a) and a piece vocabulary (b)."""

    _SPACE_AFTER_WORD = re.compile(r"(?<=\S) (?!\Z)")

    def __init__(self, byte_level: str, pieces: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(byte_level), SentencePieceProcessor(model_file=pieces)
        self.a.encode_special_tokens = True
        signs = _signs()
        tokens = map(self.a.id_to_token, range(self.a.get_vocab_size()))
        self.a_bytes = [bytes(signs.get(c, 0) for c in token or "") for token in tokens]
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode() for i, name in enumerate(names)]
        if any(re.search(r"\S ", piece.decode(errors="replace")) for piece in self.b_bytes):
            raise ValueError(f"{pieces} has pieces of several words")
        self.a_lengths, self.b_lengths = (np.array([len(x) for x in spelt]) for spelt in (self.a_bytes, self.b_bytes))
        self.pairs = len(self.a_bytes) * len(self.b_bytes)
        self.written = [f"{sign}{i}" for i in range(max(len(self.a_bytes), len(self.b_bytes))) for sign in ",;|"]
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.groups: list[str] = []
        self.sizes = np.empty((0, 4), np.int64)  # tokens a, tokens b, groups, and 1 if the tokens don't spell the word
        self.starts, self.links = np.zeros(1, np.int64), np.empty(0, np.int64)

    def _byte_level_ids(self, words: list[str]) -> list[list[int]]:
        """Ids of each word led by a space.  One of plain letters is never split, so it skips the steps that look for splits."""
        tokenize, space = self.a.model.tokenize, next(sign for sign, byte in _signs().items() if byte == 32)
        plain = [word.isascii() and word.isalpha() for word in words]
        others = iter(self.a.encode_batch_fast([" " + word for word, known in zip(words, plain, strict=True) if not known], add_special_tokens=False))
        return [[token.id for token in tokenize(space + word)] if known else next(others).ids for word, known in zip(words, plain, strict=True)]

    def _learn(self, words: list[str]) -> None:
        spaced = [" " + word for word in words]
        a_ids = self._byte_level_ids(words)
        b_ids = self.b.encode(words, num_threads=1)
        sides, spelt = ((self.a_bytes, a_ids), (self.b_bytes, b_ids)), "".join(spaced).encode()
        if any(b"".join(map(known.__getitem__, chain.from_iterable(ids))) != spelt for known, ids in sides):
            for i, word in enumerate(spaced):
                if any(b"".join(map(known.__getitem__, ids[i])) != word.encode() for known, ids in sides):
                    a_ids[i] = b_ids[i] = []
        n_a, n_b = (np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (a_ids, b_ids))
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (a_ids, b_ids))
        a_ends, b_ends = np.cumsum(self.a_lengths[a]), np.cumsum(self.b_lengths[b])
        a_cuts, b_cuts = common_cuts(a_ends, b_ends)
        in_a, in_b = overlaps(a_ends, b_ends, b_cuts)

        # Every word ends with a cut, so its groups and links follow from the tokens up to its end.
        last_a = np.cumsum(n_a)
        groups = np.diff(np.searchsorted(a_cuts, last_a, side="right"), prepend=0)
        self.sizes = np.concatenate((self.sizes, np.stack((n_a, n_b, groups, n_a == 0), axis=1)))
        self.starts = np.concatenate((self.starts, len(self.links) + np.searchsorted(in_a, last_a)))
        self.links = np.concatenate((self.links, a[in_a] * len(self.b_bytes) + b[in_b]))
        self.groups += self._written(a, b, a_cuts, b_cuts, np.cumsum(n_a + n_b))
        self.number.update(zip(words, range(len(self.number), len(self.groups)), strict=True))

    def _written(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray, ends: np.ndarray) -> list[str]:
        """Each word's groups as text: all ids in order, each led by the sign that stands before it."""
        ids, signs = np.empty(len(a) + len(b), np.int64), np.zeros(len(a) + len(b), np.int64)
        a_before, b_before = np.append(0, a_cuts), np.append(0, b_cuts)
        group_a, group_b = (np.searchsorted(cuts, np.arange(n), side="right") for cuts, n in ((a_cuts, len(a)), (b_cuts, len(b))))
        ids[np.arange(len(a)) + b_before[group_a]] = a
        ids[np.arange(len(b)) + a_before[group_b + 1]] = b
        signs[a_before[:-1] + b_before[:-1]] = 1
        signs[a_before[1:] + b_before[:-1]] = 2
        written = list(map(self.written.__getitem__, (3 * ids + signs).tolist()))
        return ["".join(written[start:end]) for start, end in pairwise([0, *ends.tolist()])]

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], tuple[np.ndarray, ...]]:
        """For all texts: their numbers of tokens a, tokens b and groups; their groups as ``a,a|b;a|b,b``; their distinct links.

        A link is a text's index, an id a, an id b, and how often they overlap.
        """
        if len(self.number) > _CACHED_WORDS or len(self.links) > _CACHED_LINKS:
            self._forget()
        split = [self._SPACE_AFTER_WORD.split(text) if text else [] for text in texts]
        new = {word for words in split for word in words} - self.number.keys()
        if new:
            self._learn(list(new))
        at = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64)
        first = np.cumsum([0, *map(len, split)])
        sizes = np.diff(np.concatenate((np.zeros((1, 4), np.int64), np.cumsum(self.sizes[at], axis=0)))[first], axis=0)
        spelt = sizes[:, 3] == 0
        numbers = at.tolist()
        groups = ["".join(map(self.groups.__getitem__, numbers[i:j]))[1:] if right else "" for (i, j), right in zip(pairwise(first.tolist()), spelt, strict=True)]

        text = np.repeat(np.arange(len(texts)), np.diff(first))
        at, text = at[spelt[text]], text[spelt[text]]
        counts = self.starts[at + 1] - self.starts[at]
        links = self.links[np.arange(counts.sum()) + np.repeat(self.starts[at] - np.cumsum(counts) + counts, counts)]
        distinct, times = np.unique(np.repeat(text, counts) * self.pairs + links, return_counts=True)
        text, links = np.divmod(distinct, self.pairs)
        return sizes[:, :3] * spelt[:, None], groups, (text, *np.divmod(links, len(self.b_bytes)), times)


@lru_cache(maxsize=1)
def _alignments(byte_level: str, pieces: str) -> WordAlignments:
    return WordAlignments(byte_level, pieces)


def aligned_tokens(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Tokens of each text in two vocabularies, in groups that cover the same bytes.

    ``byte_level`` is a byte-level vocabulary of the tokenizers library (a),
    ``pieces`` a sentencepiece model that starts every text with a space (b);
    a space is put before the text for both.  Special tokens in a text are
    plain text.  ``docs`` needs ``doc_id`` and ``text``; other columns are not
    read, and a repeated row gives a repeated result.

    Returns ``doc_id``, the counts ``n_a``, ``n_b`` and ``n_groups``, the
    ``groups`` as ids (``a1,a2|b1;a3|b2,b3``) and ``links``: every two ids whose
    tokens overlap, with how many ``times`` they do.  A text that is null or
    empty, or that either vocabulary does not spell byte by byte, has no tokens.
    """

    def aligned(batches):
        for batch in bounded_batches(batches, "text"):
            sizes, groups, (text, *links) = _alignments(byte_level, pieces).of(batch["text"].to_pylist())
            links = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in links], fields=list(_LINK))
            ends = np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), *map(pa.array, sizes.T), pa.array(groups, pa.string()),
                                   pa.ListArray.from_arrays(pa.array(ends), links)], ["doc_id", "n_a", "n_b", "n_groups", "groups", "links"])

    return docs.select("doc_id", "text").mapInArrow(aligned, ALIGNED_SCHEMA)


def link_counts(aligned: DataFrame) -> DataFrame:
    """In how many ``documents`` ids ``a`` and ``b`` are linked, and whether no other ``b`` is linked with ``a`` in more (``is_best``)."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count("*").alias("documents"))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).alias("is_best"))


def link_support(aligned: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Per row of ``aligned``, told apart by ``key``: ``n_links``, ``n_best`` of them, and the sum of their counts (``count_sum``).

    Links of very many documents are few, so those are looked up without a
    shuffle; only the others meet their counts by id.
    """
    total = counts.agg(F.sum("documents")).first()[0] or 0
    is_common = F.col("documents") * COMMON_LINKS >= total
    rows = aligned.select(key, F.inline("links")).join(F.broadcast(counts.where(is_common)), ["a", "b"], "left")
    rare = rows.where("documents is null").select(key, "a", "b", "times").join(counts.where(~is_common), ["a", "b"])
    sums = [F.sum("times").alias("n_links"), F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum")]
    parts = [part.groupBy(key).agg(*sums) for part in (rows.where("documents is not null"), rare)]
    return parts[0].unionByName(parts[1]).groupBy(key).agg(*(F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")))


def document_alignments(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Sizes of every document's alignment, a digest of its groups, and how usual its links are in the whole corpus."""
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    aligned = stage(aligned_tokens(docs, byte_level, pieces).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups", digest, "links"), "aligned-tokens")
    support = link_support(aligned, stage(link_counts(aligned), "link-counts"), "row")
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_links", "n_best", "count_sum")]
    return aligned.drop("links").join(support, "row", "left").select("doc_id", "n_a", "n_b", "n_groups", *filled, "groups_sha256")


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus's documents in the byte-level vocabulary of 50,257 ids and the piece vocabulary of 32,000."""
    folder = os.environ["TOKENIZER_DIR"]
    return document_alignments(read_table(spark, sf_dir, "documents"),
                               os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
