"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised once where they are read; only lengths and checksums
travel on.  Groups of pieces are then packed side by side: each piece, longest
first, goes to the open sequence whose choice makes the sum of squared counts
of open sequences per residual gap smallest.  That keeps the gaps varied, so
that later pieces find one they fill exactly.
"""

from __future__ import annotations

import os
import zlib
from array import array
from itertools import chain, islice
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roomsense.llm.tables import read_table
from roomsense.llm.text import bounded_batches
from roomsense.sources.sinks import stage

SEQUENCE_TOKENS = 4096
#: Token that ends every document.
END_OF_DOCUMENT = 1
#: Pieces packed together on average. Larger groups leave fewer sequences part-filled.
GROUP_PIECES = 16_384
#: Words, and parts of words, whose ids a task remembers. Parts are mostly looked up soon after they were new.
_CACHED_WORDS, _CACHED_PARTS = 250_000, 100_000


def _byte_signs() -> dict[int, int]:
    """Byte-level vocabularies write bytes that are no visible Latin-1 signs as characters from 256 on."""
    hidden = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 255 and b != 173)]
    return {b: 256 + i for i, b in enumerate(hidden)}


_BYTE_SIGNS = _byte_signs()


class _Numbered(dict):
    """Numbers for new keys, in the order in which they are first looked up."""

    def __missing__(self, key: bytes | str) -> int:
        self[key] = number = len(self)
        return number


class _KnownIds:
    """Token ids of numbered strings, one after the other in one array."""

    def __init__(self):
        self.numbers = _Numbered()
        self.starts, self.lengths, self.ids = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)

    def new(self) -> list[bytes | str]:
        """Strings that have a number but no ids yet."""
        return list(islice(reversed(self.numbers), len(self.numbers) - len(self.starts)))[::-1]

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        """Ids of the next strings, joined, and how many each one has."""
        self.starts = np.concatenate((self.starts, len(self.ids) + np.cumsum(lengths) - lengths))
        self.lengths, self.ids = np.concatenate((self.lengths, lengths)), np.concatenate((self.ids, ids))

    def joined(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the strings with these numbers, joined, and where each string's ids end (from 0, one entry more)."""
        lengths = self.lengths[numbers]
        ends = np.append(0, np.cumsum(lengths))
        return self.ids[np.arange(ends[-1]) + np.repeat(self.starts[numbers] - ends[:-1], lengths)], ends


class WordTokenizer:
    """Token ids of texts, with words and parts of words seen before taken from memory.

    It serves tokenizers that ignore case and white space and split text into
    runs of letters, single digits, runs of other signs and English
    contractions.  The ids then equal those of the whole text.
    """

    #: Parts of words, and the line ends between words.
    _PARTS = regex.compile(r"\p{L}+|'(?:s|t|re|ve|m|ll|d)|\p{N}|[^\s\p{L}\p{N}]+|\n")

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.words, self.parts = _KnownIds(), _KnownIds()

    @staticmethod
    def _lowered(text: str) -> str:
        """Words in lower case; empty if parts of any might not be tokenised on their own."""
        if "<|" in text:  # could spell a special token
            return ""
        if not text.isascii() and (len(text.lower()) != len(text) or "\u03a3" in text or not is_normalized("NFC", text)):
            return ""
        return text.lower()

    def _learn_parts(self) -> None:
        ids, lengths = array("I"), []
        for part in self.parts.new():
            signs = part if part.isascii() and part.isprintable() else part.encode().decode("latin-1").translate(_BYTE_SIGNS)
            found = [t.id for t in self.tokenizer.model.tokenize(signs)] if part != "\n" else []
            ids.extend(found)
            lengths.append(len(found))
        self.parts.add(np.array(ids, np.uint32), np.array(lengths, np.int64))

    def _learn(self) -> None:
        if len(self.parts.numbers) > _CACHED_PARTS:
            self.parts = _KnownIds()
        # all new words are split at once, each with a line end behind it
        text = b"\n".join(self.words.new()).decode()
        words = text.split("\n")
        text = self._lowered(text) or "\n".join(map(self._lowered, words))
        line_end = self.parts.numbers["\n"]
        numbers = np.fromiter(map(self.parts.numbers.__getitem__, self._PARTS.findall(text + "\n")), np.int64)
        self._learn_parts()
        ids, ends = self.parts.joined(numbers)
        behind = np.flatnonzero(numbers == line_end)
        lengths = np.diff(ends[behind], prepend=0)
        whole = np.flatnonzero(np.diff(behind, prepend=-1) == 1)  # words without parts
        if len(whole):
            found = [np.array(self.tokenizer.encode(words[i], add_special_tokens=False).ids, np.uint32) for i in whole]
            ids = np.insert(ids, np.repeat(ends[behind[whole]], [len(x) for x in found]), np.concatenate(found))
            lengths[whole] = [len(x) for x in found]
        self.words.add(ids, lengths)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        if len(self.words.numbers) > _CACHED_WORDS:
            self.words = _KnownIds()
        words = [(text or "").encode().split() for text in texts]
        numbers = np.fromiter(map(self.words.numbers.__getitem__, chain.from_iterable(words)), np.int64)
        if len(self.words.numbers) > len(self.words.starts):
            self._learn()
        ids, ends = self.words.joined(numbers)
        return np.split(ids, ends[np.cumsum([len(w) for w in words])[:-1]])


def document_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut each document's tokens into pieces of at most ``size``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (tokens before it),
    ``length`` and ``ids_crc32``, the checksum of its ids as little-endian
    32-bit numbers.  A null or empty text is the end token alone.  Repeated
    rows give repeated pieces.
    """

    def pieces(batches):
        known = WordTokenizer(tokenizer)  # ends with the task: Python workers live on and would each keep one
        for batch in bounded_batches(batches, "text"):
            rows = []
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), known.encode(batch["text"].to_pylist()), strict=True):
                ids = np.append(ids, np.uint32(END_OF_DOCUMENT)).astype("<u4")
                rows += [(doc_id, i // size, i, len(part := ids[i:i + size]), zlib.crc32(part.tobytes())) for i in range(0, len(ids), size)]
            yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()), strict=True)],
                                  ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def sum_of_squares_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, taken in the given order.

    Moving one sequence from gap g to gap g - length changes the sum of squares
    by twice the difference of their counts, so one pass over the counts finds
    the best sequence; opening a new one is judged by the same sum.
    """
    counts, open_at = np.zeros(size + 1, np.int64), [[] for _ in range(size + 1)]
    sequence, offset, used = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, length in enumerate(lengths):
        change = 2 * (counts[:size + 1 - length] - counts[length:]) + 2
        change[0] -= 1 + 2 * counts[0]  # a full sequence is no open one
        change[counts[length:] == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        if change[best] > (2 * counts[size - length] + 1 if length < size else 0):
            gap, number, used = size, used, used + 1
        else:
            gap = best + length
            number = open_at[gap].pop()
            counts[gap] -= 1
        sequence[i], offset[i] = number, size - gap
        if gap > length:
            open_at[gap - length].append(number)
            counts[gap - length] += 1
    return sequence, offset


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length`` of 1 to ``size``.

    Pieces are dealt by hash to groups of about ``group_pieces`` that are
    packed independently, so neither a task nor the driver holds them all.
    """
    groups = max(1, -(-pieces.count() // group_pieces))

    def packed(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        sequence, offset = sum_of_squares_fit(group["length"].to_numpy(), size)
        return group.assign(sequence_id=group["pack_group"] * 2**32 + sequence, offset=offset).drop(columns="pack_group")

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return dealt.groupBy("pack_group").applyInPandas(packed, schema)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document in sequences of 4096 tokens of the lower-case word vocabulary."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stage(document_pieces(read_table(spark, sf_dir, "documents"), tokenizer), "document-pieces"))
