import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from roomsense.llm import token_alignment
from roomsense.llm.token_alignment import aligned_tokens, document_alignments


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def spans(tokens):
    at, out = 0, []
    for token_id, data in tokens:
        out.append((token_id, at, at + len(data)))
        at += len(data)
    return out


def plain_alignment(text, a, b):
    """Both whole texts tokenised at once, and every token compared with every other."""
    if not text:
        return "", []
    letters = {c: bytes([i]) for i in range(256) for c in [next(k for k, v in SIGNS.items() if v == i)]}
    first = [(t, b"".join(letters[c] for c in a.id_to_token(t))) for t in a.encode(" " + text, add_special_tokens=False).ids]
    second = [(t, bytes([int(b.id_to_piece(t)[3:5], 16)]) if b.is_byte(t) else b.id_to_piece(t).replace("▁", " ").encode()) for t in b.encode(text)]
    if any(b"".join(x for _, x in side) != (" " + text).encode() for side in (first, second)):
        return "", []
    first, second = spans(first), spans(second)
    groups, start = [], 0
    for cut in sorted({end for *_, end in first} & {end for *_, end in second}):
        groups.append("|".join(",".join(str(t) for t, low, high in side if start <= low and high <= cut) for side in (first, second)))
        start = cut
    return ";".join(groups), [(x, y) for x, low, high in first for y, start, end in second if low < end and start < high]


SIGNS = token_alignment._signs()


def test_bytes_behind_signs():
    assert sorted(SIGNS.values()) == list(range(256))
    decoder = ByteLevel()
    assert all(decoder.decode([c]) == chr(i) for c, i in SIGNS.items() if i < 128)


@pytest.mark.parametrize("common", [1 << 18, 40, 1])
def test_equal_to_whole_texts_and_all_pairs(make_docs, prose, vocabularies, monkeypatch, common):
    monkeypatch.setattr(token_alignment, "COMMON_LINKS", common)
    texts = [None, "", " ", "  two  spaces ", "\n\n\tx \n y\r\n ", "a▁b", "▁", "<0x0A> <s> <|endoftext|>x", "naïve façade 北京 это 🙂‍ x", "don't  stop. Now 123456",
             "é é", "\x00 \x1c a\x85b", "x" * 3000, "unbelievable tokenization, misalignment", prose(1, 400), prose(1, 400), *(prose(i, 30) for i in range(2, 20))]
    a, b = Tokenizer.from_file(vocabularies[0]), SentencePieceProcessor(model_file=vocabularies[1])
    a.encode_special_tokens = True
    expected = [plain_alignment(t, a, b) for t in texts]
    found = Counter(pair for _, links in expected for pair in set(links))
    most = Counter()
    for (x, _), n in found.items():
        most[x] = max(most[x], n)
    rows = {r.doc_id: r for r in document_alignments(make_docs(texts), *vocabularies).collect()}
    assert len(rows) == len(texts)
    for i, (groups, links) in enumerate(expected):
        r, parts = rows[i], [g.split("|") for g in groups.split(";")] if groups else []
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else ""), texts[i]
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(x.split(",")) for x, _ in parts), sum(len(y.split(",")) for _, y in parts), len(parts))
        assert (r.n_links, r.n_best, r.count_sum) == (len(links), sum(found[p] == most[p[0]] for p in links), sum(found[p] for p in links))


def test_repeated_rows_and_no_rows(make_docs, vocabularies):
    docs = make_docs(["one text", None])
    rows = document_alignments(docs.union(docs), *vocabularies).collect()
    assert sorted((r.doc_id, r.count_sum / r.n_links if r.n_links else 0) for r in rows) == [(0, 2), (0, 2), (1, 0), (1, 0)]
    assert aligned_tokens(docs.where("false"), *vocabularies).count() == 0
    assert document_alignments(docs.where("false"), *vocabularies).count() == 0


def test_memory_is_bounded(make_docs, prose, vocabularies, monkeypatch):
    expected = [r.groups for r in aligned_tokens(make_docs([prose(i, 60) for i in range(9)]), *vocabularies).orderBy("doc_id").collect()]
    words = token_alignment.WordAlignments(*vocabularies)
    monkeypatch.setattr(token_alignment, "_CACHED_WORDS", 50)
    assert [words.of([prose(i, 60)])[1][0] for i in range(9)] == expected
    assert len(words.number) <= 120
