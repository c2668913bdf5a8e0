import gc
import hashlib
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roomsense.llm import decontaminate
from roomsense.llm.decontaminate import build_index, contamination, phrase_matches, proximity_matches
from roomsense.llm.licenses import TEMPLATES, license_matches, patience_alignment
from roomsense.llm.line_runs import without_repeated_lines
from roomsense.llm.packing import WordTokenizer, document_pieces, pack
from roomsense.llm.quality import accepted_documents, fit_quality, fit_trees, score_documents
from roomsense.llm.sharding import lookup_table, place


@pytest.fixture(scope="module")
def tokenizer():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_and_places_cover_every_token(make_docs, prose, tokenizer):
    texts = [None, "", " ", "It's THE'S <|endoftext|>x <|ENDOFTEXT|> İ. ΑΣ. 12x3,٣ a　b \x1cq ñÑ ẞ ﬁ é", prose(1, 9000)] + [prose(i, 20 * i) for i in range(2, 40)]
    plain = Tokenizer.from_file(tokenizer)
    cut = document_pieces(make_docs(texts), tokenizer, 512).cache()
    rows = pack(cut, 512, group_pieces=20).collect()
    ids = {i: np.array([*plain.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in enumerate(texts)}
    pieces = {(r.doc_id, r.piece): r for r in rows}
    assert len(pieces) == len(rows) == sum(-(-len(x) // 512) for x in ids.values())
    for (doc, piece), r in pieces.items():
        part = ids[doc][512 * piece:512 * piece + 512]
        assert (r.start, r.length, r.ids_crc32) == (512 * piece, len(part), zlib.crc32(part.tobytes()))
    sequences = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 512
    assert pack(cut, 512).select("sequence_id").distinct().count() <= sum(map(len, ids.values())) // 512 + 2


def test_new_words_are_split_in_one_pass(prose, tokenizer, monkeypatch):
    class Counted:
        pattern, calls = WordTokenizer._PARTS, 0

        def findall(self, text):
            self.calls += 1
            return self.pattern.findall(text)

    monkeypatch.setattr(WordTokenizer, "_PARTS", counted := Counted())
    # made-up texts; some words must be tokenised whole, in between others and at both ends
    texts = ["İx it's <|endoftext|>y Straße", prose(1), None, "ΑΣ \x1c ok'LL <|z"]
    plain = Tokenizer.from_file(tokenizer)
    found = WordTokenizer(tokenizer).encode(texts)
    assert [x.tolist() for x in found] == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert counted.calls == 1


def test_workers_keep_no_tokenizer_after_a_task(spark, make_docs, tokenizer):
    def kept(batches):
        for batch in batches:
            found = sum(type(x).__name__ == "WordTokenizer" for x in gc.get_objects())
            yield pa.record_batch([pa.array([found] * len(batch))], ["n"])

    document_pieces(make_docs(["made up words"] * 8), tokenizer).collect()
    assert spark.range(0, 64, 1, 8).mapInArrow(kept, "n long").agg(F.max("n")).first()[0] == 0


def contaminated(texts, items):
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts + items]
    docs, items, out = words[:len(texts)], words[len(texts):], {}
    for i, doc in enumerate(docs):
        hit, names = set(), []
        for k, item in enumerate(items):
            n = min(13, len(item))
            windows = {tuple(item[a:a + n]) for a in range(len(item) - n + 1)} if item else set()
            at = [a for a in range(len(doc) - n + 1) if tuple(doc[a:a + n]) in windows]
            hit.update(j for a in at for j in range(a, a + n))
            names += [str(k)] * bool(at)
        out[i] = (len(doc), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(doc))
    return out


def test_contamination_matches_a_plain_search(spark, make_docs, prose, monkeypatch):
    items = [prose(1, 30), prose(2, 13), "Short item é", "", None, prose(1, 30)] + ["same " * 20] * 7
    texts = [None, "", "?!", items[0].upper(), prose(3, 800) + " " + items[1], "short, ITEM é!", "short item", "same " * 15, items[0][:60], prose(4, 50)]
    table = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = contamination(make_docs(texts), table).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == contaminated(texts, items)
    assert not any(r.contaminated for r in contamination(make_docs(texts), table.where("false")).collect())
    monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", 20)
    assert sorted(map(tuple, contamination(make_docs(texts), table).collect())) == sorted(map(tuple, rows))


def test_phrases_and_near_terms(make_docs):
    index = build_index(make_docs(["a b c a b", "b a", None, "c x x x a b"]))
    assert {tuple(r) for r in phrase_matches(index, {"ab": ["a", "b"], "none": ["q"]}).collect()} == {(0, "ab", 0), (0, "ab", 3), (3, "ab", 4)}
    assert {r.doc_id for r in proximity_matches(index, {"near": ["c", "b"]}, 3).collect()} == {0}


def test_later_line_runs_go(make_docs):
    run = [f"line {i} " + " ".join(f"t{i}{j}" for j in range(18)) for i in range(4)]
    texts = ["\n".join(["own start", *run, "own end"]), "\n".join(["other", *run, "last"]), "\n".join(run[:2]), None, "", "\n".join([*run, "", *run])]
    rows = {r.doc_id: r for r in without_repeated_lines(make_docs(texts)).collect()}
    assert [rows[i].text for i in range(6)] == [texts[0], "other\nlast", texts[2], None, "", ""]
    assert [(rows[i].n_lines, rows[i].n_removed) for i in range(6)] == [(6, 0), (6, 4), (2, 0), (0, 0), (0, 0), (8, 8)]
    assert without_repeated_lines(make_docs(texts).where("false")).count() == 0


def test_runs_of_uneven_lines_go_to_their_last_line(make_docs):
    def lines(name, *sizes):
        return [" ".join(f"{name}{i}x{j}" for j in range(n)) for i, n in enumerate(sizes)]

    runs = [lines("a", 60, 20, 20), lines("b", 20, 20, 60), lines("c", 5, 30, 70, 1, 48), lines("d", 20, 20, 9)]
    texts = ["\n".join(["before", *run, "after"]) for run in runs] + ["\n".join(["new", *run, "end"]) for run in runs]
    texts.append("\n".join([*runs[0][1:], *runs[2][2:4]]))
    rows = {r.doc_id: r for r in without_repeated_lines(make_docs(texts)).collect()}
    assert [rows[i].text for i in range(4)] == texts[:4]
    assert [rows[i].text for i in range(4, 9)] == ["new\nend"] * 3 + [texts[7], "\n".join(runs[0][1:]) + "\n"]
    assert [rows[i].n_removed for i in range(4, 9)] == [3, 3, 5, 0, 2]


def test_licenses_in_long_and_repeated_text(make_docs, prose):
    mit = TEMPLATES["MIT"].replace("software", "Software,")
    texts = [None, "", prose(1, 3000) + " " + mit + prose(2, 200), "the license of software", "Released under the MIT License.\n" * 3, mit + mit, TEMPLATES["BSD-3-Clause"]]
    found = {(r.doc_id, r.license) for r in license_matches(make_docs(texts)).collect()}
    assert found == {(2, "MIT"), (4, "MIT notice"), (5, "MIT"), (6, "BSD-3-Clause")}


def test_licenses_in_copies_that_follow_each_other(make_docs, prose):
    notice = "Released under the MIT License."
    bodies = [f"{TEMPLATES['MIT']} {TEMPLATES['MIT']}", " ".join([TEMPLATES["MIT"]] * 9), f"{notice} {notice}", f"{notice} Some words between. {notice}"]
    found = license_matches(make_docs([f"{prose(1, 300)} {body} {prose(2, 300)}" for body in bodies])).collect()
    assert {(r.doc_id, r.license, r.coverage, r.first_word) for r in found} == {(0, "MIT", 1, 300), (1, "MIT", 1, 300), (2, "MIT notice", 1, 300), (3, "MIT notice", 1, 300)}


def test_usual_notices_of_each_licence(make_docs, prose):
    gpl = TEMPLATES["GPL-3.0"]
    notices = {
        "Licensed under the MIT license.": {"MIT notice"},
        "Distributed under the terms of the MIT License": {"MIT notice"},
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.": {"BSD notice"},
        "released under the 3-clause BSD license": {"BSD-3-Clause notice"},
        "licensed under the GNU General Public License, version 2": {"GPL-2.0 notice"},
        "licensed under the GNU General Public License, version 3": {"GPL-3.0 notice"},
        "licensed under the GNU Lesser General Public License, version 3": {"LGPL-3.0 notice"},
        "licensed under the GNU Affero General Public License, version 3": {"AGPL-3.0 notice"},
        "licensed under the LGPLv3. " + "Other words. " * 20 + "Parts are licensed under the GPLv3": {"LGPL-3.0 notice", "GPL-3.0 notice"},
        gpl: {"GPL-3.0"},
        gpl.replace("version 3", "version 2"): {"GPL-2.0"},
        gpl.replace("General", "Lesser General"): {"LGPL-3.0"},
        gpl.replace("General", "Affero General"): {"AGPL-3.0"},
        "licensed under CC BY-NC-SA 4.0": {"CC-BY-NC-SA-4.0 notice"},
        "licensed under CC BY 4.0": {"CC-BY-4.0 notice"},
        "the license under which it was released": set(),
    }
    rows = license_matches(make_docs([f"{prose(1, 50)} {text} {prose(2, 50)}" for text in notices])).collect()
    assert {text: {r.license for r in rows if r.doc_id == i} for i, text in enumerate(notices)} == notices


def test_patience_alignment_keeps_order():
    pairs = patience_alignment(list("xxabcdyyefg"), list("abcqdefg"))
    assert [a for a, _ in pairs] == sorted({a for a, _ in pairs}) and len(pairs) == 7
    assert patience_alignment([], list("ab")) == []


def test_shards_take_nearly_equal_turns_and_few_keys_move(spark, make_docs):
    names = [f"s{i}" for i in range(9)]
    table = {r.slot: r.shard for r in lookup_table(spark, names, 1009).collect()}
    nxt = {n: 0 for n in names}
    start_skip = spark.createDataFrame([(n,) for n in names], "n string").select(
        "n", F.expr("pmod(xxhash64(n, 'start'), 1009)").alias("a"), F.expr("pmod(xxhash64(n, 'skip'), 1008) + 1").alias("b")).collect()
    order, owner = {r.n: (r.a, r.b) for r in start_skip}, {}
    while len(owner) < 1009:
        for n in names:
            while len(owner) < 1009:
                slot = (order[n][0] + nxt[n] * order[n][1]) % 1009
                nxt[n] += 1
                if slot not in owner:
                    owner[slot] = n
                    break
    assert table == owner
    fewer = {r.slot: r.shard for r in lookup_table(spark, names[:-1], 1009).collect()}
    assert sum(table[s] != fewer[s] for s in table if table[s] != "s8") < 1009 * 0.15
    docs = make_docs(["a"] * 50)
    assert place(docs.union(docs), "doc_id", names, 1009).distinct().count() == 50
    for bad in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            lookup_table(spark, bad)
    with pytest.raises(ValueError):
        lookup_table(spark, names, 1000)


def test_quality_on_held_out_documents(spark, make_docs, prose):
    texts = [prose(i, 80) if i % 2 else " ".join(w.upper() + "!!" for w in prose(i, 80).split()) for i in range(400)] + [None, ""]
    docs = make_docs(texts)
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)] + [(1, 1), (2, 1), (3, None), (9999, 1)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in score_documents(docs, model).collect()}
    held_out = [i for i in range(400) if zlib.crc32(str(i).encode()) % 4 == 2]
    assert len(scores) == 402 and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.7) == i % 2 for i in held_out]) > 0.97
    assert accepted_documents(docs, model).columns == docs.columns
    assert score_documents(docs, fit_quality(docs, labels.where("false"))).where("score = 0.5").count() == 402


def test_trees_learn_an_interaction():
    x = np.random.default_rng(0).normal(size=(4000, 5)).astype(np.float32)
    y = ((x[:, 0] > 0) != (x[:, 3] > 0.5)).astype(float)
    assert ((fit_trees(x[:3000], y[:3000]).scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95
    assert pa.array(fit_trees(x[:0], y[:0]).scores(x[:2])).to_pylist() == [0.5, 0.5]
