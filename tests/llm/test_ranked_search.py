import math
import re
from collections import Counter

import pytest

from roomsense.llm import ranked_search
from roomsense.llm.ranked_search import ranked_documents


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(texts, items, count):
    """Every item scored against every document, in whole numbers."""
    docs = [Counter(words(t)) for t in texts]
    n, total = sum(bool(d) for d in docs), sum(sum(d.values()) for d in docs)
    holding, out = Counter(w for d in docs for w in d), []
    for item, text in items.items():
        scores = []
        for i, d in enumerate(docs):
            norm = 75 + 25 * sum(d.values()) * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * d[w] // (1000 * d[w] + 12 * norm)) for w in words(text) if d[w])
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:count], 1)]
    return out


@pytest.mark.parametrize("limits", [{}, {"BLOCK_ITEMS": 3, "TILE_DOCUMENTS": 7, "TILE_TERMS": 5}, {"TILE_WEIGHT": 9_000}])
def test_equal_to_scoring_every_document(spark, make_docs, prose, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ranked_search, name, value)
    texts = [None, "", " ?! ", "É é e", "one", "one", "ONE one", *(prose(i, 10 * i, 60) for i in range(1, 60)), *[prose(5, 50, 60)] * 25, "long " * 5000]
    items = {0: prose(5, 20, 60), 1: "one", 2: None, 3: "", 4: "unknown", 5: "é_É", 6: "w1 " * 300 + "w2", 7: prose(1, 200, 60), 8: "long"}
    table = spark.createDataFrame([(i, t, 1) for i, t in items.items()], "item_id int, text string, rank int").repartition(2)
    rows = ranked_documents(make_docs(texts), table).collect()
    assert sorted(map(tuple, rows)) == sorted(plain_ranking(texts, items, 20))


def test_item_rows_of_one_id_and_no_rows(spark, make_docs):
    docs = make_docs(["a b", "b c", "d"])
    items = spark.createDataFrame([("x", "a"), ("x", "a"), ("x", "c"), (None, "d")], "item_id string, text string")
    found = ranked_documents(docs, items).collect()
    assert {(r.item_id, r.rank, r.doc_id) for r in found} == {("x", 1, 0), ("x", 2, 1), (None, 1, 2)}
    twice = ranked_documents(docs.union(docs), items).collect()
    assert sorted(r.doc_id for r in twice) == [0, 0, 1, 1, 2, 2] and len({(r.item_id, r.rank) for r in twice}) == 6
    assert ranked_documents(docs.where("false"), items).count() == 0
    assert ranked_documents(docs, items.where("false")).count() == 0
