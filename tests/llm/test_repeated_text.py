import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from roomsense.llm import repeated_text
from roomsense.llm.repeated_text import common_prefixes, repeated_ranges, suffix_array, without_repeats


def plainly(texts, window=100):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - window + 1):
            if data[k:k + window] in seen:
                gone[k:k + window] = True
            seen.add(data[k:k + window])
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        out[i] = (len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), hashlib.sha256(kept).hexdigest())
    return out


@pytest.fixture
def texts(prose, edited):
    passage, base = prose(1, 60), prose(2, 150)
    return ([None, "", "short", base, base, "é" * 150, "ab" * 200, prose(3, 3000) + passage] + [prose(10 + i, 40) + passage + prose(50 + i, 40) for i in range(12)]
            + [edited(base, i, 0.05) for i in range(12)] + ["x" * 99, "x" * 99, "x" * 101])


def results(docs):
    rows = without_repeats(docs).withColumn("sha", F.sha2("kept", 256)).collect()
    return {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.sha) for r in rows}


def test_matches_a_plain_scan(make_docs, texts):
    assert results(make_docs(texts)) == plainly(texts)


def test_anchors_dealt_over_shards_are_merged(make_docs, texts, monkeypatch):
    monkeypatch.setattr(repeated_text, "repeated_ranges", lambda docs: repeated_ranges(docs, shard_bytes=2000, shard_stretches=2))
    assert results(make_docs(texts)) == plainly(texts)


def test_empty_table(make_docs):
    assert results(make_docs(["a"]).where("false")) == {}


@pytest.mark.parametrize("letters", [1, 2, 26])
def test_suffix_order_and_common_prefixes(letters):
    text = np.random.default_rng(letters).integers(97, 97 + letters, 700).astype(np.uint8)
    text[400:600] = text[:200]
    data, order = text.tobytes(), suffix_array(text)
    assert [data[i:i + 100] for i in order] == sorted(data[i:i + 100] for i in range(len(data)))
    shared = common_prefixes(text, order)
    for a, b, n in zip(order, order[1:], shared[1:], strict=False):
        assert data[a:a + n] == data[b:b + n] and (n == 100 or data[a + n:a + n + 1] != data[b + n:b + n + 1])
