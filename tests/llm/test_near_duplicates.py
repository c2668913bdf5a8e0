import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roomsense.llm.components import connected_components
from roomsense.llm.near_duplicates import near_duplicate_groups, shingle_sets
from roomsense.llm.vector_duplicates import near_duplicate_vectors


def components(n, links):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in range(n)}


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_match_all_pairs(make_docs, prose, edited):
    base = prose(1, 200)
    texts = ([None, "", " \n", "one two", "One  TWO", "a b c d e", base, base, prose(2, 3000), prose(2, 3000) + " end"]
             + [edited(base, i, 0.004 * (i % 15)) for i in range(60)] + [prose(100 + i, 30) for i in range(20)])
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    rows = near_duplicate_groups(make_docs(texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == components(len(texts), links)
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in enumerate(sets)}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    assert near_duplicate_groups(make_docs(texts).where("false")).count() == 0


def test_shingles_ignore_ascii_case_only():
    a, b, c = shingle_sets(pa.array(["É a b c d E", "É A B C D e", "é a b c d e"]))
    assert (a == b).all() and not np.isin(a, c).all()


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(5, i) for i in range(6, 60)] + [(5, 5), (7, 5)]
    edges = spark.createDataFrame(path + star, "a long, b long")
    found = {r.id: r.component for r in connected_components(edges).collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 5 for i in range(5, 60)}
    assert connected_components(edges.where("false")).count() == 0


def test_vectors_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(12, 16))
    vectors = [(centres[i % 12] + 0.12 * rng.normal(size=16)).tolist() for i in range(240)]
    rows = [(i, [float(x) for x in v], i % 12 % 3) for i, v in enumerate(vectors)]
    odd = [(240, None, 1), (241, [0.0] * 16, 1), (242, [float("nan")] * 16, 1), (243, vectors[0], None), (244, vectors[0], 0), (245, [x * 9 for x in vectors[0]], 0), (246, [None] * 16, 1)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows + odd if v and v[0] and label is not None and np.isfinite(v).all()}
    label = {i: k for i, _, k in rows + odd}
    links = [(a, b) for a in unit for b in unit if a > b and label[a] == label[b] and unit[a] @ unit[b] >= 0.93]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").withColumn("links", F.lit(1))
    for block in (2000, 7):
        monkeypatch.setattr("roomsense.llm.vector_duplicates.BLOCK", block)
        found = near_duplicate_vectors(table).collect()
        counts = np.bincount(np.array(links).ravel(), minlength=247)
        assert sum(r.n_links for r in found) >= 0.9 * counts.sum()
        assert all(r.n_links <= counts[r.vec_id] for r in found) and len(found) == 247
        assert {r.vec_id: r.component_id for r in found} == components(247, links)
    assert near_duplicate_vectors(table.where("false")).count() == 0


@pytest.mark.parametrize("share", [3, 1])
def test_links_inside_a_large_group_of_near_copies(spark, share):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(2400, 64))
    x[::share] = x[0] / np.linalg.norm(x[0]) + 0.03 * rng.normal(size=(len(x[::share]), 64))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.93).sum() - len(x)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    assert expected > 100_000
    assert near_duplicate_vectors(table).agg(F.sum("n_links")).first()[0] >= 0.99 * expected


def test_vectors_of_each_length_are_linked(spark):
    rng = np.random.default_rng(6)
    vectors = [rng.normal(size=n) for n in [16] * 40 + [24] * 30 + [99]]
    rows = [(2 * i + copy, (v * (1 + copy)).tolist(), 0) for i, v in enumerate(vectors) for copy in range(2 if len(v) < 99 else 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {r.vec_id: (r.n_links, r.component_id) for r in near_duplicate_vectors(table).collect()}
    assert found == {i: (1, i - i % 2) for i in range(140)} | {140: (0, 140)}
