import random

from pyspark.sql import functions as F

from roomsense.llm.line_runs import without_repeated_lines


def lines_left(texts, least_words):
    """Every text's lines outside of runs that start earlier too, by comparing all pairs of lines."""
    docs = [[line for line in (text or "").split("\n") if line] for text in texts]
    places = [(d, i) for d, lines in enumerate(docs) for i in range(len(lines))]
    gone = set()
    for n, (d, i) in enumerate(places):
        for e, j in places[:n]:
            length = 0
            while i + length < len(docs[d]) and j + length < len(docs[e]) and docs[d][i + length] == docs[e][j + length]:
                length += 1
            if sum(len(line.split()) for line in docs[d][i:i + length]) >= least_words:
                gone.update((d, i + k) for k in range(length))
    return [[line for i, line in enumerate(lines) if (d, i) not in gone] for d, lines in enumerate(docs)]


def test_random_lines_match_all_pairs(make_docs):
    rng = random.Random(5)
    known = [" ".join(f"k{i}w{j}" for j in range(rng.choice([1, 1, 2, 3, 7]))) for i in range(12)] + [" ", "\t"]
    passages = [[rng.choice(known) for _ in range(rng.randrange(2, 40))] for _ in range(6)]
    texts = []
    for d in range(60):
        parts = [rng.choice(passages)[rng.randrange(3):] if rng.random() < 0.5 else [rng.choice(known), f"new {d}"] for _ in range(4)]
        texts.append("\n".join(line for part in parts for line in part))
    texts += [None, "", "\n\n", texts[3], "a\n" * 70]
    for least_words in (1, 9, 30):
        rows = {r.doc_id: r for r in without_repeated_lines(make_docs(texts), least_words).collect()}
        expected = lines_left(texts, least_words)
        assert [[line for line in (rows[d].text or "").split("\n") if line] for d in range(len(texts))] == expected
        assert [rows[d].n_lines - rows[d].n_removed for d in range(len(texts))] == [len(lines) for lines in expected]
        assert rows[60].text is None


def test_long_regular_lines_are_told_apart(make_docs):
    thue = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    other = thue.translate(str.maketrans("ab", "ba"))
    words = " ".join("xyz") + " "
    texts = [words + thue, words + other, words + thue]
    assert [r.n_removed for r in without_repeated_lines(make_docs(texts), 4).orderBy("doc_id").collect()] == [0, 0, 1]


def test_repeated_rows_and_clashing_columns(make_docs):
    passage = "\n".join(" ".join(f"{i}w{j}" for j in range(30)) for i in range(3))
    docs = make_docs([passage, "start\n" + passage])
    docs = docs.unionByName(docs).unionByName(docs.where("doc_id = 1").withColumn("text", F.lit("a short one")))
    odd = docs.withColumns({name: F.lit("own") for name in ("n_removed", "copied_runs", "version", "rank", "line", "a.b")})
    rows = without_repeated_lines(odd).collect()
    assert sorted((r.doc_id, r.text, r.n_removed) for r in rows) == [
        (0, passage, 0), (0, passage, 0), (1, "a short one", 0), (1, "start\n", 3), (1, "start\n", 3)]
    assert {(r.copied_runs, r.version, r.rank, r.line, r["a.b"]) for r in rows} == {("own",) * 5}
