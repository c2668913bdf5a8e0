import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, id long, start long, length long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, numbered from 0, with columns named like the operators' own."""

    def make(texts):
        rows = [(i, t, None, None, None if t is None else len(t), 7, None, -1) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, COLUMNS).repartition(3)

    return make


@pytest.fixture(scope="session")
def prose():
    """Made-up words; the same seed gives the same text."""

    def write(seed, words=120, vocabulary=4000):
        rng = random.Random(seed)
        return " ".join(f"w{rng.randrange(vocabulary)}" + (".\n" if rng.random() < 0.1 else "") for _ in range(words))

    return write


@pytest.fixture(scope="session")
def edited():
    """Copy of a text with some words replaced by new ones."""

    def edit(text, seed, share):
        rng = random.Random(seed)
        return " ".join(f"n{seed}x{i}" if rng.random() < share else w for i, w in enumerate(text.split(" ")))

    return edit
