import numpy as np
import pyarrow as pa

from roomsense.llm.text import RangeHashes, spaced_words, word_hashes


def test_regular_long_strings_have_different_hashes():
    regular = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    words, _ = word_hashes(pa.array([f"{regular} {regular.translate({97: 98, 98: 97})} {regular}"]), spaced_words())
    assert words[0] == words[2] != words[1]


def test_equal_ranges_hash_equally_anywhere():
    data = np.frombuffer(b"xxabcabcdab" * 50, np.uint8)
    hashes = RangeHashes(data)
    starts, ends = (x.ravel() for x in np.meshgrid(np.arange(0, 500, 7), np.arange(0, 45, 3)))
    ends = starts + ends
    by_text = {}
    for value, a, b in zip(hashes.of(starts, ends).tolist(), starts, ends, strict=True):
        by_text.setdefault(data[a:b].tobytes(), set()).add(value)
    assert all(len(values) == 1 for values in by_text.values())
    assert len(set.union(*by_text.values())) == len(by_text)
    assert (hashes.windows(9) == hashes.of(np.arange(len(data) - 8), np.arange(9, len(data) + 1))).all()
    assert not len(RangeHashes(data[:3]).windows(9))
