"""Licence notices and licence texts in documents, found by patience alignment.

Words that occur once in both the text and a template anchor the alignment;
the longest increasing sequence of anchors is kept, and the gaps between
anchors are aligned the same way.  The share of template words that find a
partner is the coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from roomsense.llm.tables import read_table
from roomsense.llm.text import alphanumeric_words, bounded_batches, word_hashes

#: Share of a template's words that must be aligned.
LEAST_COVERAGE = 0.9

_WARRANTY = """the software is provided "as is", without warranty of any kind, express or implied, including but not limited to
the warranties of merchantability, fitness for a particular purpose and noninfringement. in no event shall the authors or
copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise,
arising from, out of or in connection with the software or the use or other dealings in the software."""
_BSD = """redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer. redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."""



def _gnu(work: str, name: str, version: str) -> str:
    """The notice that the GNU licences ask to put at the start of each source file."""
    return f"""this {work} is free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the free software foundation, either version {version} of the license, or (at your option) any later version. this {work} is
distributed in the hope that it will be useful, but without any warranty; without even the implied warranty of merchantability
or fitness for a particular purpose. see the {name} for more details."""


#: Public licence texts.
TEMPLATES = {
    "MIT": """permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "software"), to deal in the software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the software, and to permit persons to
whom the software is furnished to do so, subject to the following conditions: the above copyright notice and this permission
notice shall be included in all copies or substantial portions of the software. """ + _WARRANTY,
    "ISC": """permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": _BSD + """ neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.""",
    "Apache-2.0": """licensed under the apache license, version 2.0 (the "license"); you may not use this file except in compliance
with the license. you may obtain a copy of the license at http://www.apache.org/licenses/LICENSE-2.0 unless required by
applicable law or agreed to in writing, software distributed under the license is distributed on an "as is" basis, without
warranties or conditions of any kind, either express or implied. see the license for the specific language governing
permissions and limitations under the license.""",
    "GPL-2.0": _gnu("program", "GNU General Public License", "2"),
    "GPL-3.0": _gnu("program", "GNU General Public License", "3"),
    "LGPL-2.1": _gnu("library", "GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": _gnu("program", "GNU Lesser General Public License", "3"),
    "AGPL-3.0": _gnu("program", "GNU Affero General Public License", "3"),
    "CC-BY-4.0": "this work is licensed under a creative commons attribution 4.0 international license",
    "MPL-2.0": """this source code form is subject to the terms of the mozilla public license, v. 2.0. if a copy of the mpl was not
distributed with this file, you can obtain one at http://mozilla.org/MPL/2.0/.""",
    "BSL-1.0": """distributed under the boost software license, version 1.0. (see accompanying file LICENSE_1_0.txt or copy at
http://www.boost.org/LICENSE_1_0.txt)""",
    "Unlicense": "this is free and unencumbered software released into the public domain",
}


def _gnu_names(name: str, short: str, version: str) -> list[str]:
    return [f"the {n} {v}" for n in (f"GNU {name}", f"GNU {short}", short) for v in (f"version {version}", f"v{version}")] + [f"the {short}v{version}"]


#: What short notices call each licence.
_NAMES = {
    "MIT": ["the MIT license"],
    "ISC": ["the ISC license"],
    "BSD": ["the BSD license", "a BSD license", "a BSD-style license"],
    "BSD-2-Clause": ["the BSD 2-clause license", "the 2-clause BSD license", "the simplified BSD license"],
    "BSD-3-Clause": ["the BSD 3-clause license", "the 3-clause BSD license", "the new BSD license", "the modified BSD license"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 license"],
    "GPL": ["the GNU General Public License", "the GNU GPL", "the GPL"],
    "GPL-2.0": _gnu_names("General Public License", "GPL", "2"),
    "GPL-3.0": _gnu_names("General Public License", "GPL", "3"),
    "LGPL": ["the GNU Lesser General Public License", "the GNU LGPL", "the LGPL"],
    "LGPL-2.1": _gnu_names("Lesser General Public License", "LGPL", "2.1"),
    "LGPL-3.0": _gnu_names("Lesser General Public License", "LGPL", "3"),
    "AGPL-3.0": _gnu_names("Affero General Public License", "AGPL", "3"),
    "MPL-2.0": ["the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the MPL 2.0"],
    "EPL-2.0": ["the Eclipse Public License, version 2.0", "the Eclipse Public License 2.0", "the Eclipse Public License v2.0"],
} | {
    f"CC-{kind}-4.0": [f"CC {kind} 4.0", f"a Creative Commons {name} 4.0 International License"] for kind, name in {
        "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
        "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()
}
#: Wordings of the short notices by which documents refer to a licence.
NOTICES = {
    f"{license} notice": [f"{verb} under {terms}{name}" for name in names for verb in ("released", "licensed", "distributed", "available") for terms in ("", "the terms of ")]
    for license, names in _NAMES.items()
}
NOTICES["BSD notice"].append("governed by a BSD-style license")
for _version in "23":
    NOTICES[f"GPL-{_version}.0 notice"].append(f"""redistribute it and/or modify it under the terms of the GNU General Public License version {_version}
as published by the free software foundation""")


def _increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence, rising in both numbers, of pairs sorted by the first."""
    tops: list[int] = []
    piles: list[int] = []
    back: list[int] = []
    for i, (_, b) in enumerate(pairs):
        pile = bisect_left(tops, b)
        back.append(piles[pile - 1] if pile else -1)
        tops[pile:pile + 1], piles[pile:pile + 1] = [b], [i]
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(pairs[i])
        i = back[i]
    return out[::-1]


def patience_alignment(text: list, template: list) -> list[tuple[int, int]]:
    """Aligned positions (in the text, in the template), rising in both."""
    found, todo = [], [(0, len(text), 0, len(template))]
    while todo:
        a, a_end, b, b_end = todo.pop()
        while a < a_end and b < b_end and text[a] == template[b]:
            found.append((a, b))
            a, b = a + 1, b + 1
        while a < a_end and b < b_end and text[a_end - 1] == template[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            found.append((a_end, b_end))
        if a == a_end or b == b_end:
            continue
        once = Counter(text[a:a_end])
        at = {w: i for i, w in enumerate(template[b:b_end], b) if once[w] == 1}
        twice = {w for w, n in Counter(template[b:b_end]).items() if n > 1}
        anchors = _increasing([(i, at[w]) for i, w in enumerate(text[a:a_end], a) if w in at and w not in twice])
        if anchors:
            found += anchors
            corners = [(a - 1, b - 1), *anchors, (a_end, b_end)]
            todo += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(corners, corners[1:], strict=False)]
    return sorted(found)


def _places(text: np.ndarray, template: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Parts of the text that hold every alignment of the wanted coverage.

    Such an alignment misses few template words, so it contains one of any
    larger number of them; the rarest are looked up, first among those that the
    template has once.  Where such a word comes again nearby, as in copies that
    follow each other, each of its places has a part of its own, which reaches
    to the places before and after it: there the word can anchor its copy.
    """
    words, at, times = np.unique(template, return_inverse=True, return_counts=True)
    slot = np.minimum(np.searchsorted(words, text), len(words) - 1)
    inside = np.flatnonzero(words[slot] == text)
    counts = np.bincount(slot[inside], minlength=len(words))
    rare = np.zeros(len(words), bool)
    rare[at[np.lexsort((counts[at], times[at] > 1))[:int((1 - least) * len(template)) + 1]]] = True
    hits = inside[rare[slot[inside]]]
    reach, stretches = int(len(template) * 1.25) + 1, []
    for i in hits.tolist():
        if stretches and i - reach <= stretches[-1][1]:
            if i + reach - stretches[-1][0] <= 4 * reach:
                stretches[-1] = (stretches[-1][0], i + reach)
                continue
        stretches.append((max(0, i - reach), i + reach))
    parts = set()
    for a, b in stretches:
        near = hits[np.searchsorted(hits, a):np.searchsorted(hits, b)]
        for word in np.unique(slot[near]):
            edges = [a - 1, *near[slot[near] == word].tolist(), b] if times[word] == 1 else [a - 1, a, b]
            parts.update((before + 1, after) for before, after in zip(edges, edges[2:], strict=False))
    return sorted(parts)


def _apart(matches: list[tuple]) -> list[tuple]:
    """Of matches on overlapping words, the one with most aligned words; of those left, the best of each licence."""
    kept: list[tuple] = []
    for match in sorted(set(matches), key=lambda m: (-m[0], -m[2], m[4] - m[3], m[1], m[3])):
        i = bisect_left(kept, match[3], key=lambda m: m[4])
        if i == len(kept) or match[4] < kept[i][3]:
            kept.insert(i, match)
    best: dict[str, tuple] = {}
    for _, *match in sorted(kept, key=lambda m: (-m[2], m[3])):
        best.setdefault(match[0], tuple(match))
    return list(best.values())


def license_matches(docs: DataFrame, templates: dict[str, str | list[str]] | None = None, least: float = LEAST_COVERAGE) -> DataFrame:
    """Best alignment of each document with each licence of which it covers a template well enough.

    A licence has one template or a list of several wordings.

    Where matches overlap, as those of related licences do, the longest counts.

    Columns: ``doc_id``, ``license``, ``coverage`` (aligned share of the
    template's words), and the word range ``first_word`` to ``last_word``.
    Case and punctuation do not count.  Null and empty texts match nothing;
    repeated rows give repeated matches; of equal alignments the first counts.
    """
    wordings = [(k, v) for k, several in (templates or TEMPLATES | NOTICES).items() for v in ([several] if isinstance(several, str) else several)]
    names, named = [k for k, _ in wordings], [word_hashes(pa.array([v]), alphanumeric_words())[0] for _, v in wordings]
    vocabulary = np.unique(np.concatenate(named))
    weights = np.stack([np.bincount(np.searchsorted(vocabulary, t), minlength=len(vocabulary)) / len(t) for t in named], axis=1)

    def matches(batches):
        for batch in bounded_batches(batches, "text"):
            words, first = word_hashes(batch["text"], alphanumeric_words())
            slot = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
            known = vocabulary[slot] == words
            present = np.zeros((batch.num_rows, len(vocabulary)), bool)
            present[np.repeat(np.arange(batch.num_rows), np.diff(first))[known], slot[known]] = True
            found: dict[int, list[tuple]] = {}
            for doc, k in zip(*np.nonzero(present @ weights >= least - 1e-9), strict=True):
                text, template = words[first[doc]:first[doc + 1]], named[k]
                for a, b in _places(text, template, least):
                    pairs = patience_alignment(text[a:b].tolist(), template.tolist())
                    if len(pairs) / len(template) >= least:
                        found.setdefault(int(doc), []).append((len(pairs), names[k], len(pairs) / len(template), a + pairs[0][0], a + pairs[-1][0]))
            rows = [(batch["doc_id"][doc].as_py(), *match) for doc, several in found.items() for match in _apart(several)]
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["doc_id", "license", "coverage", "first_word", "last_word"])

    return docs.select("doc_id", "text").mapInArrow(matches, "doc_id long, license string, coverage double, first_word long, last_word long")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that documents of the corpus carry or refer to."""
    return license_matches(read_table(spark, sf_dir, "documents"))
