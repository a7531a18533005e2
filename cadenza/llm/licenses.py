"""License notices in text, found by patience alignment with templates."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wordings by which texts state their license.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "BSD": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

_GRANT = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published "
          "by the Free Software Foundation, either version {2} of the License, or (at your option) any later version.")
_NO_WARRANTY = (" This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
                "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details. You should have "
                "received a copy of the GNU {1} along with this {0}. If not, see <https://www.gnu.org/licenses/>.")
for _name, _of in {
    "GPL-2.0": ("program", "General Public License", "2"), "GPL-3.0": ("program", "General Public License", "3"),
    "LGPL-2.1": ("library", "Lesser General Public License", "2.1"), "LGPL-3.0": ("library", "Lesser General Public License", "3"),
    "AGPL-3.0": ("program", "Affero General Public License", "3"),
}.items():
    TEMPLATES[f"{_name}-or-later"] = _GRANT.format(*_of)
    TEMPLATES[f"{_name}-header"] = (_GRANT + _NO_WARRANTY).format(*_of)
TEMPLATES |= {
    "Apache-2.0-header": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
                         "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
                         "required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
                         '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
                         "specific language governing permissions and limitations under the License.",
    "MIT-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
                 'documentation files (the "Software"), to deal in the Software without restriction',
    "BSD-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
                 "following conditions are met",
}
# Whole license texts, each named by its file.
TEMPLATES |= {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(
    (files(__package__) / "license_texts").iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")}

_WORD = re.compile(r"\w+")


def aligned(text: list[str], template: list[str]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, rising in both lists.

    Words that occur once in each are anchors; the longest rising sequence of them stands, and the
    gaps between are aligned in the same way. A gap without anchors keeps its common start and end.
    """
    found, gaps = [], [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        ours, theirs = (Counter(text[a:b]), Counter(template[c:d])) if a < b and c < d else ({}, {})
        once = {w: i for i, w in enumerate(text[a:b], a) if ours.get(w) == 1 == theirs.get(w)}
        anchors = sorted((once[w], j) for j, w in enumerate(template[c:d], c) if w in once)
        chain = _rising(anchors)
        if chain:
            found += chain
            edges = [(a - 1, c - 1), *chain, (b, d)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(found)


def _rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest subsequence that rises in the second number too."""
    tops, ends, before = [], [], []
    for i, (_, j) in enumerate(pairs):
        at = bisect_left(tops, j)
        before.append(ends[at - 1] if at else -1)
        tops[at:at + 1], ends[at:at + 1] = [j], [i]
    chain, i = [], ends[-1] if ends else -1
    while i >= 0:
        chain.append(pairs[i])
        i = before[i]
    return chain[::-1]


class Wordings:
    """Templates with the rare words from which their alignment starts.

    A notice may lack ``m`` words of its template. Of any ``2m + 1`` words of the template it then holds
    at least ``m + 1``, so a text without so many of the rarest ones, in about their places, has no notice.
    """

    def __init__(self, templates: dict[str, str], least: float):
        self.least = least
        self.templates: dict[str, tuple[list[str], int]] = {}
        self.rare: dict[str, list[tuple[str, int]]] = {}
        for name, wording in templates.items():
            words = _WORD.findall(wording.lower())
            lacking = len(words) - ceil(least * len(words))
            counts = Counter(words)
            # Words that a template holds once and long words are the rare ones.
            places = sorted(range(len(words)), key=lambda i: (counts[words[i]], -len(words[i]), i))[:2 * lacking + 1]
            self.templates[name] = words, len(places) - lacking
            for i in places:
                self.rare.setdefault(words[i], []).append((name, i))

    def spots(self, words: list[str]) -> Iterator[tuple[str, int, int]]:
        """``(name, first, last)``: runs of starting positions at which enough rare words agree."""
        starts: dict[str, list[int]] = {}
        for i, word in enumerate(words):
            if word in self.rare:
                for name, at in self.rare[word]:
                    starts.setdefault(name, []).append(i - at)
        for name, found in starts.items():
            template, enough = self.templates[name]
            if len(found) < enough:
                continue
            found.sort()
            reach, i = 2 + len(template) // 8, 0
            while i + enough <= len(found):
                if found[i + enough - 1] - found[i] > reach:
                    i += 1
                    continue
                end = bisect_right(found, found[i] + reach)
                yield name, found[i], found[end - 1]
                i = end


def find_licenses(text: str | None, templates: dict[str, str] | Wordings, least: float) -> list[tuple[str, int, int, float]]:
    """``(license, start, end, coverage)`` in code points for each notice that holds at least ``least``
    of a template's words; where notices overlap, the one with most words found less words lacking stays."""
    known = templates if isinstance(templates, Wordings) else Wordings(templates, least)
    words = [w.lower() for w in _WORD.findall(text or "")]
    found = []
    for name, first, last in known.spots(words):
        template, _ = known.templates[name]
        low, end = max(0, first - 2), last + len(template) + 2
        for at in range(max(0, first), last + 1):
            if words[at:at + 1] == template[:1] and words[at:at + len(template)] == template:
                low, end = at, at + len(template)
                break
        pairs = aligned(words[low:end], template)
        # A common word before or behind the notice is no part of it.
        while len(pairs) > 1 and pairs[1][0] - pairs[0][0] > pairs[1][1] - pairs[0][1] + 2:
            del pairs[0]
        while len(pairs) > 1 and pairs[-1][0] - pairs[-2][0] > pairs[-1][1] - pairs[-2][1] + 2:
            del pairs[-1]
        if pairs and len(pairs) >= least * len(template):
            found.append((len(template) - 2 * len(pairs), name, low + pairs[0][0], low + pairs[-1][0], len(pairs) / len(template)))
    places = [m.span() for m in _WORD.finditer(text)] if found else []
    kept: list[tuple[str, int, int, float]] = []
    for _, name, first, last, share in sorted(found):
        start, end = places[first][0], places[last][1]
        if all(end <= s or start >= e for _, s, e, _ in kept):
            kept.append((name, start, end, share))
    return sorted(kept, key=lambda n: n[1])


NOTICES = T.ArrayType(T.StructType().add("license", "string").add("start", "integer").add("end", "integer").add("coverage", "double"))


def with_licenses(docs: DataFrame, text_col: str = "text", name: str = "notices", templates: dict[str, str] | None = None,
                  least: float = 0.8) -> DataFrame:
    """``docs`` with the license notices of each whole text and how much of the template each covers.

    A null or empty text has none; every row, repeated or not, keeps its columns. A column already
    called ``name`` is replaced.
    """
    wordings = Wordings(TEMPLATES if templates is None else templates, least)

    @F.arrow_udf(NOTICES)
    def notices(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("coverage", pa.float64())]))
        keys = ("license", "start", "end", "coverage")
        return pa.array([[dict(zip(keys, n)) for n in find_licenses(t.as_py(), wordings, least)] for t in texts], kind)

    return docs.withColumn(name, notices(text_col))
