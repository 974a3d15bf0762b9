"""Finding licence texts and notices in documents.

A few fingerprints of every template, chosen by winnowing its hashed word
triples, form an inverted index. Documents that share a fingerprint are
aligned with the template, word by word within a narrow band, which gives the
share of the template that is there and where it stands. Words that name the
licence or its version stand in double braces in a template, and must all be
there as they are.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from auditlens.llm import text

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, {{provided that the above copyright notice and this permission notice appear in all copies}}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
#: Notices and short licences by SPDX identifier, as projects quote them.
NOTICES = (
    ("Apache-2.0", "Licensed under the {{Apache License, Version 2.0}}."),
    ("Apache-2.0", 'Licensed under the {{Apache License, Version 2.0}} (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("MIT", "Released under the {{MIT License}}."),
    ("MIT", MIT),
    ("GPL-3.0", "This work is licensed under the {{GNU General Public License, version 3}}."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the {{GNU General Public License}} as published by the Free Software Foundation, either {{version 3}} of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", ISC),
    ("CC-BY-NC-4.0", "Licensed under {{CC BY-NC 4.0}}."),
    ("CC-BY-4.0", "This work is licensed under a {{Creative Commons Attribution 4.0}} International License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the {{Mozilla Public License, v. 2.0}}. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("MPL-1.1", "The contents of this file are subject to the {{Mozilla Public License Version 1.1}} (the \"License\"); you may not use this file except in compliance with the License."),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the {{Eclipse Public License v1.0}} which accompanies this distribution"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the {{Eclipse Public License 2.0}} which is available at"),
    ("Unlicense", "This is {{free and unencumbered software}} released into the public domain."),
    ("CC0-1.0", "Licensed under {{CC0 1.0}} Universal."),
)
GNU = {
    "GPL": ("GNU General Public License", "GPL", ("1", "2", "3")),
    "LGPL": ("GNU Lesser General Public License", "LGPL", ("2.1", "3")),
    "LGPL-": ("GNU Library General Public License", "LGPL", ("2",)),
    "AGPL": ("GNU Affero General Public License", "AGPL", ("3",)),
}
NAMED = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "Unlicense": ["The Unlicense"], "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License, Version 1.0"], "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1", "MPL 1.1"], "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL 2.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "Eclipse Public License 1.0"], "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"], "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _templates() -> tuple[tuple[str, str], ...]:
    """The notices, those that only differ in licence and version, and the full texts."""
    out = list(NOTICES)
    for family, (name, short, versions) in GNU.items():
        for v in versions:
            licence = f"{family.rstrip('-')}-{v if '.' in v else v + '.0'}"
            out += [(licence, f"licensed under the {{{{{own}}}}}") for own in dict.fromkeys((f"{name}, version {v}", f"{name} v{v}", f"{name} v{licence.split('-')[1]}", f"{short} version {v}", f"{short} v{v}"))]
            out.append((licence, f"This work is licensed under the {{{{{name}, version {v}}}}}."))
            out.append((licence, f"you can redistribute it and/or modify it under the terms of the {{{{{name}}}}} as published by the Free Software Foundation, either {{{{version {v}}}}} of the License, or (at your option) any later version."))
            out.append((licence, f"you can redistribute it and/or modify it under the terms of the {{{{{name} version {v}}}}} as published by the Free Software Foundation"))
            out.append((licence, f"you can redistribute it and/or modify it under the terms of the {{{{{name}}}}} as published by the Free Software Foundation; {{{{version {v}}}}} of the License."))
    out += [(licence, f"licensed under the {{{{{name}}}}}") for licence, names in NAMED.items() for name in names]
    for short, name in CREATIVE_COMMONS.items():
        for v, scope in (("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            out += [(f"CC-{short}-{v}", f"Licensed under {{{{CC {short} {v}}}}}."), (f"CC-{short}-{v}", f"This work is licensed under a {{{{Creative Commons {name} {v}}}}} {scope} License.")]
    return (*out, *((file.stem, file.read_text("utf-8")) for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))))


TEMPLATES = _templates()
TRIPLE, WINDOW, BAND = 3, 2, 8
#: Most words by which a copy may be longer or shorter than its template at one place.
GAP = 100
MATCH = [("license", pa.string()), ("template", pa.int32()), ("coverage", pa.float64()), ("first_word", pa.int64()), ("last_word", pa.int64())]


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words in lower case without the marks around them, where each text's words start, and each word's number in its text.

    Words of marks alone, such as those that begin a comment line, are left out.
    """
    found, starts = text.words(texts)
    bare = pc.ascii_trim(pc.ascii_lower(found.dictionary), characters=".,;:!?()[]{}<>\"'`*#/|-_=+~$%&")
    codes = text.codes(found)
    full = pc.greater(pc.binary_length(bare), 0).to_numpy(zero_copy_only=False)[codes]
    numbers = np.arange(len(codes)) - np.repeat(starts[:-1], np.diff(starts))
    return text.hashes(bare)[codes[full]], np.concatenate([[0], np.cumsum(full)])[starts], numbers[full]


def winnowed(hashes: np.ndarray) -> set[int]:
    """Places of the smallest hash of every window; any shared run of ``TRIPLE + WINDOW - 1`` words has one of them."""
    return {i + int(np.argmin(hashes[i : i + WINDOW])) for i in range(max(1, len(hashes) - WINDOW + 1))} if len(hashes) else set()


def align(template: np.ndarray, words: np.ndarray, offset: int, places: dict[int, list[int]]) -> tuple[int, int, int]:
    """Most words of ``template`` found in order in ``words``, near the diagonal ``offset``: their number, first and last place.

    The template's word i may stand up to ``BAND`` words from place i + ``offset``.
    ``places`` has where the template's fingerprints occur; when one occurs only
    outside the band, words were put in or left out, and the band moves there.
    """
    ends: list[int] = []  # for each number of matches, the nearest place where so many end
    begins: list[int] = []
    for i, word in enumerate(template.tolist()):
        if i in places:
            nearest = min((at - i for at in places[i]), key=lambda o: abs(o - offset))
            if BAND < abs(nearest - offset) <= GAP:
                offset = nearest
        low, high = max(0, i + offset - BAND), max(0, i + offset + BAND + 1)
        for j in (low + np.flatnonzero(words[low:high] == word))[::-1].tolist():
            n = bisect_left(ends, j)
            begin = begins[n - 1] if n else j
            if n == len(ends):
                ends.append(j)
                begins.append(begin)
            elif j < ends[n]:
                ends[n], begins[n] = j, begin
    return (len(ends), begins[-1], ends[-1]) if ends else (0, 0, -1)


def naming_words(template: str) -> list[np.ndarray]:
    """Hashed words of each part of the template that stands in double braces."""
    each, starts, _ = plain_words(pa.array(re.findall(r"\{\{(.+?)\}\}", template, re.DOTALL), pa.string()))
    return [each[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]


def has_run(words: np.ndarray, run: np.ndarray) -> bool:
    """Whether ``run`` occurs in ``words`` without a gap."""
    return any(np.array_equal(words[at : at + len(run)], run) for at in np.flatnonzero(words == run[0]))


def license_matches(column: Column | str, templates: Sequence[tuple[str, str]] = TEMPLATES, least: float = 0.8) -> Column:
    """The licences of each text of which at least the share ``least`` of a template's words is there, in order.

    Each match has its ``license``, the template's number, ``coverage`` and the
    first and last word it spans, counted from 0. The parts of a template in
    double braces must be there word for word. Of matches that overlap, the
    one with more words stays. Null and empty texts have none.
    """
    each, starts, _ = plain_words(pa.array([t for _, t in templates], pa.string()))
    triples, firsts = text.grams(each, starts, TRIPLE)
    index, enough = defaultdict(list), []
    names = [naming_words(t) for _, t in templates]
    for t in range(len(templates)):
        chosen = winnowed(triples[firsts[t] : firsts[t + 1]])
        enough.append(max(1, len(chosen) // 40))  # long texts also share common phrases with other ones
        for i in chosen:
            index[int(triples[firsts[t] + i])].append((t, i))
    known = np.array(sorted(index), np.uint64)

    def scan(texts: pa.Array) -> pa.Array:
        words, begins, numbers = plain_words(texts)
        runs, first = text.grams(words, begins, TRIPLE)
        found = [[] for _ in range(len(texts))]
        hits = np.flatnonzero(np.isin(runs, known))
        for at, doc in zip(hits.tolist(), (np.searchsorted(first, hits, "right") - 1).tolist(), strict=True):
            found[doc] += [(t, at - int(first[doc]) - i, i) for t, i in index[int(runs[at])]]
        return pa.array([_chosen(own, words[begins[d] : begins[d + 1]], numbers[begins[d] : begins[d + 1]]) for d, own in enumerate(found)], pa.list_(pa.struct(MATCH)))

    def _chosen(candidates: list[tuple[int, int, int]], words: np.ndarray, numbers: np.ndarray) -> list[dict]:
        matches, by_template = [], defaultdict(list)
        for t, offset, i in candidates:
            if len(words) >= least * (starts[t + 1] - starts[t]):
                by_template[t].append((offset, i))
        for t, hits in by_template.items():
            if not all(has_run(words, name) for name in names[t]):
                continue
            template, places, tried = each[starts[t] : starts[t + 1]], defaultdict(list), None
            for offset, i in hits:
                places[i].append(offset + i)
            offsets = sorted(offset for offset, _ in hits)
            for offset, last in zip(offsets, offsets[enough[t] - 1 :], strict=False):
                if last - offset > BAND or tried is not None and offset - tried < BAND // 2:
                    continue  # too few fingerprints, or the last band holds this diagonal too
                tried = offset
                n, begin, end = align(template, words, offset, places)
                if n >= least * len(template) and all(has_run(words[begin : end + 1], name) for name in names[t]):
                    matches.append((n, n / len(template), begin, end, t))
        kept: list[tuple] = []
        for m in sorted(matches, key=lambda m: (-m[0], -m[1], m[2:])):
            if all(m[3] < k[2] or m[2] > k[3] for k in kept):
                kept.append(m)
        return [{"license": templates[t][0], "template": t, "coverage": c, "first_word": int(numbers[b]), "last_word": int(numbers[e])} for _, c, b, e, t in sorted(kept, key=lambda m: m[2])]

    @arrow_udf("array<struct<license: string, template: int, coverage: double, first_word: bigint, last_word: bigint>>")
    def matches(texts: pa.Array) -> pa.Array:
        return text.by_slices(scan)(texts)

    return matches(column)


def licensed_passages(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """One row per licence passage: ``doc_id``, ``license``, ``template``, ``coverage``, ``first_word`` and ``last_word``."""
    return docs.select("doc_id", F.inline(license_matches("text", templates)))
