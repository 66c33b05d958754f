"""License notices in texts: an inverted index finds candidates, an alignment confirms them.

The index lists short notices by their telling words and long ones by winnowed
runs of three words.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shoptrail.llm.common import pieces
from shoptrail.llm.hashing import mix, word_spans

#: Wording of common license notices.
NOTICES = {
    "MIT": "Released under the MIT License.",
    "MIT-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
        (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.""",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0-notice": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
        You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0""",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0-notice": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as
        published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "BSD": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
        Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.""",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
}
#: Words without which a short notice would name another license, or none.
NAMED = {"MIT": "mit", "Apache-2.0": "apache 2", "GPL-3.0": "general 3", "GPL-3.0-notice": "general 3", "CC-BY-4.0": "attribution 4", "CC-BY-NC-4.0": "by nc 4"}


def add(name: str, wording: str, named: str = "") -> None:
    """Adds a notice, unless its name or wording is there."""
    if name not in NOTICES and wording not in NOTICES.values():
        NOTICES[name] = wording
        NAMED[name] = named


for _id, _kind, _version, _work in (("GPL-2.0", "", "2", "program"), ("GPL-3.0", "", "3", "program"), ("LGPL-2.1", "Lesser ", "2.1", "library"),
                                    ("LGPL-3.0", "Lesser ", "3", "library"), ("AGPL-3.0", "Affero ", "3", "program")):
    _license, _named = f"GNU {_kind}General Public License", f"{_kind.lower()}general {_version.replace('.', ' ')}"
    _opening = f"""This {_work} is free software; you can redistribute it and/or modify it under the terms of the {_license} as
        published by the Free Software Foundation; either version {_version} of the License, or (at your option) any later version."""
    add(_id, f"This work is licensed under the {_license}, version {_version}.", _named)
    add(f"{_id}-notice", _opening, _named)
    add(f"{_id}-only-notice", f"""This {_work} is free software; you can redistribute it and/or modify it under the terms of the {_license}
        version {_version} as published by the Free Software Foundation.""", _named)
    add(f"{_id}-full-notice", f"""{_opening} This {_work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {_license} for more details. You should have received a copy
        of the {_license} along with this {_work}. If not, see <https://www.gnu.org/licenses/>.""", _named)
for _parts in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
    _words = "-".join({"BY": "Attribution", "SA": "ShareAlike", "ND": "NoDerivatives", "NC": "NonCommercial"}[x] for x in _parts.split("-"))
    add(f"CC-{_parts}-4.0-notice", f"This work is licensed under a Creative Commons {_words} 4.0 International License.", f"{_words.lower().replace('-', ' ')} 4")
    add(f"CC-{_parts}-4.0-short", f"Licensed under CC {_parts} 4.0.", f"{_parts.lower().replace('-', ' ')} 4")
for _id, _license, _named in (("MPL-2.0", "Mozilla Public License, Version 2.0", "mozilla 2"), ("EPL-2.0", "Eclipse Public License, Version 2.0", "eclipse 2"), ("ISC", "ISC License", "isc"),
                              ("BSD-2-Clause", "BSD 2-Clause License", "bsd 2"), ("BSD-3-Clause", "BSD 3-Clause License", "bsd 3"), ("Unlicense", "Unlicense", "unlicense")):
    add(_id, f"Licensed under the {_license}.", _named)
add("Apache-2.0-full-notice", NOTICES["Apache-2.0-notice"] + """ Unless required by applicable law or agreed to in writing, software distributed under the License is
    distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
    governing permissions and limitations under the License.""")
add("MPL-2.0-notice", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this
    file, You can obtain one at https://mozilla.org/MPL/2.0/.""", "mozilla")
add("EPL-2.0-notice", """This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at
    https://www.eclipse.org/legal/epl-2.0/""", "eclipse 2")
add("ISC-text", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above
    copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO
    THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
    CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
    ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""")
add("Unlicense-notice", "This is free and unencumbered software released into the public domain.", "unencumbered")
add("CC0-1.0-notice", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", "waived")
for _id in ("MIT Apache-2.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 AGPL-3.0 MPL-2.0 EPL-2.0 ISC BSD-2-Clause BSD-3-Clause Unlicense CC0-1.0 CC-BY-4.0 CC-BY-SA-4.0").split():
    add(f"{_id}-identifier", f"SPDX-License-Identifier: {_id}", _id.lower().replace("-", " ").replace(".", " "))
for _file in sorted((f for f in files("shoptrail.llm").joinpath("license_texts").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name):
    add(_file.name.removesuffix(".txt") + "-text", _file.read_text("utf-8"))

#: Words that are frequent in any English text.
FREQUENT = frozenset(b"a an and any are as at be by for from have if in is it its may no not of on one or other such that the their this to under use was which will with without work you your".split())
#: A to Z in lower case, and a blank for all ASCII characters that aren't letters or digits.
PLAIN = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Words in a run, and the fewest runs by which a notice can be told from other texts; notices of about 110 words have them.
RUN, LEAST_RUNS = 3, 8
#: What a shift by one word costs a chain of runs, in runs.
SHIFT = 0.05
#: Keeps templates apart in sorted keys; more than any shift.
SPAN = 1 << 40


@dataclass(frozen=True)
class Template:
    name: str
    words: list[int]
    named: frozenset[int]
    telling: list[int]  #: places of the rarest words
    hits: int  #: how many of those any accepted text has
    added: int  #: words that may be missing, and be added
    runs: int  #: winnowed runs that any accepted text has in order, less what its shifts cost; 0 for short notices


def run_hashes(words: np.ndarray) -> np.ndarray:
    """A hash of each run of ``RUN`` words."""
    out = np.zeros(max(0, len(words) - RUN + 1), np.uint64)
    for i in range(RUN):
        out = mix(out + words[i:len(out) + i])
    return out


def winnowed(hashes: np.ndarray) -> np.ndarray:
    """Places of the lower hash of any two neighbours."""
    return np.unique(np.arange(len(hashes) - 1) + (hashes[1:] < hashes[:-1]))


def compiled(notices: Mapping[str, str], named: Mapping[str, str], coverage: float) -> list[Template]:
    """The notices with their telling words.

    An accepted text lacks at most ``missing`` of a notice's words, so it has
    some of any ``missing + 1``, wherever words were changed or added.  Longer
    notices list more of them, to ask for several at once.

    If words are changed at no more than ``missing`` points, the stretches
    between these hold at least ``runs`` winnowed runs.  Notices with many are
    found by them, wherever the stretches have moved.
    """
    split = {name: text.encode().translate(PLAIN).split() for name, text in notices.items()}
    counts = Counter(w for words in split.values() for w in set(words))
    hashes = lambda words: word_spans(b" ".join(words))[0].tolist()
    out = []
    for name, words in split.items():
        missing = len(words) - math.ceil(coverage * len(words))
        rarest = sorted(range(len(words)), key=lambda i: (words[i] in FREQUENT or words[i].isdigit(), counts[words[i]], -len(words[i]), i))
        telling = rarest[:missing + 1 + len(words) // 10]
        runs = int((len(words) - (RUN + 1) * missing - RUN) / 2 - SHIFT * missing)
        out.append(Template(name, hashes(words), frozenset(hashes(named.get(name, "").encode().split())), telling, max(1, len(telling) - missing),
                            missing, runs if runs >= LEAST_RUNS else 0))
    return out


@dataclass(frozen=True)
class Index:
    """Where in which template a hash occurs."""

    known: np.ndarray
    first: np.ndarray
    number: np.ndarray
    owner: np.ndarray
    place: np.ndarray

    @staticmethod
    def of(entries: list[tuple[int, int, int]]) -> Index:
        """From rows of hash, template and place."""
        rows = np.array(entries, np.uint64).reshape(-1, 3)
        rows = rows[np.argsort(rows[:, 0], kind="stable")]
        return Index(*np.unique(rows[:, 0], return_index=True, return_counts=True), *rows[:, 1:].T.astype(np.int64))

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places in ``hashes`` with the template and place of each entry they match."""
        at = np.searchsorted(self.known, hashes)
        where = np.flatnonzero(np.append(self.known, 0)[at] == hashes)
        where = where[at[where] < len(self.known)]
        at = at[where]
        repeats = self.number[at]
        entry = np.repeat(self.first[at] - np.cumsum(repeats) + repeats, repeats) + np.arange(repeats.sum())
        return np.repeat(where, repeats), self.owner[entry], self.place[entry]


def candidates(words: np.ndarray, index: Index, hits: np.ndarray, slack: int) -> list[tuple[int, int]]:
    """Template and start of the places with enough telling words within ``slack`` of each other's shift, those with most words in line first."""
    where, owner, place = index.find(words)
    if not len(where):
        return []
    keys, lines = np.unique(owner * SPAN + SPAN // 2 + where - place, return_counts=True)
    sums = np.concatenate([[0], np.cumsum(lines)])
    near = sums[np.searchsorted(keys, keys + slack, "right")] - sums[np.searchsorted(keys, keys - slack)]
    enough = near >= hits[keys // SPAN]
    keys, lines = keys[enough], lines[enough]
    keys = keys[np.lexsort((keys, -lines))]
    return list(zip((keys // SPAN).tolist(), (keys % SPAN - SPAN // 2).tolist()))


#: Place in the template, place in the text and length of words that are the same in both.
Stretch = tuple[int, int, int]


def chains(words: np.ndarray, index: Index, templates: list[Template]) -> Iterator[tuple[int, list[Stretch]]]:
    """Long templates that may be in the text, each with stretches of equal words that are in the same order in both."""
    where, owner, place = index.find(run_hashes(words))
    if not len(where):
        return
    runs = np.array([t.runs for t in templates])
    reach = np.array([len(t.words) + t.added for t in templates])
    keys = np.unique(owner * SPAN + where)
    end = np.arange(len(keys)) + runs[keys // SPAN]
    dense = np.flatnonzero(end <= len(keys))
    dense = dense[keys[end[dense] - 1] - keys[dense] <= reach[keys[dense] // SPAN]]
    if not len(dense):
        return
    inside = np.cumsum(np.bincount(dense, minlength=len(keys) + 1) - np.bincount(end[dense], minlength=len(keys) + 1))[:-1] > 0
    near = inside[np.searchsorted(keys, owner * SPAN + where)]
    for k in np.unique(owner[near]).tolist():
        mine = near & (owner == k)
        for chain in ordered_stretches(where[mine], place[mine], int(reach[k]), int(runs[k])):
            yield k, chain


def ordered_stretches(where: np.ndarray, place: np.ndarray, reach: int, least: int) -> Iterator[list[Stretch]]:
    """The best chains of matching runs, each with ``least`` runs at least after the cost of its shifts."""
    order = np.lexsort((where, where - place))
    where, shift = where[order], (where - place)[order]
    cuts = np.flatnonzero((np.diff(shift) != 0) | (np.diff(where) > RUN)) + 1
    starts, ends = np.append(0, cuts), np.append(cuts, len(where))
    order = np.argsort(where[starts], kind="stable")
    starts, ends = starts[order], ends[order]
    first, last, shift, score = where[starts], where[ends - 1] + RUN, shift[starts], (ends - starts).astype(float)
    before = np.full(len(first), -1)
    # A stretch is no longer than the template, so what could come before one begins within twice the reach.
    lows = np.searchsorted(first, first - 2 * reach).tolist()
    for i, low in enumerate(lows):
        moved = shift[low:i] - shift[i]
        fits = (last[low:i] < last[i]) & (first[low:i] - moved < first[i]) & (last[low:i] - moved < last[i])
        gains = np.where(fits, score[low:i] - SHIFT * np.abs(moved), 0)
        if len(gains) and gains.max() > 0:
            before[i] = low + gains.argmax()
            score[i] += gains.max()
    free = np.ones(len(first), bool)
    for end in np.argsort(-score, kind="stable").tolist():
        if score[end] < least:
            return
        chain, i = [], end
        while i >= 0 and free[i]:
            free[i] = False
            chain.append((int(first[i] - shift[i]), int(first[i]), int(last[i] - first[i])))
            i = int(before[i])
        if chain and score[end] - (score[i] if i >= 0 else 0) >= least:
            yield chain[::-1]


@dataclass(frozen=True)
class Alignment:
    matched: int
    first: int
    last: int


def align(template: list[int], text: list[int], start: int, slack: int) -> Alignment:
    """Most words of the template found in order in the text, where word i lies within ``slack`` of ``start + i``."""
    none = (0, 0, -1)  # words matched, minus the place of the first, place of the last
    above: dict[int, tuple[int, int, int]] = {}
    for i, word in enumerate(template):
        row: dict[int, tuple[int, int, int]] = {}
        for j in range(max(0, start + i - slack), min(len(text), start + i + slack + 1)):
            best = max(above.get(j, none), row.get(j - 1, none))
            if text[j] == word:
                n, first, _ = above.get(j - 1, none)
                best = max(best, (n + 1, first if n else -j, j))
            row[j] = best
        if row:
            row[max(row) + 1] = row[max(row)]
            above = row
    n, first, last = max(above.values(), default=none)
    return Alignment(n, -first, last)


def align_along(template: list[int], text: np.ndarray, chain: list[Stretch], slack: int) -> Alignment:
    """Words of the template found in order in the text: those of the chain, and between its stretches those in a band ``slack`` wider than the shift."""
    at, there = 0, max(0, chain[0][1] - chain[0][0] - slack)
    place, start, size = chain[-1]
    end = min(len(text), start + len(template) - place + slack)
    matched, places = 0, []
    for place, start, size in [*chain, (len(template), end, 0)]:
        known = max(0, at - place, there - start)  # words of the stretch that the last one has taken
        if known and known >= size:
            continue
        part, other = template[at:place + known], text[there:start + known].tolist()
        if part and other:
            a = align(part, other, 0, slack + abs(len(part) - len(other)))
            if a.matched:
                matched += a.matched
                places += [there + a.first, there + a.last]
        if size:
            matched += size - known
            places += [start + known, start + size - 1]
        at, there = place + size, start + size
    return Alignment(matched, places[0], places[-1])


def find_licenses(docs: DataFrame, notices: Mapping[str, str] | None = None, coverage: float = 0.8, slack: int = 4) -> DataFrame:
    """Where texts hold license notices, word for word or nearly so.

    ``docs`` needs doc_id (long) and text; other columns are ignored, and null
    or empty texts have no rows.  ``notices`` maps names to wordings (by
    default ``NOTICES``).  Case, punctuation and white space don't matter.  In
    short notices, up to ``slack`` words may be missing or added around any
    point.  In those of about 110 words or more, missing and added words may
    each add up to the share that ``coverage`` leaves.

    Returns doc_id, license, coverage (share of the notice's words that are
    there), matched_words, span_start and span_end (bytes of the UTF-8 text).
    Where notices overlap, the one with most words there, less those missing,
    is reported.
    """
    templates = [t for t in compiled(NOTICES if notices is None else notices, NAMED if notices is None else {}, coverage) if t.words]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        telling = Index.of([(t.words[i], k, i) for k, t in enumerate(templates) if not t.runs for i in t.telling])
        hashes = [run_hashes(np.array(t.words, np.uint64)) if t.runs else None for t in templates]
        runs = Index.of([(int(h[i]), k, int(i)) for k, h in enumerate(hashes) if h is not None for i in winnowed(h)])
        hits = np.array([t.hits for t in templates])
        for b in pieces(batches, "text"):
            rows = []
            for doc_id, text in zip(b.column("doc_id").to_pylist(), b.column("text").to_pylist()):
                words, starts, ends = word_spans((text or "").encode("utf-8", "surrogatepass").translate(PLAIN))
                if not len(words) or not templates:
                    continue
                found, done = [], set()
                for k, start in candidates(words, telling, hits, slack):
                    if (k, start) in done:
                        continue
                    template, low = templates[k], max(0, start - slack)
                    part = words[low:max(0, start + len(template.words) + slack)].tolist()
                    a = align(template.words, part, start - low, slack)
                    if a.matched >= coverage * len(template.words) and a.matched and template.named <= set(part[a.first:a.last + 1]):
                        if a.matched == len(template.words):
                            done.update((k, start + d) for d in range(-slack, slack + 1))
                        found.append((2 * a.matched - len(template.words), a.matched, -(low + a.first), low + a.last, template.name, a.matched / len(template.words)))
                for k, chain in chains(words, runs, templates):
                    template, a = templates[k], align_along(templates[k].words, words, chain, slack)
                    if a.matched >= coverage * len(template.words) and template.named <= set(words[a.first:a.last + 1].tolist()):
                        found.append((2 * a.matched - len(template.words), a.matched, -a.first, a.last, template.name, a.matched / len(template.words)))
                taken: list[tuple[int, int]] = []
                for _, matched, first, last, name, share in sorted(found, reverse=True):
                    if all(last < x or -first > y for x, y in taken):
                        taken.append((-first, last))
                        rows.append((doc_id, name, share, matched, int(starts[-first]), int(ends[last])))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.float64(), *[pa.int64()] * 3))],
                    names=["doc_id", "license", "coverage", "matched_words", "span_start", "span_end"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, license string, coverage double, matched_words long, span_start long, span_end long")
