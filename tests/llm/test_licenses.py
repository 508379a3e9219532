"""Notices, headers and whole licences are found wherever they stand, and nowhere else."""

import re

from sensorlake.llm.licenses import NOTICES, find_notices, templates

# Standard texts as they are found in the wild, apart from the templates' own wording.
GPL_HEADER = """/* This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version. */"""
MPL_HEADER = """// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this
// file, You can obtain one at http://mozilla.org/MPL/2.0/."""


def plain_search(text, least=0.8):
    """Licences of which some window as long as the template, or a quarter longer, holds enough runs."""
    def runs(t):
        w = [x for x in re.split(r"[\W_]+", t.lower()) if x]
        return [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    mine, found = runs(text), set()
    for name, texts in templates().items():
        for template in map(runs, texts):
            wanted = set(template)
            at = [i for i, r in enumerate(mine) if r in wanted]
            width = len(template) * 5 // 4 + 1
            if any(len({mine[j] for j in at if i <= j < i + width}) >= least * len(wanted) for i in at[:1] + at[::50]):
                found.add(name)
    return found


def test_notices(spark):
    filler = " ".join(f"word{i}" for i in range(500))
    rows, want = [(0, None), (1, ""), (2, filler), (3, "the license of the version"), (4, "licensed " * 3000)], set()
    for name, texts in NOTICES.items():
        for text in texts:
            for shift in (0, 7, 333):
                rows.append((len(rows), " ".join(filler.split()[:shift]) + "\n" + text.upper() + " -- " + filler))
                want.add((len(rows) - 1, name))
    rows.append((len(rows), filler + " " + " ".join(t for texts in NOTICES.values() for t in texts)))
    want |= {(len(rows) - 1, name) for name in NOTICES}
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, license int")
    assert {(r.doc_id, r.license) for r in find_notices(docs).collect()} == want
    assert find_notices(docs.limit(0)).count() == 0


def test_headers_and_whole_texts(spark):
    filler = " ".join(f"word{i}" for i in range(700))
    whole = {name: texts[-1] for name, texts in templates().items() if len(texts[-1]) > 500}
    assert len(whole) >= 24
    texts = {"GPL-3.0 header": GPL_HEADER, "MPL-2.0 header": MPL_HEADER, **whole}
    docs = spark.createDataFrame([(n, f"{filler} {t} {filler}") for n, t in texts.items()], "doc_id string, text string")
    found = {}
    for r in find_notices(docs).collect():
        found.setdefault(r.doc_id, set()).add(r.license)
    for name, text in texts.items():
        own = name.removesuffix(" header")
        assert own in found[name], name
        assert found[name] <= plain_search(text), name  # nothing that a plain search of all windows misses
    for name in ("GPL-3.0", "MPL-2.0", "ISC", "Zlib", "MIT", "Apache-2.0"):
        assert found[name] == {name}, found[name]


def test_texts_under_one_id_are_not_pooled(spark):
    half = NOTICES["Apache-2.0"][1].split()
    rows = [(1, " ".join(half[:14])), (1, " ".join(half[10:])), (None, NOTICES["MIT"][0]), (2, " ".join(half[3:]))]
    found = find_notices(spark.createDataFrame(rows, "doc_id long, text string"), {"A": (NOTICES["Apache-2.0"][1],),
                                                                                  "M": (NOTICES["MIT"][0],)})
    assert {(r.doc_id, r.license) for r in found.collect()} == {(2, "A"), (None, "M")}


def test_short_notices_beside_long_ones(spark):
    long = NOTICES["Apache-2.0"][1]
    names = ["MIT", "ISC", "Zlib", "PHP", "PSF", "Ruby", "Python", "W3C", "X11", "NCSA", "Sleepycat", "curl"]
    notices = {name: (f"Released under the {name} License.",) for name in names} | {"Apache-2.0": (long,)}
    rows = [(i, f"{'word ' * (i // len(names) * 5)}{notices[names[i % len(names)]][0]} {long}") for i in range(60)]
    found = find_notices(spark.createDataFrame(rows, "doc_id long, text string"), notices).collect()
    assert {(r.doc_id, r.license) for r in found} == {
        (i, name) for i in range(60) for name in (names[i % len(names)], "Apache-2.0")}
