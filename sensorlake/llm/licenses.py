"""Finds licences in documents: short notices, file headers and whole texts.

1. Documents become runs of five words; runs that are in no template are dropped.
2. What is left is grouped in overlapping windows, in a size for every length of
   template, so that each copy lies whole in a window not much longer.
3. MinHash bands retrieve the templates that a window may hold.
4. The share of a template's runs that the window holds decides.  Where the text
   of another licence alone would reach that share, most of the runs that tell
   the two apart must be there as well.
"""

from __future__ import annotations

import functools
import math
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import materialize

#: Notices as they stand in files and web pages.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    "GPL-2.0": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
}
RUN = 5
#: Window sizes grow by this factor.
GROWTH = 1.5
#: Bands of one hash each.  A window with 0.8 of a template's runs shares at least 0.28 of all runs that either holds,
#: even if other templates fill the rest of it, so all bands miss with a chance of 0.72 ** 32 < 0.0001.
BANDS = 32


def templates() -> dict[str, tuple[str, ...]]:
    """All known texts of each licence: ``NOTICES`` and the whole texts in ``license_texts``."""
    found = dict(NOTICES)
    for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt")):
        found[file.stem] = (*found.get(file.stem, ()), file.read_text(encoding="utf-8"))
    return found


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _runs(words: str) -> Column:
    """Hashes of all runs of words in an array column."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (RUN - 1), F.lit(0)))
    return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(words, i + k) for k in range(1, RUN)]))


def window_size(runs: int) -> int:
    """Size class of a template: a quarter longer than it at least, for words put in."""
    return math.ceil(GROWTH ** math.ceil(math.log(max(2.0, 1.25 * runs), GROWTH) - 1e-9))


def _bands(runs: str) -> Column:
    """The least hash of an array's runs under each of ``BANDS`` hash functions."""
    least = lambda i: F.array_min(F.transform(runs, lambda run: F.xxhash64(run, F.lit(i))))
    return F.array(*[least(i) for i in range(BANDS)])


def _telling(runs: dict[str, set[int]], licenses: dict[str, str], least: float) -> dict[str, list[list[int]]]:
    """For each notice, the runs it has beyond each similar notice of another licence."""
    found = {}
    for a, mine in runs.items():
        beyond = [mine - other for b, other in runs.items()
                  if licenses[a] != licenses[b] and len(other) >= least * len(mine)]
        found[a] = [sorted(x) for x in beyond if 0 < len(x) <= (1 - least) * len(mine) + 1e-9]
    return found


def find_notices(docs: DataFrame, notices: dict[str, tuple[str, ...]] | None = None,
                 least: float = 0.8) -> DataFrame:
    """``(doc_id, license, contained, at_word)`` for each licence found in a document.

    ``notices`` are the texts to look for, by licence; all of ``templates`` by
    default.  ``contained`` is the largest share of a text's word runs in one
    window, and ``at_word`` is where the first of them begins.  Upper case and
    punctuation do not matter.  Null and short texts hold no notice; notices
    need five words at least.  Rows that share an id are searched one by one.
    """
    spark = docs.sparkSession
    listed = [(f"{name}/{i}", name, text) for name, texts in (notices or templates()).items()
              for i, text in enumerate(texts)]
    # The templates are given by the caller, so they are few.  Their words are fetched first: Spark would
    # otherwise cut the text anew for every run.
    cut = spark.createDataFrame(listed, "notice string, license string, text string").select(
        "notice", "license", _words(F.col("text")).alias("w")).collect()
    rows = spark.createDataFrame(cut, "notice string, license string, w array<string>").select(
        "notice", "license", _runs("w").alias("runs")).where(F.size("runs") > 0).collect()
    runs = {r.notice: set(r.runs) for r in rows}
    telling = _telling(runs, {r.notice: r.license for r in rows}, least)
    known = spark.createDataFrame(
        [(r.notice, r.license, window_size(len(r.runs)), sorted(runs[r.notice]), telling[r.notice]) for r in rows],
        "notice string, license string, length int, wanted array<long>, telling array<array<long>>")
    vocabulary = known.select(F.explode("wanted").alias("run")).distinct()
    index = known.select("notice", "length", F.posexplode(_bands("wanted")).alias("band", "least"))

    # The outer form keeps Spark from computing the runs a second time to filter empty ones.
    hits = docs.select("doc_id", F.xxhash64("text").alias("_text"), _words(F.col("text")).alias("w")).select(
        "doc_id", "_text", F.posexplode_outer(_runs("w")).alias("at", "run")).join(F.broadcast(vocabulary), "run")
    # Windows are half as long again as their size and begin at every half of it.
    starts = [F.struct(F.lit(size).alias("length"), (F.floor(2 * F.col("at") / size) - i).alias("window"))
              for size in sorted({window_size(len(r.runs)) for r in rows}) for i in range(3)]
    windows = materialize(hits.withColumn("_in", F.explode(F.array(*starts))).groupBy(
        "doc_id", "_text", "_in.length", "_in.window").agg(
        F.collect_set("run").alias("found"), F.min("at").alias("at_word")).withColumn(
        "bands", _bands("found")),
        "license-windows")
    place = ["doc_id", "_text", "length", "window"]
    alike = windows.select(*place, F.posexplode("bands").alias("band", "least")).join(
        F.broadcast(index), ["length", "band", "least"]).select(*place, "notice").distinct()
    same = [F.col(f"w.{c}").eqNullSafe(F.col(f"a.{c}")) for c in place]
    alike = windows.drop("bands").alias("w").join(alike.alias("a"), functools.reduce(lambda x, y: x & y, same)).select(
        "w.*", "a.notice")
    held = F.size(F.array_intersect("found", "wanted")) / F.size("wanted")
    told = F.forall("telling", lambda x: F.size(F.array_intersect(x, "found")) * 2 >= F.size(x))
    return alike.join(F.broadcast(known.drop("length")), "notice").withColumn("contained", held).where(
        (F.col("contained") >= least) & told).groupBy("doc_id", "license").agg(
        F.max("contained").alias("contained"), F.min("at_word").alias("at_word"))
