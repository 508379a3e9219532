"""Text measures against a plain count, and the verdicts of the rules."""

import re
from collections import Counter

from sensorlake.llm.quality_rules import judge, text_measures


def plain_measures(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    often = {r for r, n in Counter(runs).items() if n > 1}
    inside = {i + k for i, r in enumerate(runs) if r in often for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(inside))


ODD_TEXTS = [
    None, "", "   \n\t ", "one", "a b", "a b c a b c", "a a a a a", "x y z\n\nx y z\nx y z ",
    " edge  blanks\x0bhere\x0c and\r\nthere ", "no break 　 space \x1f unit", "\U0001f600 é <b>#|</b>",
    "w1 w2 w3 w4 w1 w2 w3 w4 w2 w3 w4", "same line\nsame line\nSame line\n same line",
    " ".join(f"t{i % 37}" for i in range(5000)), " ".join(f"u{i}" for i in range(20000)),
]


def test_measures_equal_a_plain_count(spark, data_dir):
    real = [r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    texts = ODD_TEXTS + real
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
           for r in text_measures(docs).collect()}
    assert got == {i: plain_measures(t) for i, t in enumerate(texts)}


def test_verdicts(spark):
    # made-up prose and junk
    prose = " ".join(f"the river{i} and the hill{i} of stone{i}" for i in range(20))
    rows = [(1, prose), (2, prose.upper()), (3, re.sub(r"(\w+)", r"\1***", prose)), (4, "too short"),
            (5, "the same words of it " * 30), (6, None), (1, prose)]
    got = sorted((r.doc_id, r.base_failed, r.kept) for r in judge(
        spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert got == [(1, False, True), (1, False, True), (2, False, False), (3, False, False),
                   (4, True, False), (5, True, False), (6, True, False)]
    assert judge(spark.createDataFrame([], "doc_id long, text string")).count() == 0
