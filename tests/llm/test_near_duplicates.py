"""Near-duplicate groups equal a comparison of all pairs."""

import random

from sensorlake.llm import near_duplicates as nd
from sensorlake.llm.components import connected_components


def plain_groups(rows, length, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        k = min(length, len(w))
        sets[i] = {tuple(w[j:j + k]) for j in range(len(w) - k + 1)} if k else set()
    top = {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b]:
                n = len(sets[a] & sets[b])
                if 100 * n >= percent * (len(sets[a]) + len(sets[b]) - n):
                    x, y = sorted((find(a), find(b)))
                    top[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def made_up_texts():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdef", k=4))
    rows = [None, "", "  \n", "One", "one", "one two", "ONE two", "one two three", "é Ü", "É Ü"]
    passage = [word() for _ in range(40)]  # shared by texts that are otherwise different
    for _ in range(30):
        rows.append(" ".join(passage + [word() for _ in range(rng.randrange(0, 120))]))
    for _ in range(12):
        base = [word() for _ in range(rng.choice((30, 80, 400)))]
        for _ in range(rng.randrange(1, 14)):
            copy = list(base)
            for _ in range(rng.randrange(0, max(2, len(base) // 25))):
                copy[rng.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
            base = copy if rng.random() < 0.3 else base  # chains of small changes
    rng.shuffle(rows)
    return list(enumerate(rows))


def test_groups_equal_all_pairs(spark, monkeypatch):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    for length, percent in ((3, 85), (5, 80)):
        got = nd.near_duplicates(docs, length, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_groups(rows, length, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(rows)
    monkeypatch.setattr(nd, "BLOCK", 4)  # buckets in several blocks
    got = nd.near_duplicates(docs, 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == plain_groups(rows, 3, 85)


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_rows_without_an_id(spark):
    text = "one two three four five six seven"
    rows = [(None, text), (None, None), (4, text), (2, text), (2, "other words")]
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in got) == [
        (0, 0, True), (0, 0, True), (2, 2, True), (2, 2, True), (4, 2, False)]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 400), (400, 500), (7, 7), (900, 900)]
    got = dict(connected_components(spark.createDataFrame(links, "x long, y long")).collect())
    assert got == {**dict.fromkeys(range(201), 0), 400: 400, 500: 400}
