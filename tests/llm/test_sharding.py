"""Shards cover every row once and split only where they must."""

from collections import defaultdict

from sensorlake.llm import sharding


def test_shards(spark, monkeypatch, scratch):
    monkeypatch.setattr(sharding, "STEP", 3)  # several passes
    rows = [(i, "x" * (i % 90)) for i in range(3000)] + [(5000, None), (6000, "y" * 5000), (7000, "z"), (7000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sharding.assign_shards(docs, 2000).collect()
    assert sorted(r.doc_id for r in got) == sorted(i for i, _ in rows)
    size, ids = defaultdict(int), defaultdict(set)
    for r in got:
        size[r.shard] += r.n_bytes
        ids[r.shard].add(r.doc_id)
    assert all(r.shard_bytes == size[r.shard] for r in got)
    assert all(n <= 2000 or len(ids[s]) == 1 for s, n in size.items()) and size.keys() > {""} - {""}
    assert not any(a != b and b.startswith(a) for a in size for b in size)
    for s in size:  # the parent of every shard was too large
        if s:
            assert sum(n for t, n in size.items() if t.startswith(s[:-1])) > 2000
    assert {r.shard for r in sharding.assign_shards(docs, 10 ** 9).collect()} == {""}
    assert sharding.assign_shards(docs.limit(0), 10).count() == 0
    sharding.write_shards(docs, f"{scratch}/shards", 20000)
    assert spark.read.parquet(f"{scratch}/shards").count() == len(rows)


def test_written_rows_are_whole(spark, scratch):
    rows = [(i, "x" * 50, f"own {i}") for i in range(40)] + [(None, "lost", "a"), (None, None, None), (3, "again", "b")]
    sharding.write_shards(spark.createDataFrame(rows, "doc_id long, text string, shard string"), f"{scratch}/out", 500)
    back = spark.read.parquet(f"{scratch}/out")
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, back.select("doc_id", "text", "shard").collect()), key=key) == sorted(rows, key=key)
    assert back.select("_shard").distinct().count() > 3
