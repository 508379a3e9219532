"""What each stage keeps, on made-up rows and on the test tables."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline as cp
from sensorlake.llm.bpe import read_vocabulary
from sensorlake.llm.queries import vocabulary_file


def test_stages_on_test_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = [docs.count()]
    for name, stage in cp.STAGES[:-1]:
        docs = cp.materialize(stage(spark, docs, folder), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        counts.append(docs.count())
    assert counts[0] > counts[1] >= counts[2] > counts[3] > 0
    library = Tokenizer.from_str(read_vocabulary(vocabulary_file()))
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = cp.run(spark, folder).collect()
    assert len(rows) == counts[4] and {r.doc_id for r in rows} == set(texts)
    for r in rows[:40]:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode(texts[r.doc_id], add_special_tokens=False).ids
    assert os.path.exists(vocabulary_file())


def test_odd_rows_and_clashing_columns(spark, data_dir):
    prose = " ".join(f"the river{i} and the hill{i} of stone{i}" for i in range(20))  # made up
    schema = "doc_id long, text string, source string, kept string, score string, copies int, n_words string"
    row = (prose, None, "k", "s", 9, "w")
    docs = spark.createDataFrame([(1, *row), (1, *row), (2, *row), (3, None, None, None, None, None, None)], schema)
    folder = f"{data_dir}/sf0.001"
    for _, stage in cp.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        assert {tuple(r)[2:] for r in out.collect()} <= {row[1:], (None,) * 5}
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert [r.doc_id for r in cp.drop_copies(spark, docs.where("text is not null"), folder).collect()] == [1]
    assert cp.drop_junk(spark, docs, folder).count() == 3


def test_no_text_is_lost_to_its_id(spark, data_dir):
    # made-up texts under missing and shared ids
    prose = [" ".join(f"{w}{i} the river and the hill" for i in range(30)) for w in ("stone", "water", "cloud", "field")]
    near = prose[1] + " indeed"
    rows = [(1, prose[0], "a"), (1, prose[1], "a"), (2, near, "a"), (None, prose[2], "a"), (None, prose[3], "a"), (3, prose[3], "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").coalesce(1)
    kept = cp.drop_copies(spark, docs, "").collect()
    assert sorted(r.text for r in kept) == sorted(prose)
    mixed = cp.mix_sources(spark, docs, "").groupBy("text").count().collect()
    assert {r.text for r in mixed} == {*prose, near}
    words = sum(len(t.split()) for _, t, _ in rows)
    assert abs(sum(len(r.text.split()) * r["count"] for r in mixed) - 1.5 * words) <= 100
