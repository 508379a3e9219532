"""Tokens and decoded texts equal those of the tokenizers library."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorlake.llm.bpe import Encoder, decode, encode, read_vocabulary

# made-up texts with unusual characters, runs and special-token strings
ODD_TEXTS = [
    "", " ", "a", "aaaaaaa aaaaaaaaaaaaa aaaa", "It's we'll I'M don't 'tis", "x<|endoftext|>y <|startoftext|>",
    "<|endoftext|>", "<|endof", "Ünïcode É ñandú Straße İstanbul ΣΑΣ ς", "é ́x a b c　d\u0085e",
    "\x1c\x1d ctrl\x00\x07", "日本語 テキスト 12345 ٣٤", "🙂🙂🙂 👩‍👩‍👧 ", "tab\tnew\nline\r\n\x0b\x0cend  ", "----====----!!!??", "a1b2c3 3.14 x_y",
    "mississippi " * 300, "ab" * 4000,
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_equal_to_the_library(spark, data_dir, path):
    library = Tokenizer.from_file(path)
    real = [r.text or "" for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("text").collect()]
    texts = [*ODD_TEXTS, *real, None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_tokens string")
    vocabulary = read_vocabulary(path)
    rows = {r.doc_id: r for r in decode(encode(docs, vocabulary), vocabulary).collect()}
    assert len(rows) == len(texts)
    for i, t in enumerate(texts):
        want = library.encode(t or "", add_special_tokens=False).ids
        assert np.frombuffer(rows[i].token_ids, "<u4").tolist() == want, repr((t or "")[:60])
        assert rows[i].n_tokens == len(want)
        assert rows[i].decoded == library.decode(want, skip_special_tokens=False)
    assert encode(docs.limit(0), vocabulary).count() == 0


def test_forgetting_chunks_changes_nothing(path, monkeypatch):
    texts = [f"word{i} other{i % 7}, <|endoftext|>" for i in range(50)]
    want = Encoder(read_vocabulary(path)).encode(texts)
    monkeypatch.setattr("sensorlake.llm.bpe.REMEMBERED", 10)
    one_by_one = Encoder(read_vocabulary(path))
    assert [one_by_one.encode([t])[0] for t in texts] == want
