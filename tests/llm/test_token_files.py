"""Token files against the tokenizer's own ids."""

import os
import random
from functools import cache

import numpy as np
from pyarrow import fs
from tokenizers import Tokenizer

from reelmart.llm import token_files, tokens


@cache
def _tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _ids(text):
    return _tokenizer().encode(text or "", add_special_tokens=False).ids


def test_blocks_come_back():
    rng = np.random.default_rng(1)
    for ids in (np.zeros(5, "<u4"), np.full(2048, 4_294_967_295, "<u4"), rng.integers(0, 50_257, 5000), rng.integers(0, 2**32, 3000),
                np.where(rng.random(4096) < 0.02, 2**31, rng.integers(100, 116, 4096))):
        packed = token_files.pack_blocks(ids)
        starts = np.cumsum([0, *map(len, packed)])[:-1]
        assert (token_files.unpack_blocks(b"".join(packed), starts)[:len(ids)] == ids).all()
    assert max(map(len, packed)) < 1024  # four bits an id and a few exceptions


def test_documents_come_back_in_order(spark, odd_docs, tmp_path, monkeypatch):
    rnd = random.Random(2)
    texts = [" ".join("".join(rnd.choices("aeinrst ", k=9)) for _ in range(rnd.randint(0, 400))) for _ in range(300)]
    rows = [(i * 7 % 300 + 20, t) for i, t in enumerate(texts)] + [(None, "no id"), (8, "a <|endoftext|> b")]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string")).repartition(5)
    path = f"{tmp_path}/tokens"
    token_files.write_tokens(docs, path)
    got = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)]).tolist()[:-1]
    want = sorted((-1 if r.doc_id is None else r.doc_id, [*_ids(r.text), 2]) for r in docs.collect())
    assert sorted((-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want
    # Any range is read without the rest.
    name = max(os.listdir(path), key=lambda n: os.path.getsize(f"{path}/{n}"))
    with fs.LocalFileSystem().open_input_file(f"{path}/{name}") as opened:
        file = token_files.TokenFile(opened)
        everything = file.read(0, file.size)
        assert (file.read(1500, 5001) == everything[1500:5001]).all() and file.read(9, 9).size == 0


def test_an_empty_table_reads_back_empty(spark, odd_docs, tmp_path):
    token_files.write_tokens(odd_docs.limit(0), f"{tmp_path}/none")
    assert token_files.read_tokens(spark, f"{tmp_path}/none").count() == 0


def test_very_long_white_space_is_encoded():
    for gap in (" " * 1_000_000, "\n" * 1_000_000):
        text = f"a{gap}b"
        assert tokens.encode(text, os.environ["TOKENIZER_DIR"], 1).tolist() == [*_ids(text), 1]
