"""Encoding and packing against the public tokenizer libraries."""

import os
import tracemalloc

import numpy as np
import pytest

from tickwise.llm import bpe, packing
from tickwise.llm.vocabulary import SPLIT, load_ranks

TEXTS = ["", " a  b ", "I'll see: it's 1234!", "a\n  b\t\t c", "日本語 ünïcode 🎉", "<|endoftext|>", "x" * 3000, " " * 50, "　a  b"]


@pytest.mark.parametrize("size", [*range(20), 100, 4096, 5000, 6000, 30_000])
def test_perfect_hash_finds_all_keys_and_no_others(size):
    values = {str(i).encode(): i for i in range(size)}
    table = bpe.PerfectHash(values)
    assert all(table.get(k) == v for k, v in values.items())
    assert table.get(str(size).encode()) is None and table.get(b"a") is None


def test_ids_equal_tiktoken_and_decode_to_the_text(spark, tokenizers, odd_docs, small):
    import tiktoken

    path = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    public = tiktoken.Encoding("public", pat_str=SPLIT, mergeable_ranks=load_ranks(path), special_tokens={})
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").unionByName(
        odd_docs.select("doc_id", "text")).unionByName(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text"))
    texts = sorted(t or "" for _, t in docs.collect())
    rows = sorted(bpe.decode_documents(bpe.encode_documents(docs, path), path).collect(), key=lambda r: bytes(r.decoded))
    assert sorted(bytes(r.decoded) for r in rows) == sorted(t.encode() for t in texts)
    for r in rows:
        assert bytes(r.ids) == public.encode_to_numpy(bytes(r.decoded).decode()).astype("<u4").tobytes()


def test_encoder_keeps_nothing_of_the_texts_it_coded(tokenizers):
    import tiktoken

    ranks = load_ranks(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))
    encoder = bpe.BytePairEncoder(bpe.PerfectHash(ranks))
    public = tiktoken.Encoding("public", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    # Made-up words, all different, some of them long and with many equal pairs.
    syllables = ["tion", "the", "é", "aa", "ab", "ing", "ß", "日本", "x", "ll"]
    random = np.random.default_rng(1)
    texts = [" ".join("".join(random.choice(syllables, n)) for n in random.integers(2, 9, 300)) for _ in range(200)]
    texts += ["".join(random.choice(syllables[3:5], n)) for n in range(1, 150)]
    encoder.encode(texts[:1])
    tracemalloc.start()
    try:
        found = encoder.encode(texts)
        assert found == [public.encode_to_numpy(t).astype("<u4").tobytes() for t in texts]
        del found
        assert tracemalloc.get_traced_memory()[0] < 1 << 20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("targets", [None, {"a": 0.5}])
def test_every_token_is_packed_once(spark, tokenizers, odd_docs, no_docs, targets):
    from tokenizers import Tokenizer

    public = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    public.encode_special_tokens = True
    ranks = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    docs = odd_docs.where("doc_id <> 8")
    pieces = packing.pack(docs, ranks, length=64, targets=targets, window=512, quantum=32).toPandas()
    for doc_id, text in docs.select("doc_id", "text").collect():
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = np.frombuffer(b"".join(map(bytes, own.ids)), "<u4").tolist()
        assert ids == public.encode(text or "", add_special_tokens=False).ids + [0]
    filled = pieces.groupby("sequence_id").length.sum()
    assert (filled == 64).sum() >= len(filled) - 1
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *rows.length.cumsum().tolist()[:-1]]
    assert packing.pack(no_docs, ranks).count() == 0


def test_every_window_keeps_the_target_proportions(spark, tokenizers):
    rows = [(i, f"some words of text number {i} " * (1 + i % 7), "a" if i % 5 == 0 else "b" if i % 5 < 4 else "c") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    ranks = os.path.join(tokenizers, "byte_bpe_50k.tiktoken")
    source = {i: s for i, _, s in rows}
    pieces = packing.pack(docs, ranks, length=64, targets={"a": 0.5}, window=4096, quantum=64).toPandas()
    pieces["source"] = pieces.doc_id.map(source)
    tokens = pieces.groupby("source").length.sum()
    rest = tokens["b"] / (tokens["b"] + tokens["c"])
    windows = pieces.assign(window=pieces.sequence_id * 64 // 4096).pivot_table(index="window", columns="source", values="length", aggfunc="sum", fill_value=0)
    full = windows.iloc[:int(tokens["a"] // 2048) - 1]
    assert len(full) > 2
    for _, window in full.iterrows():
        assert window["a"] / 4096 == pytest.approx(0.5, abs=0.05) and window["b"] / 4096 == pytest.approx(0.5 * rest, abs=0.05)
    for wrong in ({"a": 0.0}, {"a": 0.7, "b": 0.7}):
        with pytest.raises(ValueError):
            packing.pack(docs, ranks, targets=wrong)
