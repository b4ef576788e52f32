"""Repeated lines, near duplicates and fingerprints against plain versions."""

import random

import numpy as np
from pyspark.sql import functions as F

from tickwise.llm import lines, phrases, simhash
from tickwise.llm.components import connected_components


def test_lines_stay_in_their_first_document(spark, odd_docs, no_docs, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").unionByName(
        odd_docs.where("doc_id is not null").selectExpr("doc_id + 100000 as doc_id", "text"))
    first, key = {}, lambda line: line.strip(" \t\n\v\f\r").encode().lower().decode()
    rows = sorted((i, t or "") for i, t in docs.collect())
    for doc_id, text in rows:
        for line in text.split("\n"):
            first.setdefault(key(line), doc_id)
    want = [(i, "\n".join(x for x in t.split("\n") if len(key(x)) < 10 or first[key(x)] == i)) for i, t in rows]
    kept = lines.drop_repeated_lines(docs)
    assert sorted((i, t or "") for i, t in kept.collect()) == want
    out = lines.drop_repeated_lines(odd_docs)
    assert out.columns == odd_docs.columns and out.count() == odd_docs.count()
    assert out.where("doc_id is null").first().text == "no id\nshared line here"
    assert lines.drop_repeated_lines(no_docs).count() == 0


def test_masks_cover_every_close_pair():
    draw = random.Random(5)
    for turn in (0, 1):
        masks = simhash.covering_masks(3, turn)
        for _ in range(2000):
            changed = sum(1 << bit for bit in draw.sample(range(64), 3))
            assert any(not mask & changed for mask in masks)


def test_links_connect_what_all_pairs_connect(spark, monkeypatch):
    draw = random.Random(3)
    values = set()
    for _ in range(12):
        value = draw.getrandbits(64)
        for _ in range(40):
            value ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            values.add(value - (1 << 63))
    for limit in (4096, 3):  # the second sends every larger bucket through the split
        monkeypatch.setattr(simhash, "GROUP", limit)
        links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "value long"))
        found = {r.node: r.component for r in connected_components(links).collect()}
        for a in values:
            near = [x for x in values if ((x ^ a) & (1 << 64) - 1).bit_count() <= 3]
            assert len({found.get(x, x) for x in near}) == 1


def test_links_across_the_sign_bit():
    values = [0, (1 << 10) - (1 << 63), 0b11110000]
    assert simhash._span(np.array(values), 3) == [(values[0], values[1])]


def test_near_duplicates_of_odd_documents(odd_docs, no_docs):
    rows = {r.doc_id: r for r in simhash.near_duplicates(odd_docs).collect()}
    assert rows[1].fingerprint == rows[2].fingerprint == 0 and rows[2].component_id == 1
    assert rows[8].component_id == rows[3].component_id == 3
    assert simhash.near_duplicates(no_docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(links).collect()} == {0}


def test_phrase_fingerprints(odd_docs):
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdefghij", k=5)) for _ in range(2000)]
    text, other = " ".join(words[:1000]), " ".join(words[1000:])
    edited = text[:4000] + other[:2000]
    docs = odd_docs.sparkSession.createDataFrame([(text, edited, other)], "a string, b string, c string")
    marks = docs.select(*[phrases.phrase_fingerprint(c).alias(c) for c in "abc"])
    near, far, same = marks.select(phrases.likeness(F.col("a"), F.col("b")), phrases.likeness(F.col("a"), F.col("c")), phrases.likeness(F.col("a"), F.col("a"))).first()
    assert same == 1.0 and near > far + 0.15
    assert "".join(phrases.phrases("abababab")) == "abab" "aba"
    assert phrases.fingerprint("") == "" and odd_docs.select(phrases.phrase_fingerprint("text")).count() == odd_docs.count()
