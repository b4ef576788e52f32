import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tickwise.llm import collocations


def plain(rows, depth, least, top, inside):
    """The same result from counts of all phrases in memory."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\v\f\r]", lower):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, depth + 1):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in phrases.items():
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if not any(len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q))) and 100 * b >= inside * a
                       for q, b in phrases.items()):
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts over few words, so that phrases repeat; some words hold
    control characters that sort before a space, or letters beyond ASCII."""
    rng = random.Random(5)
    words = ["the", "The", "a", "a\x01", "of", "é", "É", "\U0001f600", "x-1", "end"] + [f"w{i}" for i in range(12)]
    seps = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\v", "\r\n", "?"]
    rows = [("".join(rng.choice(words) + rng.choice(seps) for _ in range(rng.randrange(90))), rng.choice(["en", "de", None, ""]))
            for _ in range(300)]
    return rows + [(None, "en"), ("", None), (" . ", "fr"), ("the end " * 5000, "en"), rows[0], rows[0]]


@pytest.mark.parametrize("depth, budget", [(3, 10**6), (3, 300), (2, 2000), (4, 500)])
def test_collocations_equal_a_plain_count(spark, texts, monkeypatch, depth, budget):
    whole = collocations.phrase_counts
    monkeypatch.setattr(collocations, "phrase_counts", lambda docs, depth, least: whole(docs, depth, least, budget))
    docs = spark.createDataFrame(texts, "text string, lang string").repartition(4).selectExpr("*", "1 as n", "2 as phrase")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    try:
        found = collocations.collocations(docs, depth=depth, least=5, top=60, inside=50).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted(map(tuple, found)) == plain(texts, depth, 5, 60, 50)


def test_no_texts(spark, no_docs):
    assert collocations.collocations(no_docs.selectExpr("text", "source as lang")).count() == 0


def test_groups_keep_to_the_budget():
    weights = np.array([5, 0, 5, 25, 1, 9, 3])
    first, spread, groups = collocations._grouped(weights, 10)
    load = Counter()
    for f, s, w in zip(first, spread, weights):
        for g in range(f, f + s):
            load[int(g)] += w / s
    assert max(load) < groups and max(load.values()) <= 10
