"""Toxicity scores by weak supervision.

Many weak voters look at a text: each fires if the text has a word of a small
lexicon, or a word that starts with a certain pattern. Patterns are mined from
labelled rows, since insults inflect and lexicons miss languages. A generative
model of the votes estimates by expectation maximisation how often each voter
fires on toxic and on clean texts, and which voters merely repeat each other.
It never sees the given labels, which may be wrong. A linear classifier over
word beginnings then learns from the posterior labels, and it alone scores texts.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tickwise.llm.batches import chunks, map_texts

#: Common English insults.
LEXICON = ("clown", "disgusting", "dumb", "garbage", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "worthless")
STARTS = (4, 5, 6, 7)
WORDS = re.compile(r"[^\W\d_]+")


class Classifier(NamedTuple):
    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        """Probability that a text is toxic."""
        total = self.bias + sum(map(self.weights.__getitem__, self.weights.keys() & starts(text)))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def starts(text: str) -> set[str]:
    """The beginnings of a text's words. A whole shorter word ends in a space;
    a beginning that several different words share is also there with a plus,
    since an insult repeated in many forms says more than one chance likeness."""
    words = set(WORDS.findall(text.lower()))
    found: set[str] = set()
    for n in STARTS:
        seen: set[str] = set()
        for word in words:
            start = word[:n] if len(word) >= n else word + " "
            if start in seen:
                found.add(start + "+")
            else:
                seen.add(start)
        found |= seen
    return found


def _vocabularies(docs: DataFrame) -> DataFrame:
    """``doc_id`` and, as ``text``, the text's distinct words in lower case.
    They have the same beginnings as the whole text, and are far shorter."""
    return map_texts(docs, lambda texts: {"text": [" ".join(sorted(set(WORDS.findall(t.lower())))) for t in texts]}, "text string")


def _marks(docs: DataFrame, known: DataFrame, least_ratio: float, least_gain: float = 8.0) -> list[str]:
    """All word beginnings that are at least ``least_ratio`` times as frequent in
    toxic rows as in clean ones, whatever the size of the table. Their evidence,
    the log of that ratio times the toxic rows that hold them, must reach
    ``least_gain``, since chance alone finds some in a large vocabulary. Labels
    grow with the corpus, so they are never broadcast."""
    def count(batches):
        for batch in chunks(batches):
            held: dict[str, list[int]] = {}
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text").to_pylist()):
                for g in starts(text):
                    held.setdefault(g, [0, 0])[toxic] += 1
            good, bad = zip(*held.values()) if held else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(held, pa.string()), pa.array(bad, pa.int64()), pa.array(good, pa.int64())], ["mark", "bad", "good"])

    rows = docs.select("doc_id").join(known, "doc_id").groupBy("toxic").count().collect()
    n = {r["toxic"]: r["count"] for r in rows}
    found = _vocabularies(docs).join(known.hint("merge"), "doc_id").select("toxic", "text").mapInArrow(count, "mark string, bad long, good long").groupBy("mark").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good")).where("bad > 1")
    ratio = (F.col("bad") + 0.1) / (F.col("good") + 0.5) * (n.get(0, 0) + 1) / (n.get(1, 0) + 1)
    marked = found.where((ratio >= least_ratio) & (F.col("bad") * F.log(ratio) >= least_gain))
    return sorted(r["mark"] for r in marked.select("mark").collect())


def _independence(votes: np.ndarray, y: np.ndarray, alike: float = 0.8) -> np.ndarray:
    """Weight of each voter's evidence: less the more voters fire along with it
    inside the classes, since they repeat each other. The mean vote weighs one."""
    sure = y > 0.5
    rest = votes - np.where(sure[:, None], votes[sure].mean(0) if sure.any() else 0, votes[~sure].mean(0) if not sure.all() else 0)
    rest /= np.sqrt((rest ** 2).sum(0)) + 1e-6
    same = rest.T @ rest
    weight = 1 / np.sqrt(np.maximum(1, np.where(same > alike, same, 0).sum(0)))
    return weight * votes.sum() / max(1e-9, (votes @ weight).sum())


def posterior_labels(votes: np.ndarray, balance: float, turns: int = 50) -> np.ndarray:
    """Probability of toxicity per row from votes alone (rows x voters), by EM.

    No label of a row is seen, only ``balance``, the share of toxic rows. At
    first, rows with more votes count as likelier toxic. Each turn estimates how
    often every voter fires in either class, and from that the rows again. A
    silent voter says nothing: most know one language only.
    """
    votes = votes.astype(np.float32)
    fired = votes.sum(1)
    y, weight = fired / (fired + 1), np.ones(votes.shape[1], np.float32)
    for turn in range(turns):
        if turn % 10 == 0:
            weight = _independence(votes, y).astype(np.float32)
        fires = [(w.astype(np.float32) @ votes + 0.1) / (w.sum() + 1) for w in (1 - y, y)]
        evidence = votes @ (weight * np.log(fires[1] / fires[0]))
        low, high = -60.0, 60.0
        for _ in range(40):  # the prior odds at which the classes have the given balance
            prior = (low + high) / 2
            y = 1 / (1 + np.exp(-np.clip(evidence + prior, -30, 30)))
            low, high = (low, prior) if y.mean() > balance else (prior, high)
    return y


def _logistic(held: list[np.ndarray], names: list[str], y: np.ndarray, decay: float = 1e-3, turns: int = 300) -> Classifier:
    """Logistic regression on the presence of ``names``, by gradient descent
    with momentum."""
    rows = np.repeat(np.arange(len(held)), [len(h) for h in held])
    columns = np.concatenate([*held, np.empty(0, np.int64)]).astype(np.int64)
    w, b, move, move_b = np.zeros(len(names)), 0.0, 0.0, 0.0
    for _ in range(turns):
        z = b + np.bincount(rows, w[columns], len(held))
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - y
        step = np.bincount(columns, error[rows], len(names)) / (y.sum() + 1) + decay * w
        move, move_b = 0.9 * move + step, 0.9 * move_b + error.sum() / (y.sum() + 1)
        w, b = w - 0.2 * move, b - 0.05 * move_b
    return Classifier(dict(zip(names, w.tolist())), float(b))


def fit(docs: DataFrame, labels: DataFrame, allowed: Column | None = None, rows: int = 20_000,
        least_ratio: float = 16.0) -> Classifier:
    """Train on labelled documents; ``allowed`` (over ``doc_id``) says whose
    labels may be seen.

    Patterns are counted over all of them (see ``_marks`` for ``least_ratio``).
    The label model and the classifier, over the patterns and the lexicon, are
    fitted on at most ``rows`` of them, drawn by a hash of the id.
    Rows with a null label or text are left out. Without toxic labels only the
    lexicon speaks.
    """
    known = labels.where("toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    readable = docs.where("text is not null").select("doc_id", "text")
    if allowed is not None:
        known, readable = known.where(allowed), readable.where(allowed)
    mined = _marks(readable, known, least_ratio)
    lexicon = [w[:STARTS[-1]] if len(w) >= STARTS[-1] else w + " " for w in LEXICON]
    names = list(dict.fromkeys(lexicon + mined))
    number = {g: i for i, g in enumerate(names)}

    def hold(batches):
        for batch in chunks(batches):
            held = [sorted(number[g] for g in starts(t) & number.keys()) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(held, pa.list_(pa.int32()))], ["toxic", "held"])

    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = readable.join(F.broadcast(drawn), "doc_id").select("toxic", "text").mapInArrow(
        hold, "toxic int, held array<int>").toPandas()
    held = [np.asarray(h, dtype=np.int64) for h in sample["held"]]
    given = sample["toxic"].to_numpy(dtype=float)
    if not given.sum():
        return Classifier(dict.fromkeys(lexicon, 4.0), -3.0)
    votes = np.zeros((len(held), len(names)), dtype=bool)
    for row, own in enumerate(held):
        votes[row, own] = True
    return _logistic(held, names, posterior_labels(votes, given.mean()))


def toxic_score(classifier: Classifier) -> Column:
    """Score column (0 to 1) over column ``text``; null counts as empty."""
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([classifier.score(t or "") for t in texts], dtype=float)

    return F.pandas_udf(score, DoubleType())("text")
