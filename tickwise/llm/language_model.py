"""Code length of documents under a model trained on a corpus.

The model is prediction by partial matching over all bytes of a text in lower
case. A trie of contexts, the bytes before a place, holds the symbols that
followed each of them in the training texts. Contexts run across words. A symbol
unseen in the longest known context costs an escape and is looked up in the next
shorter one, where the symbols of the longer context are excluded. On top, each
text predicts itself by its own passages so far, so repetition is cheap.

The trie is a table: all contexts of the corpus are kept, however rare, and no
machine holds them all. Each distinct window of bytes is priced once, by joins,
one for each length of context.

In tables, a window's key is a whole number whose hexadecimal digits are a 1 and
the window. A word's key is negative, a hash of 63 bits: among 100 million
distinct words, the chance that any two share one is 1 in 1,800.
"""

from __future__ import annotations

from functools import reduce
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.batches import chunks
from tickwise.session import materialize

ORDER = 4
SPACE = b" "
#: The key of the token that ends each text.
END = -1
#: Bytes of text that a task turns into arrays at once. The arrays take some 50
#: times that, and small ones stay in the processor's cache.
PIECE = 1 << 17


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of the texts, which stand between two spaces: its text's
    number, its place there, and the key of the window of up to ORDER bytes before
    it and itself."""
    coded = np.frombuffer(b"".join(SPACE + t + SPACE for t in texts), np.uint8).astype(np.int64)
    sizes = np.array([len(t) + 2 for t in texts], np.int64)
    doc = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(coded)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    keys = coded | 1 << 8 * (ORDER + 1)
    for back in range(1, ORDER + 1):
        keys[back:] |= coded[:-back] << 8 * back
    first = np.flatnonzero(place < ORDER)
    top = 1 << 8 * (place[first] + 1)
    keys[first] = keys[first] & top - 1 | top
    return doc, place, keys


def _noise(n: int, seed: int) -> np.ndarray:
    """The first ``n`` of a fixed series of random 64-bit numbers."""
    x = (np.arange(n, dtype=np.uint64) + np.uint64(seed << 40)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


_LETTERS = _noise(256, 1)
_LETTERS[list(b" \t\n\v\f\r")] = 0


def words(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts among the bytes of ``windows``, and its key."""
    letters = _LETTERS[keys & 255]
    blank = letters == 0
    starts = np.flatnonzero(blank[:-1] & ~blank[1:]) + 1
    # The blanks before the first word make a part of their own.
    parts = np.concatenate([[0], starts])
    sizes = np.diff(parts, append=len(keys))
    letters *= _noise(sizes.max(), 2)[np.arange(len(keys)) - np.repeat(parts, sizes)]
    hashes = np.add.reduceat(letters, parts)[1:]
    return starts, (hashes >> np.uint64(1) | np.uint64(1 << 63)).view(np.int64)


def grams(texts: list[bytes]):
    """Count every context with its next symbol in a few texts. Yields the counts
    of one length of context after another, from the longest."""
    _, place, keys = windows(texts)
    keys = keys[place > 0]
    for length in range(ORDER + 1, 0, -1):
        top = 1 << 8 * length
        found, n = np.unique(keys[keys >= top], return_counts=True)
        yield {int(k).to_bytes(length + 1)[1:]: c for k, c in zip(found, n.tolist())}
        # Without its first byte, a window counts for the next shorter context.
        keys = np.where(keys >= top, keys & (top >> 8) - 1 | top >> 8, keys)


def _key(gram: str) -> Column:
    return F.conv(F.concat(F.lit("1"), F.hex(gram)), 16, 10).cast("long")


def _bytes(key: str) -> Column:
    return F.unhex(F.substring(F.hex(key), 2, 2 * ORDER + 2))


def with_endings(counts: DataFrame) -> DataFrame:
    """Counts (``key``, ``n``) of windows and of all their endings."""
    ending = lambda length: F.when(F.col("key") >= 1 << 8 * length, F.col("key").bitwiseAND((1 << 8 * length) - 1) + (1 << 8 * length))
    every = F.array_compact(F.array(*[ending(length) for length in range(1, ORDER + 2)]))
    return counts.select(F.explode(every).alias("key"), "n").groupBy("key").agg(F.sum("n").alias("n"))


def price(counts: DataFrame) -> DataFrame:
    """The trie's costs, log10 of probabilities, from counts (``key``, ``n``) of
    windows, with all their endings; ``n`` is 0 where training texts lack one.

    Adds ``seen``, the cost of a window's last byte in the context of the others if
    it was seen there, ``escape``, that of leaving this context for the next
    shorter one, and ``cost``, that of the byte by the first context that has it. A
    context gives its escape as many chances as it has distinct symbols; the
    shorter context's chances grow by those excluded. A window is priced from that
    without its first byte, so a join meets at most 256 windows for a key, however
    common a symbol is."""
    known, own = F.col("n") > 0, Window.partitionBy("context")
    rest = -log10(max(1, 256 - counts.where(known & (F.col("key") < 1 << 16)).count()))
    kinds = F.count(F.when(known, 1)).over(own)
    priced: list[DataFrame] = []
    for length in range(1, ORDER + 2):
        top = 1 << 8 * length
        level = counts.where(F.col("key").between(top, 2 * top - 1)).select(
            "key", "n", F.shiftright("key", 8).alias("context"), (F.col("key").bitwiseAND((top >> 8) - 1) + (top >> 8)).alias("short"))
        if priced:
            level = level.join(priced[-1].select(
                F.col("key").alias("short"), F.col("n").alias("shadow"), F.col("whole").alias("wider"), F.col("cost").alias("below")), "short")
        else:
            level = level.select("*", F.lit(0).alias("shadow"), F.lit(1).alias("wider"), F.lit(rest).alias("below"))
        level = level.select("*", kinds.alias("kinds"), (F.sum("n").over(own) + kinds).alias("whole"), F.sum(F.when(known, F.col("shadow"))).over(own).alias("hidden"))
        level = level.select("key", "n", "context", "whole", "below", F.when(known, F.log10(F.col("n") / F.col("whole"))).alias("seen"), F.when(
            F.col("kinds") > 0, F.log10(F.col("kinds") / F.col("whole")) + F.log10(F.col("wider") / (F.col("wider") - F.col("hidden")))).alias("escape"))
        priced.append(materialize(level.select(
            "key", "n", "context", "whole", "seen", "escape", F.coalesce("seen", F.coalesce("escape", F.lit(0.0)) + F.col("below")).alias("cost"))))
    return reduce(DataFrame.unionByName, priced)


def trie_costs(counts: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """The trie's costs from counts (``gram``, ``n``) of contexts with a symbol:
    ``seen`` of each gram's symbol in its context, ``escape`` of leaving a context
    for the next shorter one, and that of a byte that no context has."""
    priced = price(counts.select(_key("gram").alias("key"), "n")).where("n > 0")
    return (priced.select(_bytes("key").alias("gram"), "seen"), priced.select(_bytes("context").alias("context"), "escape").distinct(),
            -log10(max(1, 256 - priced.where(F.col("key") < 1 << 16).count())))


def spell(words: DataFrame, counts: DataFrame) -> DataFrame:
    """``word`` and ``cost``, that of its bytes and the closing space, for a table
    of words or other short texts."""
    coded = F.concat(F.lit(SPACE), "word", F.lit(SPACE))
    start = F.greatest(F.col("at") - ORDER, F.lit(0))
    placed = materialize(words.select("word", coded.alias("coded")).select(
        "word", "coded", F.explode(F.sequence(F.lit(1), F.octet_length("coded") - 1)).alias("at")).select(
        "word", F.substring("coded", start + 1, F.col("at") - start + 1).alias("window")).select("word", _key("window").alias("key")))
    needed = with_endings(placed.select("key", F.lit(0).alias("n")).distinct())
    every = materialize(needed.unionByName(counts.select(_key("gram").alias("key"), "n")).groupBy("key").agg(F.sum("n").alias("n")))
    return placed.join(price(every), "key").groupBy("word").agg(F.sum("cost").alias("cost"))


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of elements that occurred before, and for each the place of the
    last equal one. Keys are hashes; their low bits make room for the place, so
    that one plain sort does."""
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    order = np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64))
    same = np.flatnonzero((order[1:] ^ order[:-1]) <= low)
    at, before = ((order[i] & low).astype(np.int64) for i in (same + 1, same))
    equal = np.flatnonzero(keys[at] == keys[before])
    equal = equal[np.argsort(at[equal])]
    return at[equal], before[equal]


def recall(doc: np.ndarray, place: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each text's own passages so far say about its next byte.

    Takes the arrays of ``windows``. Bytes that stood together before, three
    windows long, predict the byte that followed them, with the chance that such
    guesses had in this text so far. Returns which bytes were guessed, and the cost
    of the guess; any other byte also has its cost by the corpus."""
    mix = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5)]
    step = ORDER + 1
    passage = doc.view(np.uint64) * mix[3]
    for i in range(3):
        back = 1 + i * step
        passage[back:] ^= keys[:-back].view(np.uint64) * mix[i]
    passage *= mix[0]
    long = np.flatnonzero(place >= 3 * step)
    at, before = _repeats(passage[long])
    tried, guess = long[at], long[before]
    right = keys[guess] & 255 == keys[tried] & 255
    first = np.searchsorted(doc[tried], doc[tried])
    rights = np.concatenate([[0], np.cumsum(right)])
    chance = (rights[:-1] - rights[first] + 0.02) / (np.arange(len(tried)) - first + 1)
    hit, cost = np.zeros(len(doc), bool), np.zeros(len(doc))
    hit[tried], cost[tried] = right, np.log10(np.where(right, chance, 1 - chance))
    return hit, cost


def _counts(docs: DataFrame) -> DataFrame:
    """``key`` of each word and of each byte's window, and ``n``, its count in
    training texts (0 if only elsewhere)."""
    def count(batches):
        for batch in chunks(batches, size=32 * PIECE):
            for learn in (True, False):
                found = []
                for piece in chunks([batch.filter(pc.equal(batch.column("learn"), learn))], size=PIECE):
                    _, place, keys = windows([t.lower() for t in piece.column("text").to_pylist()])
                    found += [keys[place > 0], words(keys)[1], np.full(piece.num_rows, END)]
                if found:
                    keys, n = np.unique(np.concatenate(found), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n if learn else np.zeros_like(n))], ["key", "n"])

    return docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def score_documents(docs: DataFrame, learn: Column, share: float = 3e-7) -> DataFrame:
    """Score every text with a model of the texts where ``learn`` holds.

    Returns ``doc_id``, ``learned``, ``n_tokens`` (words and one end), ``n_known``
    (tokens that training texts hold), ``train_tokens``, ``base_score`` (log10
    probability under smoothed word frequencies) and ``score`` (the byte
    model's, for all bytes and a closing space). Null texts count as empty. Words
    with at least ``share`` of all training tokens, and windows with that share of
    all training bytes, are bounded in number, and each task has them at hand; the
    others' costs come by a join, which thus has no frequent key. ``share`` changes
    no score.
    """
    texts = docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    counts = materialize(_counts(texts.select("learn", "text")))
    is_word = F.col("key") < 0
    total = lambda which: F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0))
    tokens, kinds, symbols = counts.agg(total(is_word), F.count(F.when(is_word & (F.col("n") > 0), 1)), total(~is_word)).first()
    floor = tokens + 0.1 * (kinds + 1)
    trie = price(materialize(with_endings(counts.where(~is_word))))
    # Shorter windows only stand at the start of a text, where a space comes first.
    starts = reduce(Column.__or__, [F.shiftright("key", 8 * length) == 256 + SPACE[0] for length in range(1, ORDER)])
    priced = materialize(counts.where(is_word).select("key", "n", F.log10((F.col("n") + 0.1) / floor).alias("cost")).unionByName(
        trie.where((F.col("key") >= 1 << 8 * (ORDER + 1)) | starts).select("key", "n", "cost")))
    common = F.col("n") >= F.when(is_word, max(1.0, tokens * share)).otherwise(max(1.0, symbols * share))
    near = priced.where(common).select("key", "cost").toArrow()
    at_hand = docs.sparkSession.sparkContext.broadcast((near.column("key").to_numpy(), near.column("cost").to_numpy()))

    def score(batches):
        known, costs = pd.Index(at_hand.value[0]), np.append(at_hand.value[1], 0.0)
        for batch in chunks(batches, size=PIECE):
            n = batch.num_rows
            text, place, keys = windows([t.lower() for t in batch.column("text").to_pylist()])
            starts, word = words(keys)
            word, doc = np.append(word, np.full(n, END)), np.append(text[starts], np.arange(n))
            at = known.get_indexer(word)

            hit, coded = recall(text, place, keys)
            open_ = np.flatnonzero(~hit & (place > 0))
            found = known.get_indexer(keys[open_])
            coded[open_] += costs[found]

            far_doc = np.concatenate([doc[at < 0], text[open_[found < 0]]])
            far = np.concatenate([word[at < 0], keys[open_[found < 0]]])[np.argsort(far_doc, kind="stable")]
            cuts = pa.array(np.concatenate([[0], np.cumsum(np.bincount(far_doc, minlength=n))]), pa.int32())
            per_doc = lambda where, x=None: np.bincount(where, x, n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("learn"), pa.array(per_doc(doc)), pa.array(per_doc(doc[at >= 0])), pa.array(per_doc(doc, costs[at])),
                 pa.array(per_doc(text, coded)), pa.ListArray.from_arrays(cuts, pa.array(far))],
                ["doc_id", "learned", "n_tokens", "known", "base", "own", "far"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    partial = materialize(texts.mapInArrow(score, (
        f"doc_id {kind}, learned boolean, n_tokens long, known long, base double, own double, far array<long>"))
        .select(F.monotonically_increasing_id().alias("row"), "*"))
    far = (partial.select("row", F.explode("far").alias("key")).join(priced.where(~common), "key")
           .groupBy("row").agg(F.count(F.when(is_word & (F.col("n") > 0), 1)).alias("far_known"),
                               F.sum(F.when(is_word, F.col("cost"))).alias("far_base"), F.sum(F.when(~is_word, F.col("cost"))).alias("far_own")))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return partial.join(far, "row", "left").select(
        "doc_id", "learned", "n_tokens", plus("known", "far_known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        plus("base", "far_base").alias("base_score"), plus("own", "far_own").alias("score"))
