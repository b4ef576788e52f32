"""Phrases whose words stand together more often than chance explains.

Counts of all short phrases come from a suffix tree over words, cut off at the
depth of the longest phrase and never held as a whole. Prefixes are divided into
groups that fit a memory budget: a rare first word shares its group with others,
and one too frequent for a group is extended by the words after it and spread
over several. Each group sorts its suffixes and reads every node's count from
the totals of the leaves below it.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.llm.batches import chunks
from tickwise.session import materialize

#: First words fall into this many buckets to be weighed.
BUCKETS = 1 << 16
#: Spark's shuffles keep a block for every pair of tasks, so groups grow beyond this number.
MAX_GROUPS = 1 << 15
BREAKS = b".,;:!?\n\v\f\r"
FOLD = bytes.maketrans(BREAKS + b"\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b"." * len(BREAKS) + b" abcdefghijklmnopqrstuvwxyz")


def _words(batches):
    """Per chunk of texts and language: the language, its distinct words, and
    all words as indexes into them. Index 0, an empty word, stands between
    pieces."""
    for batch in batches:
        for chunk in chunks([batch]):
            langs = chunk.column("lang").dictionary_encode()
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                texts = chunk.column("text").filter(pc.equal(langs.indices, i)).to_pylist()
                folded = b".".join(texts).translate(FOLD).replace(b".", b" . ")
                tokens = pc.split_pattern(pa.array([b". " + folded + b" ."], pa.binary()), b" ")[0].values
                coded = tokens.filter(pc.not_equal(tokens, b"")).dictionary_encode()
                words = coded.dictionary.to_pylist()
                words[0] = b""
                yield lang, words, coded.indices.to_numpy().astype(np.int64)


def _hashes(words: list[bytes]) -> np.ndarray:
    import xxhash

    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _weigh(batches):
    """How many suffixes each language and bucket of first words has."""
    weights: dict[str, np.ndarray] = {}
    for lang, words, codes in _words(batches):
        counts = np.bincount(codes, minlength=len(words))
        counts[0] = 0
        own = weights.setdefault(lang, np.zeros(BUCKETS, np.int64))
        np.add.at(own, (_hashes(words) % np.uint64(BUCKETS)).astype(np.int64), counts)
    for lang, own in weights.items():
        bucket = np.flatnonzero(own)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(bucket), pa.string()), "bucket": bucket, "n": own[bucket]})


def _grouped(weights: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray, int]:
    """For each bucket its first group and over how many groups it is spread,
    and the number of groups. Neighbours share a group up to ``budget``."""
    budget = max(budget, int(weights.sum()) // MAX_GROUPS + 1)
    first, spread, group, filled = np.zeros(len(weights), np.int64), np.ones(len(weights), np.int64), 0, 0
    for bucket, weight in enumerate(weights.tolist()):
        if weight > budget:
            first[bucket], spread[bucket] = group + 1, -(-weight // budget)
            group, filled = group + int(spread[bucket]), budget
        else:
            if filled + weight > budget:
                group, filled = group + 1, 0
            first[bucket], filled = group, filled + weight
    return first, spread, group + 1


def _suffixes(depth: int, first: np.ndarray, spread: np.ndarray):
    """The leaves of each chunk's words: distinct suffixes, cut off at
    ``depth`` words and at the end of their piece, with their number. A leaf is
    text: its first word, the language in hexadecimal and the other words (empty
    after the end), each followed by a space."""

    def run(batches):
        for lang, words, codes in _words(batches):
            padded = np.concatenate([codes, np.zeros(depth, np.int64)])
            starts = np.flatnonzero(codes)
            path = [padded[starts]]
            leaf = path[0]
            for d in range(1, depth):
                path.append(np.where(path[-1] == 0, 0, padded[starts + d]))
                # Numbering the prefixes anew keeps each number within 64 bits.
                leaf = np.unique(leaf, return_inverse=True)[1] * len(words) + path[-1]
            _, at, counts = np.unique(leaf, return_index=True, return_counts=True)
            path = [p[at] for p in path]
            hashes = _hashes(words)
            bucket = (hashes[path[0]] % np.uint64(BUCKETS)).astype(np.int64)
            rest = functools.reduce(lambda h, p: h * np.uint64(0x9E3779B97F4A7C15) + hashes[p], path[1:], np.uint64(0) * hashes[path[0]])
            part = spread[bucket].astype(np.uint64)
            # Words end in a space, so the leaves below a node sort next to each other.
            word = pa.array([w + b" " for w in words], pa.binary())
            label = pa.scalar(f"{lang.encode().hex()} ".encode(), pa.binary())
            columns = [word.take(pa.array(p)) for p in path]
            leaves = pc.binary_join_element_wise(columns[0], label, *columns[1:], b"").cast(pa.string(), safe=False)
            yield pa.RecordBatch.from_pydict({
                "grp": pa.array(first[bucket] + ((rest >> np.uint64(11)) % part).astype(np.int64), pa.int32()),
                "whole": pa.array(part == 1), "leaf": leaves, "n": pa.array(counts, pa.int64())})

    return run


def _nodes(depth: int, least: int):
    """Read all nodes off sorted leaves: a node's leaves stand together, and
    their totals add up to its count. A node that may go on elsewhere, because
    its first word is spread over groups or the batch ends, is always given;
    one that is complete only if it counts ``least``."""

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            counts, whole = batch.column("n").to_numpy(), batch.column("whole").to_numpy(zero_copy_only=False)
            parts = pc.split_pattern(batch.column("leaf"), " ").flatten()
            word, lang, *others = [parts.take(pa.array(np.arange(i, len(parts), depth + 2))) for i in range(depth + 1)]
            new = np.zeros(batch.num_rows, bool)
            new[0] = True
            new[1:] |= pc.not_equal(lang[1:], lang[:-1]).to_numpy(zero_copy_only=False)
            phrase = None
            for d, word in enumerate([word, *others]):
                new[1:] |= pc.not_equal(word[1:], word[:-1]).to_numpy(zero_copy_only=False)
                phrase = word if phrase is None else pc.binary_join_element_wise(phrase, word, " ")
                starts = np.flatnonzero(new)
                totals = np.add.reduceat(counts, starts)
                keep = totals >= least
                if d < depth - 1:
                    keep |= ~whole[starts]
                keep[[0, -1]] = True
                keep &= pc.not_equal(word, "").to_numpy(zero_copy_only=False)[starts]
                at = pa.array(starts[keep])
                yield pa.RecordBatch.from_pydict({
                    "lang": lang.take(at), "phrase": phrase.take(at),
                    "words": pa.array(np.full(len(at), d + 1), pa.int32()), "n": pa.array(totals[keep], pa.int64())})

    return run


def phrase_counts(docs: DataFrame, depth: int = 3, least: int = 10, budget: int = 2_000_000) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``depth`` words that occur ``least`` times in their
    language (``lang``, ``phrase``, ``words``, ``n``), and the number of all
    words per language (``lang``, ``total``).

    Needs columns ``text`` and ``lang``. Words are what stands between spaces
    and tabs, with A-Z in lower case; phrases never cross a line end or one of
    ``.,;:!?``. Every row counts, repeated ones too; a null text is empty, and a
    null language ``und``. ``budget`` is the number of suffixes that a group
    takes on.
    """
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"),
                        F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    weights = materialize(texts.mapInArrow(_weigh, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    by_bucket = np.zeros(BUCKETS, np.int64)
    for r in weights.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        by_bucket[r.bucket] = r.n
    first, spread, groups = _grouped(by_bucket, budget)
    leaves = texts.mapInArrow(_suffixes(depth, first, spread), "grp int, whole boolean, leaf string, n long")
    trees = leaves.repartitionById(groups, "grp").sortWithinPartitions("leaf")
    nodes = trees.mapInArrow(_nodes(depth, least), "lang string, phrase string, words int, n long")
    counted = nodes.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least).withColumn(
        "lang", F.decode(F.unhex("lang"), "UTF-8"))
    return counted, weights.groupBy("lang").agg(F.sum("n").alias("total"))


def _slice(words, start, length):
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, depth: int = 3, least: int = 10, top: int = 2000, inside: int = 50) -> DataFrame:
    """Each language's ``top`` phrases of two to ``depth`` words by how much
    more often they occur than their parts would by chance.

    A phrase that occurs a times, cut into parts that occur l and r times, scores
    floor(1000000 * a * a / (l * r)); its weakest cut counts, the first of equals.
    Phrases that occur within one longer phrase in ``inside`` percent of all
    cases or more drop out. Columns: lang, rank (from 1), phrase, a, l, r, total
    (the language's words), score; ties go to the greater a, then to the phrase
    in byte order. See ``phrase_counts`` for what words and phrases are.
    """
    counted, totals = phrase_counts(docs, depth, least)
    nodes = materialize(counted)
    words = F.split("phrase", " ")
    phrases = nodes.where("words > 1")
    cuts = phrases.select("lang", "phrase", "n", words.alias("all"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "n", "k", _slice(F.col("all"), F.lit(1), F.col("k")).alias("head"),
        _slice(F.col("all"), F.col("k") + 1, F.size("all") - F.col("k")).alias("tail"))
    head = nodes.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tail = nodes.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    n, l, r = (F.col(c).cast("decimal(15,0)") for c in ("n", "l", "r"))
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * n * n, l * r)
    scored = cuts.join(head, ["lang", "head"]).join(tail, ["lang", "tail"]).groupBy("lang", "phrase").agg(
        F.first("n").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where("words > 2").select(
        "lang", "n", words.alias("all"), F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size")).select(
        "lang", "n", "all", "size", F.explode(F.sequence(F.lit(1), F.size("all") - F.col("size") + 1)).alias("at")).select(
        "lang", "n", _slice(F.col("all"), F.col("at"), F.col("size")).alias("phrase"))
    hosts = longer.groupBy("lang", "phrase").agg(F.max("n").alias("host"))
    kept = scored.join(hosts, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("host") < inside * F.col("a"), F.lit(True)))

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    flat = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    # Best of each share first: a language may have more phrases than one task should sort.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(256))).orderBy(*order)
    best = flat.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "total", "score")
