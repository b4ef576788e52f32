"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A fingerprint is the bitwise majority over the hashes of a document's word
shingles. Two fingerprints link when they differ in at most ``radius`` bits.
Each bit gets a non-zero code of ``radius + 1`` bits; mask v keeps the bits
whose code has odd parity with v. Any ``radius`` codes leave some v at even
parity with all of them, so every linked pair agrees on the whole of some
mask: nothing is missed, and with 15 masks over 34 of 64 bits, few others meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.batches import map_texts
from tickwise.llm.components import connected_components
from tickwise.session import materialize

SEED = 42
GROUP = 4096


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text as a signed integer; 0 without words."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    one, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([one(join(g), SEED) for g in grams], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and its ``fingerprint`` (BIGINT). A null text counts as empty."""
    return map_texts(docs, lambda texts: {"fingerprint": [fingerprint(t, shingle) for t in texts]},
                     "fingerprint long", binary=True)


def covering_masks(radius: int, turn: int = 0) -> list[int]:
    """Bit masks such that any two 64-bit values at most ``radius`` bits apart
    agree on all bits of at least one mask. ``turn`` gives another family."""
    n = 2 ** (radius + 1) - 1
    codes = [1 + (bit * (1 + 6 * turn) + turn * (bit // n)) % n for bit in range(64)]
    masks = [sum(1 << bit for bit, code in enumerate(codes) if (code & v).bit_count() % 2)
             for v in range(1, 2 ** (radius + 1))]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _span(values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join what is connected among ``values``: at most one per value."""
    links, rest = [], values
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            value = reached.pop()
            near = np.bitwise_count((rest ^ value).view(np.uint64)) <= radius
            if near.any():
                found = rest[near]
                links.extend((int(value), int(x)) for x in found)
                reached.extend(found)
                rest = rest[~near]
    return links


def _buckets(values: DataFrame, masks: list[int], by: list[str]) -> DataFrame:
    """One row per value and mask, with the bits that the mask keeps."""
    keys = F.explode(F.array(*[F.struct(F.lit(i).alias("mask"), F.col("value").bitwiseAND(F.lit(m)).alias("bits"))
                               for i, m in enumerate(masks)]))
    return values.select("value", *by, keys.alias("key")).select("value", *by, "key.*")


def near_links(values: DataFrame, radius: int = 3) -> DataFrame:
    """Links (``a``, ``b``) that connect exactly what links within ``radius``
    bits connect, for distinct fingerprints in column ``value``.

    Buckets of two are compared in SQL. Larger ones are searched in one task
    each, up to ``GROUP`` values; beyond that a bucket is split again by a
    second mask family, after which its values differ in so few bits that
    their number is bounded (about 2^16), however many documents there are.
    """
    def sized(rows, by):
        sizes = rows.groupBy(*by).agg(F.count("*").alias("n"), F.min("value").alias("a"), F.max("value").alias("b"))
        return sizes.where("n > 1")

    def searched(batches):
        for batch in batches:
            links = [x for v in batch.column("members").to_pylist() for x in _span(np.array(v, dtype=np.int64), radius)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    def search(rows, by):
        return rows.groupBy(*by).agg(F.collect_list("value").alias("members")).select("members").mapInArrow(
            searched, "a long, b long")

    one = ["mask", "bits"]
    keys = _buckets(values, covering_masks(radius), [])
    sizes = materialize(sized(keys, one))
    pairs = sizes.where("n = 2").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius).select("a", "b")
    groups = keys.join(sizes.where(f"n > 2 and n <= {GROUP}").select(*one), one, "left_semi")
    crowds = keys.join(sizes.where(f"n > {GROUP}").select(*one), one, "left_semi").withColumnsRenamed(
        {"mask": "outer_mask", "bits": "outer_bits"})
    split = _buckets(crowds, covering_masks(radius, 1), ["outer_mask", "outer_bits"])
    return pairs.unionByName(search(groups, one)).unionByName(
        search(split, ["outer_mask", "outer_bits", *one])).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (BIGINT) and ``component_id``, the smallest
    ``doc_id`` that a chain of links reaches. Rows without a ``doc_id`` link
    like any other; a group of such rows alone has a null ``component_id``."""
    marked = materialize(fingerprints(docs, shingle))
    nodes = marked.groupBy(F.col("fingerprint").alias("value")).agg(F.min("doc_id").alias("first"))
    groups = connected_components(near_links(nodes.select("value"), radius))
    classes = nodes.join(groups, F.col("value") == F.col("node"), "left").select(
        "value", "first", F.coalesce("component", "value").alias("component"))
    names = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = classes.join(names, "component").select(F.col("value").alias("fingerprint"), "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
