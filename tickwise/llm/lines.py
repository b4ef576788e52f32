"""Removal of lines that repeat across documents.

A line's key is the line without white space at its ends, with A-Z in lower
case. A key found in several documents stays only in the one with the smallest
``doc_id``. Keys are hashed; the hashes are range-partitioned and sorted by
document, so each partition streams over its keys once and sees the first
document of each key first. What travels back is a compressed keep bitmap per
document, never the lines.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tickwise.llm.batches import chunks, unused
from tickwise.session import materialize

BLANK = b" \t\n\v\f\r"


def _line_rows(min_chars: int):
    """Per document one row with its line count, and one row per document and
    key with the positions of the key's lines. Rows of the first document of a
    key within the batch stay open; for all later ones the batch already
    proves that the line repeats, so a line in every document costs one open
    row per batch."""
    import xxhash

    def run(batches):
        for batch in chunks(batches):
            at, hashes, positions, counts = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                lines = text.split(b"\n")
                counts.append(len(lines))
                own: dict[bytes, list[int]] = {}
                for position, line in enumerate(lines):
                    key = line.strip(BLANK).lower()
                    if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars):
                        own.setdefault(xxhash.xxh3_128_digest(key), []).append(position)
                at.extend([row] * len(own))
                hashes.extend(own)
                positions.extend(own.values())
            ids, marks = batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("text_hash")
            rows = np.array(at, dtype=np.int64)
            keys = np.frombuffer(b"".join(hashes), dtype="<i8").reshape(-1, 2)
            docs = ids[rows]
            order = np.lexsort((docs, keys[:, 1], keys[:, 0]))
            k, d = keys[order], docs[order]
            new = np.ones(len(k), dtype=bool)
            new[1:] = (k[1:] != k[:-1]).any(axis=1)
            first = d[np.maximum.accumulate(np.where(new, np.arange(len(k)), 0))] if len(k) else d
            repeats = np.empty(len(k), dtype=bool)
            repeats[order] = d > first
            n = len(counts)
            yield pa.RecordBatch.from_arrays([
                pa.concat_arrays([batch.column("doc_id"), pa.array(docs, pa.int64())]),
                pa.concat_arrays([marks, marks.take(pa.array(rows))]),
                pa.array([None] * n + keys[:, 0].tolist(), pa.int64()),
                pa.array([None] * n + keys[:, 1].tolist(), pa.int64()),
                pa.array(counts + [None] * len(k), pa.int32()),
                pa.array([None] * n + positions, pa.list_(pa.int32())),
                pa.array([None] * n + repeats.tolist(), pa.bool_()),
            ], ["doc_id", "text_hash", "key_high", "key_low", "n_lines", "positions", "repeats"])

    return run


def _later_documents(batches):
    """Rows whose document is not the first of their key. Rows arrive sorted by
    key, then document; the last key and its first document carry over from
    batch to batch."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, doc = (batch.column(c).to_numpy() for c in ("key_high", "key_low", "doc_id"))
        new = np.ones(len(doc), dtype=bool)
        new[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        start = np.maximum.accumulate(np.where(new, np.arange(len(doc)), 0))
        first = doc[start]
        if last and last[:2] == (high[0], low[0]):
            first[start == 0] = last[2]
        last = (high[-1], low[-1], first[-1])
        yield batch.filter(pa.array(doc > first)).select(["doc_id", "text_hash", "positions"])


@F.pandas_udf(BinaryType())
def _bitmap(n_lines: pd.Series, dropped: pd.Series) -> pd.Series:
    def pack(n, gone):
        keep = np.ones(n, dtype=bool)
        for positions in gone:
            keep[positions] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pd.Series([pack(n, gone) for n, gone in zip(n_lines, dropped)], dtype=object)


@F.pandas_udf(StringType())
def _kept(text: pd.Series, n_lines: pd.Series, keep: pd.Series) -> pd.Series:
    def cut(value, n, bits):
        bits = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8), count=int(n))
        return "\n".join([line for line, stays in zip(value.split("\n"), bits) if stays])

    return pd.Series([t if b is None else cut(t, n, b) for t, n, b in zip(text, n_lines, keep)], dtype=object)


def keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Per document the lines to keep: ``doc_id``, ``text_hash``, ``n_lines``,
    ``n_dropped`` and ``keep``, a zlib-compressed bitmap with a bit per line.

    Keys under ``min_chars`` code points never count as repeated. Rows without
    a ``doc_id`` have no place in the order; they are left out here and keep
    all lines. Rows that share a ``doc_id`` count as one document.
    """
    rows = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    found = materialize(rows.mapInArrow(_line_rows(min_chars), (
        "doc_id long, text_hash long, key_high long, key_low long, n_lines int, positions array<int>, repeats boolean")))
    later = (found.where("not repeats").select("key_high", "key_low", "doc_id", "text_hash", "positions")
             .repartitionByRange("key_high", "key_low").sortWithinPartitions("key_high", "key_low", "doc_id")
             .mapInArrow(_later_documents, "doc_id long, text_hash long, positions array<int>"))
    gone = found.where("repeats").select("doc_id", "text_hash", "positions").unionByName(later)
    lines = found.where("n_lines is not null").select("doc_id", "text_hash", "n_lines")
    per_doc = (lines.withColumn("positions", F.lit(None).cast("array<int>"))
               .unionByName(gone.withColumn("n_lines", F.lit(None).cast("int")))
               .groupBy("doc_id", "text_hash")
               .agg(F.max("n_lines").alias("n_lines"), F.collect_set("positions").alias("dropped")))
    return per_doc.select(
        "doc_id", "text_hash", "n_lines",
        F.aggregate("dropped", F.lit(0), lambda n, p: n + F.size(p)).alias("n_dropped"),
        F.when(F.size("dropped") > 0, _bitmap("n_lines", "dropped")).alias("keep"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, n_lines: str | None = None,
                        n_dropped: str | None = None) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, every other column as it
    was. Name ``n_lines`` and ``n_dropped`` to add these counts."""
    own = docs.columns
    hashed, keep, lines, gone = (unused(docs, f"_line_{c}") for c in ("hash", "keep", "count", "gone"))
    maps = keep_bitmaps(docs, min_chars).select(
        F.col("doc_id").alias(f"{keep}_id"), F.col("text_hash").alias(f"{keep}_hash"), F.col("keep").alias(keep),
        F.col("n_lines").alias(lines), F.col("n_dropped").alias(gone))
    joined = docs.withColumn(hashed, F.xxhash64("text")).join(
        maps, (F.col("doc_id") == F.col(f"{keep}_id")) & (F.col(hashed) == F.col(f"{keep}_hash")), "left")
    split = F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1
    counts = {n_lines: F.coalesce(lines, split, F.lit(1)).cast("long"), n_dropped: F.coalesce(gone, F.lit(0)).cast("long")}
    return joined.withColumns({k: v for k, v in counts.items() if k}).withColumn(
        "text", _kept("text", lines, keep)).select(*own, *[k for k in counts if k])
