"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into dictionary phrases as LZ78 does: each phrase is the
shortest piece not yet in the dictionary. Texts that would compress each other
well share many phrases. The phrase hashes fall into bins, of which the
fingerprint keeps the smallest each; an empty bin borrows from the next full
one. The share of equal bins estimates the overlap (Jaccard similarity) of two
phrase sets.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

BINS = 128
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)
CHUNK = 1 << 16


def phrases(text: str) -> dict[str, None]:
    """The LZ78 phrases of a text in order. They tile the text, but for a rest
    at its end that repeats an earlier phrase."""
    seen: dict[str, None] = {}
    phrase = ""
    for char in text:
        phrase += char
        if phrase not in seen:
            seen[phrase] = None
            phrase = ""
    return seen


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 ... base^(n-1) modulo 2^64."""
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


UP, DOWN = _powers(BASE, CHUNK), _powers(UNBASE, CHUNK)


def _hashes(text: str, lengths: np.ndarray) -> np.ndarray:
    """A polynomial hash of each phrase, from running sums over the text."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64) + np.uint64(1)
    ends = np.cumsum(lengths)
    starts = ends - lengths
    out = np.empty(len(lengths), dtype=np.uint64)
    first = 0
    while first < len(lengths):
        base = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, base + CHUNK, "right")))
        size = int(ends[last - 1] - base)
        up, down = (UP, DOWN) if size <= CHUNK else (_powers(BASE, size), _powers(UNBASE, size))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(codes[base:base + size] * up[:size], out=sums[1:])
        at = starts[first:last] - base
        out[first:last] = (sums[ends[first:last] - base] - sums[at]) * down[at]
        first = last
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return (out ^ (out >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def fingerprint(text: str) -> str:
    """Four hexadecimal digits per bin; empty for an empty text."""
    if not text:
        return ""
    found = phrases(text)
    hashes = _hashes(text, np.fromiter(map(len, found), np.int64, len(found)))
    least = np.full(BINS, 0xFFFFFFFF, dtype=np.uint64)
    np.minimum.at(least, (hashes >> np.uint64(57)).astype(np.intp), hashes >> np.uint64(20) & np.uint64(0x7FFFFFFF))
    full = np.flatnonzero(least != 0xFFFFFFFF)
    source = full[np.searchsorted(full, np.arange(BINS)) % len(full)]
    away = (source - np.arange(BINS)) % BINS
    values = (least[source] + away.astype(np.uint64) * np.uint64(0x5BD1E995)) * np.uint64(BASE)
    return "".join(map("%04x".__mod__, (values >> np.uint64(48)).tolist()))


@F.pandas_udf(StringType())
def phrase_fingerprint(text: pd.Series) -> pd.Series:
    """Fingerprint column of a text column; null counts as empty. Equal texts
    have equal fingerprints."""
    return pd.Series([fingerprint(t or "") for t in text], dtype=object)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal positions of two fingerprints, from 0 to 1. Two empty
    texts are alike (1); an empty and a non-empty one are not (0)."""
    same = F.aggregate(F.sequence(F.lit(0), F.lit(BINS - 1)), F.lit(0), lambda n, i: n + F.when(
        F.substring(a, i * 4 + 1, F.lit(4)) == F.substring(b, i * 4 + 1, F.lit(4)), 1).otherwise(0))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(same / F.lit(float(BINS)))
