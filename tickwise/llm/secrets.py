"""Scan of documents for secrets through a trigram index.

Each rule is a regular expression. The literal text that every match must hold
gives a Boolean query over trigrams; a batch of documents is indexed by those
trigrams, the postings are combined, and only candidates meet the expression
itself. Rules without a mandatory trigram scan every text.
"""

from __future__ import annotations

import functools
import re
from re import _parser as expressions
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tickwise.llm.batches import map_texts


class Rule(NamedTuple):
    kind: str
    pattern: str
    least: int = 1
    measured: int = 0  # group whose length must reach ``least``
    any_case: bool = False


#: Kinds in the order in which spans that start together are listed.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("signed", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
)
BASE_KINDS = ("assign", "access", "hex")

#: All of (a frozenset of trigrams), any of (a tuple of these); ALL matches everything.
ALL: tuple[frozenset, ...] = (frozenset(),)
MAX_ALTERNATIVES = 64


def _texts(tree) -> list[list[str | None]]:
    """What a pattern can be, as alternatives: literal pieces with None where
    anything may stand."""
    out: list[list[str | None]] = [[""]]
    for op, value in tree:
        name = str(op)
        if name == "LITERAL":
            found = [[chr(value).lower()]]
        elif name == "SUBPATTERN":
            found = _texts(value[3])
        elif name == "BRANCH":
            found = [x for branch in value[1] for x in _texts(branch)]
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            found = [[""], *_texts(value[2])]
        elif name == "MAX_REPEAT" and value[0] > 0:
            found = [[*x, None, ""] for x in _texts(value[2])]
        elif name == "IN" and len(value) <= 8 and all(str(o) == "LITERAL" for o, _ in value):
            found = [[chr(c).lower()] for _, c in value]
        else:
            found = [[None, ""]]
        if len(out) * len(found) > MAX_ALTERNATIVES:
            found = [[None, ""]]
        out = [[*a[:-1], a[-1] + b[0], *b[1:]] if b[0] is not None else [*a, *b] for a in out for b in found]
    return out


def trigram_query(pattern: str) -> tuple[frozenset, ...]:
    """The trigrams (lower case) of which every match holds all of at least one
    set; ``ALL`` if some match needs none."""
    query = {frozenset(piece[i:i + 3] for piece in pieces if piece for i in range(len(piece) - 2))
             for pieces in _texts(expressions.parse(pattern))}
    least = {q for q in query if not any(o < q for o in query)}
    return tuple(sorted(least, key=sorted)) if frozenset() not in least else ALL


@functools.lru_cache(maxsize=4)
def _prepared(rules: tuple[Rule, ...]):
    compiled = [(re.compile(r.pattern, re.ASCII | re.IGNORECASE * r.any_case), trigram_query(r.pattern)) for r in rules]
    code = lambda t: ord(t[0]) << 16 | ord(t[1]) << 8 | ord(t[2])
    codes = sorted({code(t) for _, query in compiled for all_of in query for t in all_of})
    number = np.full(1 << 24, -1, dtype=np.int16)
    number[codes] = np.arange(len(codes))
    return [(found, [[codes.index(code(t)) for t in all_of] for all_of in query]) for found, query in compiled], number, len(codes)


def _postings(texts: list[str], number: np.ndarray, n: int) -> np.ndarray:
    """For each indexed trigram, which texts hold it in either case."""
    held = np.zeros((n, len(texts)), dtype=bool)
    first = 0
    while n and first < len(texts):
        last, size = first, 0
        while last < len(texts) and (size < 1 << 20 or last == first):
            size += len(texts[last])
            last += 1
        parts = [t.encode("utf-8", "surrogatepass").lower() + b"\n\n" for t in texts[first:last]]
        raw = np.frombuffer(b"".join(parts), np.uint8).astype(np.int32)
        at = number[raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]]
        hits = np.flatnonzero(at >= 0)
        held[at[hits], first + np.searchsorted(np.cumsum([len(p) for p in parts]), hits, "right")] = True
        first = last
    return held


def find(texts: list[str], rules: tuple[Rule, ...] = RULES) -> list[list[tuple[int, int, str]]]:
    """Per text the spans (start, end, kind) in code points, by start, then by
    the order of ``rules``. Matches of a rule are leftmost and do not overlap;
    those that are too short are dropped without another try."""
    prepared, number, n = _prepared(rules)
    held = _postings(texts, number, n)
    found: list[list] = [[] for _ in texts]
    for order, (rule, (pattern, query)) in enumerate(zip(rules, prepared)):
        wanted = np.zeros(len(texts), dtype=bool)
        for all_of in query:
            wanted |= held[all_of].all(axis=0) if all_of else True
        for row in np.flatnonzero(wanted):
            found[row].extend((m.start(), order, m.end()) for m in pattern.finditer(texts[row])
                              if m.end(rule.measured) - m.start(rule.measured) >= rule.least)
    return [[(start, end, rules[order].kind) for start, order, end in sorted(spans)] for spans in found]


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``found``, an array of structs (kind, start, end) in order.
    A null text counts as empty."""
    def work(texts):
        return {"found": [[{"kind": k, "start": a, "end": b} for a, b, k in spans] for spans in find(texts, rules)]}

    return map_texts(docs, work, "found array<struct<kind:string,start:int,end:int>>")
