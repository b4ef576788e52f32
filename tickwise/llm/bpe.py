"""Byte-level BPE encoding and decoding in two tiers.

A pre-token that is in the vocabulary is found at once through a minimal
perfect hash. Any other is merged pair by pair: its bytes form a linked list,
and a heap yields the pair of lowest rank next. All new pre-tokens of a piece of
text share one list and one heap; a long one of n bytes has its own and takes
n log n steps. Nothing is remembered from piece to piece.
"""

from __future__ import annotations

import functools
import heapq
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from tickwise.llm.batches import map_texts
from tickwise.llm.vocabulary import SPLIT, load_ranks

#: In place of a rank: no such token. In place of an id: merged into the part before,
#: and the gap between two words.
NEVER, GONE, GAP = 1 << 32, -1, -2
#: Bytes of a pre-token that is merged on its own.
LONG = 128
#: Bytes of text whose pre-tokens a task codes together; they take some 30 times that.
PIECE = 4 << 20


class PerfectHash:
    """Minimal perfect hash from byte strings to their values.

    Keys fall into buckets; the largest bucket first, each gets the smallest
    displacement that sends its keys to free slots. Buckets of one key take
    the slots left over, noted as negative displacements.
    """

    def __init__(self, values: dict[bytes, int]):
        import xxhash

        self.size, self.buckets = len(values), len(values) // 2 + 1
        groups: list[list[tuple[int, bytes]]] = [[] for _ in range(self.buckets)]
        for key in values:
            h = xxhash.xxh3_64_intdigest(key)
            groups[h % self.buckets].append((h, key))
        self.moves, self.keys = [0] * self.buckets, [b""] * self.size
        free = bytearray(b"\1" * self.size)
        order = sorted(range(self.buckets), key=lambda b: -len(groups[b]))
        for bucket in order:
            if len(groups[bucket]) < 2:
                break
            move = 0
            while True:
                slots = {self._slot(h, move) for h, _ in groups[bucket]}
                if len(slots) == len(groups[bucket]) and all(free[s] for s in slots):
                    break
                move += 1
            self.moves[bucket] = move
            for h, key in groups[bucket]:
                self.keys[self._slot(h, move)] = key
                free[self._slot(h, move)] = 0
        left = (slot for slot in range(self.size) if free[slot])
        for bucket in order:
            if len(groups[bucket]) == 1:
                slot = next(left)
                self.moves[bucket], self.keys[slot] = -slot - 1, groups[bucket][0][1]
        self.values = [values[key] for key in self.keys]

    def _slot(self, h: int, move: int) -> int:
        # Mixing both anew for each displacement reaches every slot sooner or later.
        return ((h ^ move * 0x9E3779B97F4A7C15) * 0xD6E8FEB86659FD93 >> 40 & 0xFFFFFFFF) % self.size

    def get(self, key: bytes) -> int | None:
        import xxhash

        if not self.size:
            return None
        h = xxhash.xxh3_64_intdigest(key)
        move = self.moves[h % self.buckets]
        slot = -move - 1 if move < 0 else self._slot(h, move)
        return self.values[slot] if self.keys[slot] == key else None


class BytePairEncoder:
    """Encodes texts by a vocabulary."""

    def __init__(self, vocabulary: PerfectHash):
        import regex

        self.vocabulary = vocabulary
        self.ranks = ranks = dict(zip(vocabulary.keys, vocabulary.values))
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        # Every way to make a token of two others, sorted by those.
        pairs = sorted((ranks[t[:i]] << 32 | ranks[t[i:]], r) for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks)
        self.pairs, self.made = np.array([*pairs, (NEVER << 30, NEVER)], np.int64).T.copy()
        self.split = regex.compile(SPLIT).findall

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks by which parts would merge with those to their right."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.made[at], NEVER)

    def _merge_long(self, word: bytes) -> bytes:
        """``_merge`` for one long pre-token, which may hold the lowest rank at
        thousands of places: here the heap holds each place with its rank."""
        n, rank_of = len(word), self.ranks.get
        before, after, ids = list(range(-1, n - 1)), list(range(1, n + 1)), self.bytes[np.frombuffer(word, np.uint8)].tolist()
        rank = [rank_of(word[i:i + 2], NEVER) for i in range(n - 1)] + [NEVER]
        heap = [r << 32 | at for at, r in enumerate(rank) if r != NEVER]
        heapq.heapify(heap)
        while heap:
            entry = heapq.heappop(heap)
            merged, left = entry >> 32, entry & 0xFFFFFFFF
            if rank[left] != merged:
                continue
            right = after[left]
            end = after[left] = after[right]
            ids[left], rank[right], rank[left] = merged, GONE, NEVER
            if end < n:
                before[end] = left
                new = rank[left] = rank_of(word[left:after[end]], NEVER)
                if new != NEVER:
                    heapq.heappush(heap, new << 32 | left)
            if left:
                last = before[left]
                new = rank[last] = rank_of(word[last:end], NEVER)
                if new != NEVER:
                    heapq.heappush(heap, new << 32 | last)
        return np.array([i for i, r in zip(ids, rank) if r != GONE], "<u4").tobytes()

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of pre-tokens that are no tokens themselves.

        The bytes of all words form one linked list, with a gap around each word.
        ``rank[i]`` is the rank by which the part that starts at byte i would merge
        with the next. A heap yields the lowest rank next, and each word that has
        it merges there, at its first such place. Places whose rank has changed
        since are passed over."""
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ids = np.append(GAP, self.bytes[np.frombuffer(b"\0".join(words) + b"\0", np.uint8)])
        ids[np.cumsum(sizes)] = GAP
        word = np.append(0, np.repeat(np.arange(len(words)), sizes))
        before, after = np.arange(-1, len(ids) - 1), np.arange(1, len(ids) + 1)
        rank = np.append(self._rank(ids[:-1], ids[1:]), NEVER)
        heap: list[int] = []
        places: dict[int, list[np.ndarray]] = {}

        def push(at: np.ndarray) -> None:
            at = at[rank[at] != NEVER]
            if len(at):
                at = at[np.argsort(rank[at], kind="stable")]
                own = rank[at]
                cuts = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1).tolist(), len(at)]
                for r, start, end in zip(own[cuts[:-1]].tolist(), cuts, cuts[1:]):
                    if r not in places:
                        places[r] = []
                        heapq.heappush(heap, r)
                    places[r].append(at[start:end])

        push(np.arange(len(ids)))
        while heap:
            lowest = heapq.heappop(heap)
            at = np.concatenate(places.pop(lowest))
            at = np.sort(at[rank[at] == lowest])
            if not len(at):
                continue
            first = np.append(True, word[at[1:]] != word[at[:-1]])
            later, at = at[~first], at[first]
            right = after[at]
            end = after[at] = after[right]
            before[end], ids[at], ids[right], rank[right] = at, lowest, GONE, NEVER
            changed = np.concatenate([before[at], at])
            rank[changed] = self._rank(ids[changed], ids[after[changed]])
            push(np.concatenate([changed, later]))
        left = ids >= 0
        cuts = 4 * np.append(0, np.cumsum(np.bincount(word[left], minlength=len(words))))
        packed = ids[left].astype("<u4").tobytes()
        return [packed[a:b] for a, b in zip(cuts.tolist(), cuts[1:].tolist())]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text. Each distinct pre-token is coded once."""
        split = [self.split(text) for text in texts]
        codes, others = {}, {}
        for word in set(chain.from_iterable(split)):
            raw = word.encode()
            whole = self.vocabulary.get(raw)
            if whole is not None:
                codes[word] = whole.to_bytes(4, "little")
            elif len(raw) > LONG:
                codes[word] = self._merge_long(raw)
            else:
                others[word] = raw
        if others:
            codes.update(zip(others, self._merge(list(others.values()))))
        return [b"".join(map(codes.__getitem__, words)) for words in split]


@functools.lru_cache(maxsize=1)
def _encoder(vocabulary: PerfectHash) -> BytePairEncoder:
    """One encoder per Python worker, kept from task to task."""
    return BytePairEncoder(vocabulary)


def encode_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id`` and ``ids``: the text's token ids as packed little-endian
    unsigned 32-bit integers. A null text counts as empty and has no ids.
    Special tokens in a text are ordinary text."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(PerfectHash(load_ranks(rank_file)))

    def work(texts):
        return {"ids": _encoder(vocabulary.value).encode(texts)}

    return map_texts(docs, work, "ids binary", size=PIECE)


def decode_documents(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its packed ``ids`` stand for."""
    tokens = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in load_ranks(rank_file).items()})

    def decode(ids: pa.Array) -> pa.Array:
        token = tokens.value.__getitem__
        return pa.array([b"".join(map(token, np.frombuffer(i.as_buffer(), "<u4").tolist())) for i in ids], pa.binary())

    return encoded.withColumn("decoded", F.arrow_udf(decode, BinaryType())("ids"))
