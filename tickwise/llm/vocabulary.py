"""Byte-level BPE vocabularies and the split of a text into pre-tokens."""

from __future__ import annotations

import base64

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file (base64 token, rank)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class CachedEncoder(dict):
    """Encodes texts to packed ids, remembering the pieces between spaces.

    A space before a character that is no white space always starts a new
    pre-token, so the pieces of a text cut at single spaces encode alike
    wherever they stand. Keys are pieces without their leading space. At
    ``limit`` pieces the memory is emptied, which costs time but changes no
    result.
    """

    def __init__(self, encode, limit: int = 1_000_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        packed = self[piece] = self.encode(" " + piece)
        return packed

    def __call__(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if "" in rest or len(text) > 64 * (len(rest) + 1):
            return self.encode(text)
        return self.encode(first) + b"".join(map(self.__getitem__, rest))
