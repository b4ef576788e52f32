"""Compression of vectors to a few bytes by product quantisation.

Vectors become integers and are cut into equal parts. Each part position has a
codebook, trained by Lloyd's rounds in exact integer arithmetic, so that the
result depends neither on the partitions nor on the order of sums.

A part keeps the index of its entry and its exact distance from round to round.
Where that entry did not move, no other resting entry can have become the
nearest, so the part is compared with the moved entries alone. Only parts whose
own entry moved look at the whole codebook again.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.batches import unused
from tickwise.session import materialize

#: Integers that a component of 1.0 is worth.
SCALE = 1024
STATE = "points binary, code binary, errors binary"


def usable(vector: Column) -> Column:
    """Whether a vector exists and all its components are finite numbers."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def _distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries, exactly. Doubles are
    faster, and exact while no intermediate value passes 2^53."""
    reach = sum(int(np.abs(a).max(initial=0)) for a in (points, entries))
    kind = np.float64 if points.shape[1] * reach * reach < 1 << 53 else np.int64
    p, e = points.astype(kind), entries.astype(kind)
    return ((p * p).sum(1)[:, None] - 2 * (p @ e.T) + (e * e).sum(1)).astype(np.int64)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the nearest entry; the lower index wins ties."""
    found = _distances(points, entries)
    code = found.argmin(1)
    return code, found[np.arange(len(points)), code]


def reassign(points, entries, moved, code, errors):
    """``nearest`` again after some entries (``moved``, a mask) changed, from
    the last ``code`` and ``errors``."""
    code, errors, stale = code.copy(), errors.copy(), moved[code]
    if stale.any():
        code[stale], errors[stale] = nearest(points[stale], entries)
    active = np.flatnonzero(moved)
    rest = np.flatnonzero(~stale)
    if len(active) and len(rest):
        new, error = nearest(points[rest], entries[active])
        new = active[new]
        better = (error < errors[rest]) | ((error == errors[rest]) & (new < code[rest]))
        code[rest[better]], errors[rest[better]] = new[better], error[better]
    return code, errors


def _unpacked(batch: pa.RecordBatch, name: str, kind: str, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column(name).to_pylist()), kind).reshape(-1, width)


def _assigned(rows: DataFrame, books: np.ndarray, moved: np.ndarray | None) -> DataFrame:
    """``rows`` with ``code`` and ``errors`` for these codebooks, an array by
    part, entry and place. ``moved`` is None where no code is known yet."""
    parts, _, width = books.shape

    def run(batches):
        for batch in batches:
            points = _unpacked(batch, "points", "<i4", parts * width).astype(np.int64).reshape(-1, parts, width)
            code = np.zeros((len(points), parts), np.int64)
            errors = np.zeros((len(points), parts), np.int64)
            if moved is not None:
                code[:], errors[:] = _unpacked(batch, "code", "<i4", parts), _unpacked(batch, "errors", "<i8", parts)
            for p in range(parts):
                if moved is None:
                    code[:, p], errors[:, p] = nearest(points[:, p], books[p])
                else:
                    code[:, p], errors[:, p] = reassign(points[:, p], books[p], moved[p], code[:, p], errors[:, p])
            done = {"code": code.astype("<i4"), "errors": errors.astype("<i8")}
            yield pa.RecordBatch.from_arrays(
                [pa.array([row.tobytes() for row in done[n]], pa.binary()) if n in done else batch.column(n)
                 for n in batch.schema.names], schema=batch.schema)

    return rows.mapInArrow(run, rows.schema)


def _sums(rows: DataFrame, shape: tuple[int, int, int]) -> list:
    """Per used entry (part, entry) the number and the componentwise sum of its
    parts. Each task adds up its own rows first."""
    parts, size, width = shape

    def run(batches):
        count, total = np.zeros((parts, size), np.int64), np.zeros(shape, np.int64)
        for batch in batches:
            points = _unpacked(batch, "points", "<i4", parts * width).reshape(-1, parts, width)
            code = _unpacked(batch, "code", "<i4", parts)
            for p in range(parts):
                np.add.at(total[p], code[:, p], points[:, p])
                count[p] += np.bincount(code[:, p], minlength=size)
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()),
            "n": pa.array(count[part, entry], pa.int64()),
            "total": pa.array(list(total[part, entry]), pa.list_(pa.int64()))})

    local = rows.select("points", "code").mapInArrow(run, "part int, entry int, n long, total array<long>")
    return local.groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i].cast("decimal(38,0)")) for i in range(width)]).alias("total")).collect()


def compress(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", parts: int = 4, entries: int = 256,
             rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """Train codebooks over all ``vectors`` and code each of them.

    Returns the usable rows with their own columns (but ``vector``), ``code``
    (an array with an entry's index for each part) and ``error`` (the squared
    distance to the coded vector, in steps of 1/1024), and the codebooks as an
    array by part, entry and place in the part.

    Codebooks start from the vectors of the smallest keys; with fewer vectors
    than ``entries`` they are smaller. Rows without a vector, or with a null or
    non-finite component, drop out, and so do vectors shorter than the longest.
    Rows with a null key are coded like others, but start no codebook while keys
    are left. Repeated rows count each. Components saturate at some 2^26 steps (for
    64 components), where squares would pass 64 bits. Vectors of a length that ``parts`` does not
    divide raise a ValueError; an empty table gives empty codebooks.
    """
    kept = vectors.where(usable(F.col(vector)))
    dims = kept.agg(F.max(F.size(vector))).first()[0] or 0
    if dims % parts:
        raise ValueError(f"{dims} components cannot be cut into {parts} equal parts")
    limit = (1 << (62 - max(1, dims).bit_length()) // 2 - 1) - 1

    def pack(batches):
        for batch in batches:
            flat = batch.column("points").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            steps = np.clip(np.floor(flat * SCALE), -limit, limit).astype("<i4").reshape(batch.num_rows, dims)
            blank = pa.array([b""] * batch.num_rows, pa.binary())
            own = [batch.column(n) for n in batch.schema.names[:-1]]
            yield pa.RecordBatch.from_arrays([*own, pa.array([row.tobytes() for row in steps], pa.binary()), blank, blank],
                                             [*batch.schema.names, "code", "errors"])

    others = [c for c in vectors.columns if c != vector]
    names = {c: f"own{i}" for i, c in enumerate(others)}  # columns may be called like ours
    sized = kept.where(F.size(vector) == dims).select(
        *[F.col(f"`{c}`").alias(n) for c, n in names.items()], F.col(vector).cast("array<double>").alias("points"))
    own_schema = ", ".join(f"{n} {sized.schema[n].dataType.simpleString()}" for n in names.values())
    state = sized.mapInArrow(pack, f"{own_schema}, {STATE}").persist(StorageLevel.DISK_ONLY)

    first = [r.points for r in state.orderBy(F.col(names[key]).asc_nulls_last(), "points").limit(entries).select("points").collect()]
    books = np.frombuffer(b"".join(first), "<i4").astype(np.int64).reshape(len(first), parts, dims // parts if dims else 1).swapaxes(0, 1)
    last, moved = state, None
    if first:
        for _ in range(rounds):
            last, state = state, _assigned(state, books, moved).persist(StorageLevel.DISK_ONLY)
            new = books.copy()
            for r in _sums(state, books.shape):
                new[r.part, r.entry] = [int(t) // r.n for t in r.total]
            # The rows are stored again by now. A lost copy is made anew from the table.
            last.unpersist()
            moved, books = (new != books).any(2), new
        last, state = state, _assigned(state, books, moved)

    def read(batches):
        for batch in batches:
            code, errors = _unpacked(batch, "code", "<i4", parts), _unpacked(batch, "errors", "<i8", parts)
            own = [batch.column(n) for n in names.values()]
            yield pa.RecordBatch.from_arrays(
                [*own, pa.array(list(code), pa.list_(pa.int32())), pa.array(errors.sum(1), pa.int64())],
                [*names.values(), "code", "error"])

    coded = materialize(state.mapInArrow(read, f"{own_schema}, code array<int>, error long"))
    last.unpersist()
    code, error = unused(vectors, "code"), unused(vectors, "error")
    return coded.select(*[F.col(n).alias(c) for c, n in names.items()], F.col("code").alias(code), F.col("error").alias(error)), books
