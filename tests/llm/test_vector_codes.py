import math

import numpy as np
import pytest

from tickwise.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, own0 int"


def plain(rows, parts, entries, rounds):
    """The same codes and codebooks, comparing every part with every entry."""
    kept = {r[0]: [math.floor(1024 * x) for x in r[1]] for r in rows
            if r[1] and all(x is not None and math.isfinite(x) for x in r[1])}
    width = len(next(iter(kept.values()))) // parts
    cut = {k: [v[p * width:(p + 1) * width] for p in range(parts)] for k, v in kept.items()}
    books = [[cut[k][p] for k in sorted(cut)[:entries]] for p in range(parts)]

    def assign():
        return {k: [min((sum((a - b) ** 2 for a, b in zip(v[p], e)), i) for i, e in enumerate(books[p])) for p in range(parts)]
                for k, v in cut.items()}

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for i in range(len(books[p])):
                mine = [cut[k][p] for k in cut if found[k][p][1] == i]
                if mine:
                    books[p][i] = [sum(c) // len(mine) for c in zip(*mine)]
    return {k: ([i for _, i in v], sum(d for d, _ in v)) for k, v in assign().items()}, books


def _vectors(n, dims, grid, seed):
    rng = np.random.default_rng(seed)
    rows = [(int(i), [float(x) for x in v], int(i % 3), "x", 1)
            for i, v in enumerate(np.floor(rng.normal(size=(n, dims)) * grid) / grid)]
    odd = [(n, None, None, "x", 1), (n + 1, [None] * dims, 1, "x", 1), (n + 2, [math.nan] * dims, 1, "x", 1),
           (n + 3, [math.inf] * dims, 1, "x", 1), (n + 4, [], 1, "x", 1), (-5, [0.25] * dims, None, None, None)]
    return rows + odd


@pytest.mark.parametrize("grid, entries", [(1, 8), (2, 16), (512, 12), (512, 1000)])
def test_codes_equal_a_full_comparison(spark, grid, entries):
    # A coarse grid makes many equal distances.
    rows = _vectors(160, 8, grid, seed=grid)
    coded, books = vector_codes.compress(spark.createDataFrame(rows, SCHEMA).repartition(5), parts=4, entries=entries, rounds=4)
    want, want_books = plain(rows, 4, entries, 4)
    assert coded.columns == ["vec_id", "label", "code", "own0", "code_", "error"]
    assert {r.vec_id: (r["code_"], r.error) for r in coded.collect()} == want
    assert books.tolist() == want_books


def test_rounds_that_compare_moved_entries_find_what_a_full_scan_finds():
    rng = np.random.default_rng(3)
    points, entries = rng.integers(-3, 4, (500, 2)), rng.integers(-3, 4, (20, 2))
    code, errors = vector_codes.nearest(points, entries)
    for _ in range(20):
        moved = rng.random(20) < 0.3
        entries = np.where(moved[:, None], rng.integers(-3, 4, (20, 2)), entries)
        code, errors = vector_codes.reassign(points, entries, moved, code, errors)
        full = vector_codes.nearest(points, entries)
        assert (code == full[0]).all() and (errors == full[1]).all()


def test_repeated_rows_count_and_huge_components_saturate(spark):
    rows = [(1, [1e30, 0.0], 0, "", 0), (1, [1e30, 0.0], 0, "", 0), (2, [-1e30, 0.5], 0, "", 0), (None, [1.0, 1.0], 0, "", 0)]
    coded, _ = vector_codes.compress(spark.createDataFrame(rows, SCHEMA), parts=2, entries=2)
    assert coded.count() == 4 and coded.where("error < 0").count() == 0


def test_no_vectors_and_uneven_parts(spark):
    empty = spark.createDataFrame([(1, None, 1, "", 0)], SCHEMA)
    coded, books = vector_codes.compress(empty)
    assert coded.count() == 0 and books.size == 0
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame([(1, [1.0, 2.0, 3.0], 1, "", 0)], SCHEMA), parts=2)
