from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tickwise.llm import sharding


def _shards(spark, n, weights):
    rows = spark.range(n).select("id", sharding.rendezvous_shard(F.col("id"), weights).alias("shard"))
    return {r.id: r.shard for r in rows.collect()}


def test_a_new_shard_takes_rows_only_into_itself(spark):
    before, after = _shards(spark, 20_000, [1] * 16), _shards(spark, 20_000, [1] * 17)
    moved = [k for k in before if before[k] != after[k]]
    assert {after[k] for k in moved} == {16}
    assert len(moved) == pytest.approx(20_000 / 17, rel=0.15)


def test_shards_get_the_share_of_their_weight(spark):
    counts = Counter(_shards(spark, 40_000, [1, 2, 0, 5]).values())
    assert set(counts) == {0, 1, 3}
    for shard, weight in ((0, 1), (1, 2), (3, 5)):
        assert counts[shard] == pytest.approx(40_000 * weight / 8, rel=0.05)


def test_a_heavier_weight_only_draws_rows_in(spark):
    before, after = _shards(spark, 10_000, [1, 1, 1]), _shards(spark, 10_000, [1, 3, 1])
    assert {after[k] for k in before if before[k] != after[k]} == {1}


def test_a_key_keeps_its_shard_as_text(spark):
    row = spark.sql("select 42 as i, 42L as l, '42' as s").select(
        *[sharding.rendezvous_shard(F.col(c), [1] * 16) for c in "ils"]).first()
    assert len(set(row)) == 1


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1], [float("inf")]])
def test_unusable_weights(weights):
    with pytest.raises(ValueError):
        sharding.rendezvous_shard(F.lit(1), weights)


def test_slots_count_every_shard_without_gaps(odd_docs, no_docs):
    # Nulls, repeated rows, and columns named like the operator's own.
    rows = odd_docs.union(odd_docs).repartition(5).selectExpr("*", "7 as _part", "8 as _count", "9 as _base").withColumn(
        "shard", sharding.rendezvous_shard(F.col("doc_id"), [1, 1, 1]))
    found = sharding.with_slots(rows)
    assert found.columns == [*rows.columns, "slot"]
    slots, keys = defaultdict(list), defaultdict(set)
    for r in found.collect():
        slots[r.shard].append(r.slot)
        keys[r.doc_id].add(r.shard)
    assert sum(map(len, slots.values())) == 2 * odd_docs.count()
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in keys.values())
    assert sharding.with_slots(no_docs.withColumn("shard", F.lit(0))).count() == 0
