"""Dominance counts and the revision-horizon job against brute force."""

import random

from tickwise.operators.dominance import dominance_counts
from tickwise.plans import market, quality


def test_random_points_match_brute_force(spark):
    rng = random.Random(7)
    points = [("a" if rng.random() < 0.7 else "b", rng.randrange(0, 5000), rng.randrange(0, 400) * 60)
              for _ in range(600)]
    queries = [(i, "a" if rng.random() < 0.7 else "b", rng.randrange(0, 5200), rng.randrange(0, 400) * 60)
               for i in range(150)]
    pdf = spark.createDataFrame(points, "g string, y long, m long")
    qdf = spark.createDataFrame(queries, "qid long, g string, c long, x long")
    got = {r.qid: r["count"] for r in dominance_counts(pdf, qdf, ["g"], levels=4, rank_block=3600).collect()}
    want = {q: sum(1 for g2, y, m in points if g2 == g and y < c and m > x) for q, g, c, x in queries}
    assert got == want


def test_revisions_beyond_horizon_matches_sequential_replay(spark, odd):
    got = {(r.partition, r.offset): (r.newer_keys, r.beyond_horizon)
           for r in quality.revisions_beyond_horizon(spark, odd).collect()}
    seen = {}
    for r in market.archive(spark, odd).collect():
        if r.symbol is not None and r.interval_start is not None:
            seen.setdefault(r.symbol, set()).add(r.interval_start)
    want = {}
    records = market.topic_records(spark, odd).select("partition", "offset", "symbol", "interval_start").collect()
    for r in sorted(records, key=lambda r: (r.offset, r.partition)):
        keys = seen.setdefault(r.symbol, set())
        if r.interval_start in keys:
            newer = sum(1 for m in keys if m > r.interval_start)
            want[(r.partition, r.offset)] = (newer, newer >= 115)
        keys.add(r.interval_start)
    assert got == want and want
