"""Laws: input order and partitioning do not matter, bar widths agree, and
later candles never change earlier feature rows."""

import math
import random

from pyspark.sql import functions as F

from tickwise.operators import candles as C
from tickwise.operators.features import feature_table
from tickwise.plans import market
from tickwise.schemas import CANDLES, FEATURE_COLUMNS


def as_set(df):
    return {tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()}


def test_candles_ignore_input_order_and_partitioning(spark, small):
    trades = market.unique_trades(spark, small)
    shuffled = trades.repartition(7, F.rand(5)).sortWithinPartitions(F.rand(9))
    assert as_set(C.ohlcv(trades)) == as_set(C.ohlcv(shuffled))


def test_width_sixty_equals_minute_candles(spark, small):
    assert as_set(market.hourly_trade_candles(spark, small, 60)) == as_set(market.trade_candles(spark, small))


def test_later_candles_never_change_earlier_rows(spark):
    rng = random.Random(5)
    rows, t, price = [], 1_704_067_200, 100.0
    for _ in range(400):
        t += 60 * rng.choice([1, 1, 1, 2, 7])  # gaps of missing minutes
        price *= math.exp(rng.gauss(0, 0.01))
        rows.append(("2024-01-01T00:00:00Z", "S", t, price, price, price, price, rng.random() * 5, "test", "1m"))
    full = spark.createDataFrame(rows, CANDLES)
    head = spark.createDataFrame(rows[:250], CANDLES)
    cols = ["interval_start", "log_return", *FEATURE_COLUMNS]
    early = {r.interval_start: r for r in feature_table(C.versions(head, None), block_rows=97).select(*cols).collect()}
    later = {r.interval_start: r for r in feature_table(C.versions(full, None), block_rows=97).select(*cols).collect()}
    for key, row in early.items():
        for c in cols:
            a, b = row[c], later[key][c]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-15), (key, c)
