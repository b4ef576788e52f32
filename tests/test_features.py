"""Rolling features on hand-built series, including blocking exactness."""

import math

import pytest
from pyspark.sql import functions as F

from tickwise.operators import candles as C
from tickwise.operators.features import feature_table
from tickwise.schemas import CANDLES, FEATURE_COLUMNS


def series(spark, closes, volumes=None, symbol="SYM", start=1_704_067_200):
    volumes = volumes or [1.0] * len(closes)
    rows = [("2024-01-01T00:00:00Z", symbol, start + 60 * i, c, c, c, c, v, "test", "1m")
            for i, (c, v) in enumerate(zip(closes, volumes))]
    return spark.createDataFrame(rows, CANDLES)


def features(df, **kw):
    return {r["interval_start"]: r for r in feature_table(C.versions(df, None), **kw).collect()}


def fixture_series(spark):
    closes = [100.0 + (7 * i * i + 3 * i) % 11 + i // 10 for i in range(1, 201)]
    volumes = [1.0 + i % 7 for i in range(1, 201)]
    return series(spark, closes, volumes)


# i -> (log_return, vol_5, vol_22, vol_60, lag_1, lag_5, volume mean, roc_5, roc_22); None is null
EXPECTED = {
    1: (None, None, None, None, None, None, 2.0, None, None),
    2: (-0.085360, None, None, None, None, None, 2.5, None, None),
    3: (0.048319, 0.094525, 0.094525, 0.094525, None, None, 3.0, None, None),
    6: (0.028710, 0.052429, 0.052429, 0.052429, 0.055870, None, 5.0, -0.036364, None),
    23: (0.093526, 0.077873, 0.062532, 0.062532, 0.060462, 0.059049, 3.8, 0.098039, 0.018182),
    66: (-0.037041, 0.068690, 0.060703, 0.061079, 0.060993, 0.059928, 3.4, -0.053571, 0.019231),
    200: (-0.064022, 0.067982, 0.053518, 0.054855, 0.055275, 0.053417, 3.0, -0.062016, 0.025424),
}


def test_fixture_series_values(spark):
    got = features(fixture_series(spark))
    start = 1_704_067_200
    for i, want in EXPECTED.items():
        row = got[start + 60 * (i - 1)]
        names = ["log_return", *FEATURE_COLUMNS]
        names = ["log_return", "realized_vol_5", "realized_vol_22", "realized_vol_60", "lag_1_vol", "lag_5_vol",
                 "volume_rolling_mean", "roc_5", "roc_22"]
        for name, value in zip(names, want):
            if value is None:
                assert row[name] is None, (i, name, row[name])
            else:
                assert row[name] == pytest.approx(value, abs=5e-7), (i, name)


@pytest.mark.parametrize("block_rows", [66, 70, 97, 128])
def test_blocking_is_exact(spark, block_rows):
    df = fixture_series(spark).unionByName(series(spark, [50.0 + (i % 13) for i in range(150)], symbol="OTHER"))
    whole = features(df, block_rows=100_000)
    cut = features(df, block_rows=block_rows)
    assert whole.keys() == cut.keys()
    for key, row in whole.items():
        for name in ["log_return", *FEATURE_COLUMNS]:
            a, b = row[name], cut[key][name]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-15), (key, name)


def test_zero_close_gives_null_returns(spark):
    got = features(series(spark, [100.0, 0.0, 100.0]))
    assert [got[k]["log_return"] for k in sorted(got)] == [None, None, None]


def test_constant_close_has_zero_volatility_from_third_row(spark):
    got = features(series(spark, [5.0] * 6))
    vols = [got[k]["realized_vol_5"] for k in sorted(got)]
    assert vols[:2] == [None, None] and vols[2:] == [0.0] * 4


def test_latest_revision_wins_and_gaps_are_not_filled(spark):
    base = series(spark, [10.0, 11.0, 12.0], start=0)
    revised = spark.createDataFrame(
        [("2024-01-01T00:01:31Z", "SYM", 60, 1.0, 1.0, 1.0, 20.0, 1.0, "test", "1m"),
         ("2024-01-01T00:01:01Z", "SYM", 60, 1.0, 1.0, 1.0, 30.0, 1.0, "test", "1m")], CANDLES)
    merged = C.dedupe_archive(base.where(F.col("interval_start") != 60).unionByName(revised))
    closes = {r["interval_start"]: r["close"] for r in merged.collect()}
    assert closes == {0: 10.0, 60: 20.0, 120: 12.0}


def test_series_tail_keeps_the_newest_row_exact(spark):
    from tickwise.operators.features import series_tail

    day = 86_400
    start = 1_704_067_200
    # Three sparse days for LONG (90, 70 and 20 minutes): the newest two hold
    # more keys than the feature halo, so the oldest day is left out. SHORT
    # has fewer keys than the halo.
    minutes = [start + 60 * i for i in range(90)] + [start + day + 120 * i for i in range(70)] \
        + [start + 2 * day + 180 * i for i in range(20)]
    rows = [("2024-01-01T00:00:00Z", "LONG", t, c, c, c, c, 1.0 + i % 4, "test", "1m")
            for i, (t, c) in enumerate((t, 100.0 + (5 * i * i) % 13) for i, t in enumerate(minutes))]
    rows += [("2024-01-01T00:00:00Z", "SHORT", start + 60 * i, 50.0 + i, 50.0 + i, 50.0 + i, 50.0 + i, 2.0, "test", "1m")
             for i in range(10)]
    # A later revision of LONG's newest key, and an exact redelivery.
    last = minutes[-1]
    rows.append(("2024-01-03T01:00:00Z", "LONG", last, 99.0, 99.0, 99.0, 99.0, 3.0, "test", "1m"))
    rows.append(rows[0])
    candidates = C.versions(spark.createDataFrame(rows, CANDLES), None)

    def newest(df):
        return {r["symbol"]: r for r in df.groupBy("symbol").agg(
            F.max_by(F.struct(*df.columns), "interval_start").alias("r")).select("r.*").collect()}

    tail, totals = series_tail(candidates)
    assert newest(feature_table(tail)) == newest(feature_table(candidates))
    assert {r["symbol"]: r["series_rows"] for r in totals.collect()} == {"LONG": 180, "SHORT": 10}
    # The two newest days plus the revision; SHORT keeps all of its rows.
    assert tail.where(F.col("symbol") == "LONG").count() == 70 + 20 + 1
    assert tail.where(F.col("symbol") == "SHORT").count() == 10
    # Without repeated keys, counting rows picks the same tail.
    unique = C.versions(C.latest_versions(candidates), None)
    distinct_tail, _ = series_tail(unique)
    row_tail, row_totals = series_tail(unique, keys_unique=True)
    assert sorted(map(tuple, row_tail.collect())) == sorted(map(tuple, distinct_tail.collect()))
    assert sorted(map(tuple, row_totals.collect())) == [("LONG", 180), ("SHORT", 10)]
