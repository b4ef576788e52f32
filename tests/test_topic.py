"""A landed topic: each publication counts once, offsets have no gaps."""

import pytest
from pyspark.sql import functions as F

from tickwise.operators import candles as C
from tickwise.plans import market
from tickwise.schemas import CANDLE_TOPIC
from tickwise.sources.topic import publish_records, published_records, read_landed_stream


def _records(spark, minutes, symbols=("a", "b", "c")):
    rows = [(s, 60 * m) for m in minutes for s in symbols]
    return spark.createDataFrame(rows, "symbol string, interval_start long").selectExpr(
        "encode(symbol, 'UTF-8') as key", "encode(concat(symbol, interval_start), 'UTF-8') as value", "symbol", "interval_start")


def _check_offsets(rows):
    offsets, last = {}, {}
    for r in sorted(rows, key=lambda r: (r.partition, r.offset)):
        offsets.setdefault(r.partition, []).append(r.offset)
        symbol, minute = bytes(r.key).decode(), int(bytes(r.value)[1:])
        assert last.get(symbol, (r.partition, -1)) < (r.partition, minute)
        last[symbol] = (r.partition, minute)
    assert all(found == list(range(len(found))) for found in offsets.values())
    return offsets


def test_publications_continue_offsets_and_count_once(spark, tmp_path):
    folder = str(tmp_path / "topic")
    assert published_records(spark, folder).count() == 0
    publish_records(_records(spark, range(50)).repartition(6), folder, "one", partitions=2)
    publish_records(_records(spark, range(99)), folder, "one", partitions=2)  # already published
    first = published_records(spark, folder).collect()
    assert len(first) == 150 and sum(map(len, _check_offsets(first).values())) == 150
    publish_records(_records(spark, range(50, 60)), folder, "two", partitions=2)
    publish_records(_records(spark, []), folder, "none", partitions=2)
    everything = published_records(spark, folder)
    assert everything.columns == CANDLE_TOPIC.fieldNames()
    assert len(set(everything.collect())) == 180 and set(first) <= set(everything.collect())
    _check_offsets(everything.collect())


def test_an_attempt_without_its_log_entry_is_replaced(spark, tmp_path):
    folder = str(tmp_path / "topic")
    publish_records(_records(spark, range(5)), folder, "one")
    # What is left if a job dies after its records and before its log entry.
    spark.read.parquet(f"{folder}/records/publication=one").write.parquet(f"{folder}/records/publication=two")
    assert published_records(spark, folder).count() == 15
    publish_records(_records(spark, range(5, 7)), folder, "three")
    publish_records(_records(spark, range(7, 9)), folder, "two")
    rows = published_records(spark, folder).collect()
    assert len(rows) == 27
    _check_offsets(rows)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_a_reseeded_topic_holds_every_candle_once(spark, request, tmp_path, which):
    tables, folder = request.getfixturevalue(which), str(tmp_path / "topic")
    found = market.reseed_candle_topic(spark, tables, partitions=3)
    series = market.upsert_candles(spark, tables)
    assert found.columns == [*CANDLE_TOPIC.fieldNames(), "symbol", "interval_start"]
    assert found.count() == found.select("symbol", "interval_start").distinct().count() == series.count()
    for _ in range(2):
        market.run_reseed(spark, tables, folder, "r1")
    again = C.latest_versions(C.versions(None, C.accepted_records(C.decode_candle_topic(published_records(spark, folder)))))

    def rows(df):
        return {tuple(None if isinstance(v, float) and abs(v) == float("inf") or v != v else v for v in r) for r in df.collect()}

    assert rows(again) == rows(series)


def test_a_stream_reads_only_the_table_of_its_name(spark, tmp_path):
    for name, n in (("trades", 3), ("trades_old", 5)):
        spark.range(n).write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.range(2).coalesce(1).write.parquet(str(tmp_path / "parts"))
    part = next((tmp_path / "parts").glob("part-*"))
    (tmp_path / "beats.parquet").write_bytes(part.read_bytes())
    for name, n in (("trades", 3), ("beats", 2)):
        stream = read_landed_stream(spark, str(tmp_path), name, "id long")
        query = stream.writeStream.format("memory").queryName(f"seen_{name}").trigger(availableNow=True).start()
        query.awaitTermination()
        assert spark.table(f"seen_{name}").agg(F.count("*")).first()[0] == n
