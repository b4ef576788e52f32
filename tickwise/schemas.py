"""Declared schemas of every table the library reads or writes."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


TRADES = _schema(
    ("seq", LongType()),
    ("trade_id", LongType()),
    ("symbol", StringType()),
    ("trade_time", TimestampType()),
    ("price", DoubleType()),
    ("size", DoubleType()),
    ("side", StringType()),
)

FEED_FRAMES = _schema(
    ("frame_offset", LongType()),
    ("received_at", TimestampType()),
    ("value", StringType()),
)

CANDLE_TOPIC = _schema(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)

# Candle record: key (symbol, interval_start); timestamp is the emit time text.
CANDLES = _schema(
    ("timestamp", StringType()),
    ("symbol", StringType()),
    ("interval_start", LongType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
    ("source", StringType()),
    ("granularity", StringType()),
)
CANDLE_COLUMNS = CANDLES.fieldNames()

# What the candle streams publish; trade streams fill trade_count, the feed
# stream fills the record's source fields.
PUBLISHED_CANDLES = StructType([*CANDLES.fields, StructField("trade_count", LongType()), StructField("batch_id", LongType())])

TREE_NODES = _schema(
    ("symbol", StringType()),
    ("tree_id", IntegerType()),
    ("node_id", IntegerType()),
    ("feature", StringType()),
    ("threshold", FloatType()),
    ("left_id", IntegerType()),
    ("right_id", IntegerType()),
    ("leaf_value", DoubleType()),
)

PREDICTIONS = _schema(
    ("run_id", StringType()),
    ("batch_id", LongType()),
    ("prediction_timestamp", StringType()),
    ("market_timestamp", StringType()),
    ("symbol", StringType()),
    ("interval_start", LongType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
    ("predicted_volatility_60min", DoubleType()),
    ("current_volatility", DoubleType()),
    ("rolling_volatility_5", DoubleType()),
    ("rolling_volatility_22", DoubleType()),
    ("log_return", DoubleType()),
    ("roc", DoubleType()),
    ("latency_seconds", DoubleType()),
    ("risk_signal", StringType()),
)
PREDICTION_COLUMNS = PREDICTIONS.fieldNames()

BATCH_LOG = _schema(
    ("run_id", StringType()),
    ("batch_id", LongType()),
    ("timestamp", TimestampType()),
    ("runtime_seconds", DoubleType()),
    ("message_count", LongType()),
    ("prediction_count", LongType()),
    ("processing_time_ms", DoubleType()),
)

RUN_METRICS = _schema(
    ("batch_id", LongType()),
    ("timestamp", StringType()),
    ("runtime_seconds", DoubleType()),
    ("total_messages", LongType()),
    ("total_predictions", LongType()),
    ("throughput_msg_per_sec", DoubleType()),
    ("avg_processing_time_ms", DoubleType()),
    ("p95_processing_time_ms", DoubleType()),
    ("avg_latency_seconds", DoubleType()),
    ("p95_latency_seconds", DoubleType()),
)

# The eight model inputs, in the order the models expect them.
FEATURE_COLUMNS = [
    "realized_vol_5",
    "realized_vol_22",
    "realized_vol_60",
    "lag_1_vol",
    "lag_5_vol",
    "volume_rolling_mean",
    "roc_5",
    "roc_22",
]

TABLE_SCHEMAS = {
    "trades": TRADES,
    "feed_frames": FEED_FRAMES,
    "candle_topic": CANDLE_TOPIC,
    "candles": CANDLES,
    "tree_nodes": TREE_NODES,
    "predictions": PREDICTIONS,
    "batch_log": BATCH_LOG,
    "run_metrics": RUN_METRICS,
}
