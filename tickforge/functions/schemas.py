"""Field registry of a ticker message and the schemas read from it.

Every field is nullable. Times are epoch milliseconds held as longs; prices and
volumes are doubles.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Field name -> Spark type for every ticker key the library reads.
FIELD_TYPES: dict[str, T.DataType] = {
    "type": T.StringType(),
    "code": T.StringType(),
    "trade_price": T.DoubleType(),
    "acc_trade_volume_24h": T.DoubleType(),
    "change_rate": T.DoubleType(),
    "signed_change_rate": T.DoubleType(),
    "acc_trade_price_24h": T.DoubleType(),
    "high_price": T.DoubleType(),
    "low_price": T.DoubleType(),
    "timestamp": T.LongType(),
    "trade_timestamp": T.LongType(),
    "trade_volume": T.DoubleType(),
    "acc_trade_volume": T.DoubleType(),
    "stream_type": T.StringType(),
}

# The twelve fields of the full tick, in output order.
FULL_FIELDS = [
    "type", "code", "trade_price", "acc_trade_volume_24h", "change_rate",
    "signed_change_rate", "acc_trade_price_24h", "high_price", "low_price",
    "timestamp", "trade_timestamp", "trade_volume",
]
# The four fields the candle archive needs.
TRADE_FIELDS = ["code", "trade_price", "trade_volume", "trade_timestamp"]
# The five fields of the connectivity preview.


def struct_of(fields: list[str]) -> T.StructType:
    """StructType holding the named registry fields, in the given order."""
    return T.StructType([T.StructField(f, FIELD_TYPES[f], True) for f in fields])


FULL = struct_of(FULL_FIELDS)
TRADE = struct_of(TRADE_FIELDS)

# Landed topic envelope (the shape of Spark's Kafka source rows).
TICK_LOG_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
