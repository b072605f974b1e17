"""Declared schemas of the raw feeds; scans never infer types."""

from pyspark.sql import types as T

PRICE_BARS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("dividends", T.DoubleType()),
    T.StructField("stock_splits", T.DoubleType()),
    T.StructField("received_at", T.TimestampType()),
])

QUOTE_SNAPSHOTS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("symbol_text", T.StringType()),
])

BOARD_SYMBOLS = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
])

TABLES = {
    "price_bars": PRICE_BARS,
    "quote_snapshots": QUOTE_SNAPSHOTS,
    "forecast_requests": FORECAST_REQUESTS,
    "board_symbols": BOARD_SYMBOLS,
}

# Bar columns in feed order, without the delivery time.
BAR_COLUMNS = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]
PRICE_COLUMNS = ["open", "high", "low", "close"]
