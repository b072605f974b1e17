"""Request gating and stock profiles.

A forecast needs 200 bars to load and 300 labelled rows (301 bars, since the
last bar has no label) to train.  Bar counts are one aggregate per symbol;
requests join to them by exact symbol.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickstack.operators.joins import checked_broadcast

MIN_BARS = 200
MIN_TRAIN_BARS = 301
COUNTS_BROADCAST_LIMIT = 2_000_000   # most symbols whose counts are broadcast to requests

EMPTY_SYMBOL = "empty_symbol"
NO_DATA = "no_data"
INSUFFICIENT_HISTORY = "insufficient_history"
INSUFFICIENT_TRAINING = "insufficient_training"
OK = "ok"
INVALID_FEATURES = "invalid_features"
NO_PRICE = "no_price"


def status_from_count(n: Column) -> Column:
    """The gate a symbol with ``n`` bars passes."""
    return (F.when(n == 0, F.lit(NO_DATA))
            .when(n < MIN_BARS, F.lit(INSUFFICIENT_HISTORY))
            .when(n < MIN_TRAIN_BARS, F.lit(INSUFFICIENT_TRAINING))
            .otherwise(F.lit(OK)))


def bar_counts(history: DataFrame) -> DataFrame:
    """Number of bars per symbol."""
    return history.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_bars"))


def history_eligibility(symbols: DataFrame, history: DataFrame) -> DataFrame:
    """Status of each requested symbol from its bar count (0 when it has none)."""
    n = F.coalesce(F.col("n_bars"), F.lit(0).cast("bigint"))
    return (symbols.select("symbol").distinct()
            .join(bar_counts(history), "symbol", "left")
            .select("symbol", n.alias("n_bars"), status_from_count(n).alias("status")))


def request_status(normalized: DataFrame, counts: DataFrame) -> DataFrame:
    """One status per request; rejected texts are 'empty_symbol' with no count.

    Requests are skewed (a popular ticker may carry a large share of them), so
    the per-symbol counts, one row per symbol, are broadcast to the requests
    when their row count is under a fixed bound; the join then never gathers
    one ticker's requests in a single task.
    """
    n = F.coalesce(F.col("n_bars"), F.lit(0).cast("bigint"))
    joined = normalized.join(checked_broadcast(counts, COUNTS_BROADCAST_LIMIT), "symbol", "left")
    return joined.select(
        "request_id", "symbol",
        F.when(F.col("accepted"), n).alias("n_bars"),
        F.when(~F.col("accepted"), F.lit(EMPTY_SYMBOL)).otherwise(status_from_count(n)).alias("status"))


def stock_profile(history: DataFrame, latest: DataFrame) -> DataFrame:
    """Name, current price and bar count per symbol with bars.

    The quote's price and long name win when present; otherwise the close of
    the symbol's latest bar (possibly NULL) and the symbol itself.
    """
    per_symbol = history.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("data_points"),
        F.max_by("close", "trade_date").alias("_last_close"))
    quotes = latest.select("symbol", "long_name", "current_price")
    return (per_symbol.join(quotes, "symbol", "left")
            .select("symbol",
                    F.coalesce("long_name", "symbol").alias("company_name"),
                    F.coalesce("current_price", "_last_close").alias("current_price"),
                    "data_points"))
