"""Bar ingestion: validation, quarantine, latest-delivery resolution and period scans.

The feed redelivers bars and sends corrections; the latest valid delivery of a
``(symbol, trade_date)`` is the true bar.  Resolution is a ``max_by`` aggregate,
which Spark combines map-side before the shuffle, so a heavily redelivered key
never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickstack.functions.columns import nan_to_null
from tickstack.sources.schemas import BAR_COLUMNS, PRICE_COLUMNS

CLEAN_COLUMNS = ["symbol", "trade_date", *BAR_COLUMNS, "received_at"]
QUARANTINE_COLUMNS = [*CLEAN_COLUMNS, "reason"]
BAR_KEY = ["symbol", "trade_date"]

# Quarantine reasons, in the order they are tested.
NON_POSITIVE_PRICE = "non_positive_price"
HIGH_BELOW_LOW = "high_below_low"
NEGATIVE_VOLUME = "negative_volume"


def _date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value).cast("date")


def with_reason(raw: DataFrame) -> DataFrame:
    """NaN prices become NULL and each delivered row gets its first failing ``reason``.

    A price that is present and <= 0, a high below the low, or a negative volume
    makes a row invalid.  Missing values alone never do.
    """
    cleaned = raw.withColumns({c: nan_to_null(c) for c in PRICE_COLUMNS})
    non_positive = F.lit(False)
    for c in PRICE_COLUMNS:
        non_positive = non_positive | F.coalesce(F.col(c) <= 0, F.lit(False))
    reason = (F.when(non_positive, F.lit(NON_POSITIVE_PRICE))
              .when(F.coalesce(F.col("high") < F.col("low"), F.lit(False)), F.lit(HIGH_BELOW_LOW))
              .when(F.coalesce(F.col("volume") < 0, F.lit(False)), F.lit(NEGATIVE_VOLUME)))
    return cleaned.withColumn("reason", reason)


def resolve_latest(valid: DataFrame) -> DataFrame:
    """One row per ``(symbol, trade_date)``: the delivery with the latest ``received_at``.

    Rows equal in key and delivery time are copies, so ties cannot disagree.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in [*BAR_COLUMNS, "received_at"]]),
                      F.col("received_at"))
    return (valid.groupBy(*BAR_KEY).agg(latest.alias("b"))
            .select(*BAR_KEY, *[F.col(f"b.{c}").alias(c) for c in [*BAR_COLUMNS, "received_at"]]))


def cluster_by_symbol(df: DataFrame) -> DataFrame:
    """Hash-partition rows by symbol into the session's shuffle partition count.

    Every series operator groups or windows by symbol, so one explicit
    partitioning serves all of them.  Its partition count is fixed, which keeps
    adaptive execution from folding a small but compute-heavy window stage into
    a single task.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, "symbol")


def clean_bars(raw: DataFrame) -> DataFrame:
    """The clean bars table: valid rows only, latest delivery per symbol and day.

    Copies collapse in the map-side partial aggregate before any shuffle; the
    result is then partitioned by symbol for the series operators downstream.
    """
    checked = with_reason(raw)
    return cluster_by_symbol(resolve_latest(checked.filter(F.col("reason").isNull()).drop("reason")))


def quarantine_bars(raw: DataFrame) -> DataFrame:
    """Invalid delivered rows with their reason, one per ``(symbol, trade_date, received_at)``."""
    checked = with_reason(raw)
    return (checked.filter(F.col("reason").isNotNull())
            .dropDuplicates(["symbol", "trade_date", "received_at"])
            .select(*QUARANTINE_COLUMNS))


def period_start(as_of, months: int = 60) -> Column:
    """First day of the trailing period: ``as_of`` minus ``months`` months."""
    return F.add_months(_date(as_of), -months)


def restrict_symbols(bars: DataFrame, symbols: DataFrame | None) -> DataFrame:
    """Keep bars of the given symbols (exact match); ``None`` keeps every symbol."""
    if symbols is None:
        return bars
    return bars.join(symbols.select("symbol").distinct(), "symbol", "left_semi")


def bars_scan(clean: DataFrame, symbols: DataFrame | None, as_of, months: int = 60) -> DataFrame:
    """Bars of the requested symbols from ``as_of - months`` through ``as_of``, both included."""
    in_window = F.col("trade_date").between(period_start(as_of, months), _date(as_of))
    return (restrict_symbols(clean, symbols).filter(in_window)
            .select("symbol", "trade_date", *BAR_COLUMNS))


def period_fallback(clean: DataFrame, symbols: DataFrame | None, as_of,
                    months: int = 60) -> DataFrame:
    """Trailing-period bars, or the whole history of a symbol with no bar in the period.

    The test for "any bar in the period" is a window over the symbol, so it
    shares the hash partitioning by symbol with the feature windows that follow.
    A short but non-empty period does not fall back.  Bars after ``as_of`` are
    never used.
    """
    in_period = F.col("trade_date") >= period_start(as_of, months)
    by_symbol = (Window.partitionBy("symbol").orderBy("trade_date")
                 .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (restrict_symbols(clean, symbols)
            .filter(F.col("trade_date") <= _date(as_of))
            .withColumn("in_period", in_period)
            .withColumn("_any", F.max(F.col("in_period").cast("int")).over(by_symbol))
            .filter(F.col("in_period") | (F.col("_any") == 0))
            .select("symbol", "trade_date", *BAR_COLUMNS, "in_period"))


def latest_bar(clean: DataFrame, as_of) -> DataFrame:
    """The most recent bar of each symbol on or before ``as_of``, NULL close kept."""
    cols = [*BAR_COLUMNS]
    latest = F.max_by(F.struct(*[F.col(c) for c in ["trade_date", *cols]]), F.col("trade_date"))
    return (clean.filter(F.col("trade_date") <= _date(as_of))
            .groupBy("symbol").agg(latest.alias("b"))
            .select("symbol", *[F.col(f"b.{c}").alias(c) for c in ["trade_date", *cols]]))
