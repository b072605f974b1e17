"""Indicator and feature-table jobs.

Single-indicator jobs compute one group over every symbol's whole clean
history.  The feature table is computed over the five-year history with the
whole-history fallback, gaps filled, and written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickstack import operators as ops
from tickstack.operators.features import TABLE_COLUMNS
from tickstack.plans.bars import CLEAN_BARS_SQL
from tickstack.plans.inputs import AS_OF, clean, history
from tickstack.session import fresh_path
from tickstack.sources.schemas import BAR_COLUMNS


def indicator(spark: SparkSession, data_dir: str, group: str) -> DataFrame:
    """``symbol, trade_date`` and one indicator group's columns for every clean bar."""
    bars = clean(spark, data_dir).select("symbol", "trade_date", *BAR_COLUMNS)
    out = ops.technical_features(bars, [group])
    return out.select("symbol", "trade_date", *ops.group_columns(group))


def price_change(spark, data_dir):
    """Daily fractional change of the forward-filled close."""
    return indicator(spark, data_dir, "price_change")


def bar_ratios(spark, data_dir):
    """High over low, close over open and range over close."""
    return indicator(spark, data_dir, "bar_ratios")


def sma(spark, data_dir):
    """Simple moving averages of the close over 5 to 200 bars."""
    return indicator(spark, data_dir, "sma")


def ema(spark, data_dir):
    """Adjusted exponential moving averages of the close, spans 5 to 200."""
    return indicator(spark, data_dir, "ema")


def price_sma_ratio(spark, data_dir):
    """Close over each simple moving average."""
    return indicator(spark, data_dir, "price_sma_ratio")


def price_ema_ratio(spark, data_dir):
    """Close over each exponential moving average."""
    return indicator(spark, data_dir, "price_ema_ratio")


def volatility(spark, data_dir):
    """Sample deviation of daily changes over 5 to 50 bars."""
    return indicator(spark, data_dir, "volatility")


def period_return(spark, data_dir):
    """Return of the forward-filled close over 5 to 50 bars."""
    return indicator(spark, data_dir, "period_return")


def rolling_extrema(spark, data_dir):
    """Rolling lowest and highest close."""
    return indicator(spark, data_dir, "rolling_extrema")


def price_position(spark, data_dir):
    """Where the close sits between the rolling low and high."""
    return indicator(spark, data_dir, "price_position")


def rsi(spark, data_dir):
    """Relative strength index from simple means of gains and losses."""
    return indicator(spark, data_dir, "rsi")


def macd(spark, data_dir):
    """MACD line, signal, histogram and slope."""
    return indicator(spark, data_dir, "macd")


def bollinger(spark, data_dir):
    """Bollinger bands at one and two deviations and the close's place in them."""
    return indicator(spark, data_dir, "bollinger")


def volume_ratio(spark, data_dir):
    """Moving average volume and today's volume relative to it."""
    return indicator(spark, data_dir, "volume_ratio")


def volume_price_trend(spark, data_dir):
    """20-bar volume ratio times the day's change."""
    return indicator(spark, data_dir, "volume_price_trend")


def momentum(spark, data_dir):
    """Close versus earlier closes, in percent."""
    return indicator(spark, data_dir, "momentum")


def support_resistance(spark, data_dir):
    """Rolling highest high and lowest low."""
    return indicator(spark, data_dir, "support_resistance")


def level_distance(spark, data_dir):
    """Distance of the close from resistance and support."""
    return indicator(spark, data_dir, "level_distance")


def trend_strength(spark, data_dir):
    """Least-squares slope of the close relative to its mean, in percent."""
    return indicator(spark, data_dir, "trend_strength")


def above_sma(spark, data_dir):
    """Whether the close is above its 50- and 200-bar means."""
    return indicator(spark, data_dir, "above_sma")


def golden_cross(spark, data_dir):
    """The bar on which the 50-bar mean moves above the 200-bar mean."""
    return indicator(spark, data_dir, "golden_cross")


def calendar_features(spark, data_dir):
    """Weekday, month, ISO week, quarter and month end of each trading day."""
    return indicator(spark, data_dir, "calendar_features")


def lag_features(spark, data_dir):
    """Closes, volumes and daily changes 1 to 10 bars back."""
    return indicator(spark, data_dir, "lag_features")


def golden_cross_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the crossing days, with the close and both means."""
    bars = clean(spark, data_dir).select("symbol", "trade_date", *BAR_COLUMNS)
    out = ops.technical_features(bars, ["sma", "golden_cross"])
    return (out.filter(F.col("golden_cross") == 1)
            .select("symbol", "trade_date", "close", "sma_50", "sma_200"))


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar columns filled forward, then backward for leading gaps, per symbol."""
    bars = clean(spark, data_dir).select("symbol", "trade_date", *BAR_COLUMNS)
    return ops.gap_fill(bars, BAR_COLUMNS).select("symbol", "trade_date", *BAR_COLUMNS)


def feature_frame(spark: SparkSession, data_dir: str, as_of: str = AS_OF,
                  backfill: bool = True) -> DataFrame:
    """The feature table for all symbols, as a lazy DataFrame."""
    return ops.feature_table(history(spark, data_dir, None, as_of), backfill)


def write_feature_table(table: DataFrame, path: str) -> None:
    """Write a feature table as it comes out of the windows: clustered by symbol, in date order."""
    table.sortWithinPartitions("symbol", "trade_date").write.mode("overwrite").parquet(path)


def feature_table_build(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        as_of: str = AS_OF) -> DataFrame:
    """Build, write and return the 123-feature table."""
    path = out_dir or fresh_path(spark, "features")
    write_feature_table(feature_frame(spark, data_dir, as_of), path)
    return spark.read.parquet(path).select(*TABLE_COLUMNS)


def features_no_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table with forward filling only."""
    return feature_frame(spark, data_dir, backfill=False).select(*TABLE_COLUMNS)


def latest_feature_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's feature row on its latest bar."""
    return ops.latest_rows(feature_frame(spark, data_dir).select(*TABLE_COLUMNS))


def feature_validity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symbols with a feature missing on every row after filling."""
    return ops.invalid_features(feature_frame(spark, data_dir))


# Reference SQL (DuckDB, feed tables registered as views by name) for the
# indicators SQL states exactly; the tests compare the jobs with it.

def _frame(n: int) -> str:
    return f"OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"


_BY_DATE = "OVER (PARTITION BY symbol ORDER BY trade_date)"

MOVING_AVERAGE_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT symbol, trade_date,
{",".join(f"  CAST(avg(CAST(close AS DECIMAL(38,18))) {_frame(n)} AS DOUBLE) AS sma_{n}"
          for n in (5, 10, 20, 50, 100, 200))}
FROM clean
"""

ROLLING_EXTREMA_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT symbol, trade_date,
{",".join(f"  min(close) {_frame(n)} AS rolling_min_{n}, max(close) {_frame(n)} AS rolling_max_{n}"
          for n in (5, 10, 20, 30, 50))}
FROM clean
"""

SUPPORT_RESISTANCE_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT symbol, trade_date,
{",".join(f"  max(high) {_frame(n)} AS resistance_{n}, min(low) {_frame(n)} AS support_{n}"
          for n in (20, 50, 100, 200))}
FROM clean
"""

BAR_RATIOS_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT symbol, trade_date,
       high / nullif(low, 0) AS high_low_ratio,
       close / nullif(open, 0) AS close_open_ratio,
       (high - low) / nullif(close, 0) AS price_range
FROM clean
"""

MOMENTUM_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT symbol, trade_date,
{",".join(f"  (close / nullif(lag(close, {n}) {_BY_DATE}, 0) - 1) * 100 AS momentum_{n}"
          for n in (1, 3, 5, 10, 20, 50))}
FROM clean
"""

PRICE_CHANGE_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
filled AS (
    SELECT symbol, trade_date,
           last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cf
    FROM clean
)
SELECT symbol, trade_date, cf / nullif(lag(cf) {_BY_DATE}, 0) - 1 AS price_change
FROM filled
"""

CALENDAR_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT symbol, trade_date,
       CAST(isodow(trade_date) - 1 AS INTEGER) AS day_of_week,
       CAST(month(trade_date) AS INTEGER) AS month,
       CAST(weekofyear(trade_date) AS INTEGER) AS week_of_year,
       CAST(quarter(trade_date) AS INTEGER) AS quarter,
       CAST(trade_date = last_day(trade_date) AS INTEGER) AS is_month_end
FROM clean
"""

GOLDEN_CROSS_DAYS_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
means AS (
    SELECT symbol, trade_date, close,
           CAST(avg(CAST(close AS DECIMAL(38,18))) {_frame(50)} AS DOUBLE) AS sma_50,
           CAST(avg(CAST(close AS DECIMAL(38,18))) {_frame(200)} AS DOUBLE) AS sma_200
    FROM clean
)
SELECT symbol, trade_date, close, sma_50, sma_200
FROM means
QUALIFY sma_50 > sma_200 AND lag(sma_50) {_BY_DATE} <= lag(sma_200) {_BY_DATE}
"""


def _filled_back(k: int) -> str:
    frame = ("ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW" if k == 0
             else f"ROWS BETWEEN UNBOUNDED PRECEDING AND {k} PRECEDING")
    return f"last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY trade_date {frame})"


PERIOD_RETURN_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT symbol, trade_date,
{",".join(f"  {_filled_back(0)} / nullif({_filled_back(n)}, 0) - 1 AS return_{n}" for n in (5, 10, 20, 30, 50))}
FROM clean
"""

LAG_FEATURES_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT symbol, trade_date,
{",".join(f"  lag(close, {k}) {_BY_DATE} AS close_lag_{k}, lag(volume, {k}) {_BY_DATE} AS volume_lag_{k}, "
          f"{_filled_back(k)} / nullif({_filled_back(k + 1)}, 0) - 1 AS price_change_lag_{k}"
          for k in (1, 2, 3, 5, 10))}
FROM clean
"""

PRICE_POSITION_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT symbol, trade_date,
{",".join(f"  (close - min(close) {_frame(n)}) / nullif(max(close) {_frame(n)} - min(close) {_frame(n)}, 0)"
          f" AS price_position_{n}" for n in (5, 10, 20, 30, 50))}
FROM clean
"""

LEVEL_DISTANCE_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT symbol, trade_date,
{",".join(f"  (close - max(high) {_frame(n)}) / nullif(close, 0) AS resistance_distance_{n}, "
          f"(close - min(low) {_frame(n)}) / nullif(close, 0) AS support_distance_{n}"
          for n in (20, 50, 100, 200))}
FROM clean
"""

VOLUME_RATIO_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT symbol, trade_date,
{",".join(f"  avg(volume) {_frame(n)} AS volume_ma_{n}, volume / nullif(avg(volume) {_frame(n)}, 0) AS volume_ratio_{n}"
          for n in (5, 10, 20, 50))}
FROM clean
"""


def _decimal_mean(n: int) -> str:
    return f"CAST(avg(CAST(close AS DECIMAL(38,18))) {_frame(n)} AS DOUBLE)"


PRICE_SMA_RATIO_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT symbol, trade_date,
{",".join(f"  close / nullif({_decimal_mean(n)}, 0) AS price_sma_ratio_{n}" for n in (5, 10, 20, 50, 100, 200))}
FROM clean
"""

ABOVE_SMA_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT symbol, trade_date,
{",".join(f"  CAST(coalesce(close > {_decimal_mean(n)}, false) AS INTEGER) AS above_sma_{n}" for n in (50, 200))}
FROM clean
"""

GOLDEN_CROSS_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
means AS (
    SELECT symbol, trade_date, {_decimal_mean(50)} AS fast, {_decimal_mean(200)} AS slow FROM clean
)
SELECT symbol, trade_date,
       CAST(coalesce(fast > slow AND lag(fast) {_BY_DATE} <= lag(slow) {_BY_DATE}, false) AS INTEGER)
           AS golden_cross
FROM means
"""

RSI_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
moves AS (
    SELECT symbol, trade_date,
           CAST(close AS DECIMAL(38,18)) - CAST(lag(close) {_BY_DATE} AS DECIMAL(38,18)) AS d
    FROM clean
),
sides AS (
    SELECT symbol, trade_date,
           CASE WHEN d > 0 THEN d ELSE 0 END AS gain, CASE WHEN d < 0 THEN -d ELSE 0 END AS loss
    FROM moves
)
SELECT symbol, trade_date,
{",".join(f'''  CASE WHEN sum(loss) {_frame(n)} = 0 THEN CASE WHEN sum(gain) {_frame(n)} > 0 THEN 100.0 END
       ELSE 100 * CAST(sum(gain) {_frame(n)} AS DOUBLE)
            / (CAST(sum(gain) {_frame(n)} AS DOUBLE) + CAST(sum(loss) {_frame(n)} AS DOUBLE)) END AS rsi_{n}'''
          for n in (6, 14, 21))}
FROM sides
"""

_FORWARD = "OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
_BACKWARD = "OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"

GAP_FILL_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL})
SELECT symbol, trade_date,
{",".join(f"  coalesce(last_value({c} IGNORE NULLS) {_FORWARD}, first_value({c} IGNORE NULLS) {_BACKWARD}) AS {c}"
          for c in ("open", "high", "low", "close", "volume", "dividends", "stock_splits"))}
FROM clean
"""

FIVE_YEAR_HISTORY_ALL_SYMBOLS_SQL = f"""
WITH clean AS ({CLEAN_BARS_SQL}),
marked AS (
    SELECT *, trade_date >= DATE '2021-12-31' AS in_period FROM clean
    WHERE trade_date <= DATE '2026-12-31'
)
SELECT * FROM marked
QUALIFY in_period OR NOT bool_or(in_period) OVER (PARTITION BY symbol)
"""
