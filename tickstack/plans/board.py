"""Quote and market-board jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstack import operators as ops
from tickstack import sources
from tickstack.plans.bars import CLEAN_BARS_SQL
from tickstack.plans.inputs import AS_OF, board, clean, latest_quotes
from tickstack.session import fresh_path
from tickstack.sources.quotes import LATEST_COLUMNS


def quotes_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every snapshot's payload parsed into typed, nullable fields."""
    return sources.scan_quotes(sources.quote_snapshots(spark, data_dir))


def quotes_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's latest well-formed quote."""
    return latest_quotes(spark, data_dir).select(*LATEST_COLUMNS)


def watchlist_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board tickers with a quote, in board order."""
    listed = board(spark, data_dir)
    return ops.watchlist_filter(latest_quotes(spark, data_dir, listed), listed)


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board rows for tickers that traded on the as-of date and have a quote."""
    listed = board(spark, data_dir)
    return ops.market_snapshot(listed, clean(spark, data_dir), latest_quotes(spark, data_dir, listed), AS_OF)


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Board rows ready for display."""
    return ops.market_report(market_snapshot(spark, data_dir))


def change_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Down, up or flat labels of each board row's change."""
    return ops.change_direction(market_report(spark, data_dir))


def market_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board's numbers as display text."""
    return ops.market_format(market_report(spark, data_dir))


def market_board_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The board job end to end: clean bars, latest quotes, report, labels and text; written."""
    board_rows = ops.market_board(market_report(spark, data_dir))
    path = out_dir or fresh_path(spark, "board")
    board_rows.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).orderBy("position")


# Reference SQL (DuckDB, feed tables registered as views by name) for the quote
# and board jobs; the tests compare the jobs with it.

def _number(key: str, kind: str) -> str:
    value = f"TRY_CAST(json_extract(doc, '$.{key}') AS {kind})"
    if kind == "DOUBLE":
        value = f"CASE WHEN NOT isfinite({value}) AND NOT isinf({value}) THEN NULL ELSE {value} END"
    return f"CASE WHEN payload_ok THEN {value} END"


PARSED_QUOTES_SQL = f"""
WITH valid AS (
    SELECT snapshot_id, symbol, captured_at,
           coalesce(json_valid(payload), false) AS well_formed, payload
    FROM quote_snapshots
),
checked AS (
    SELECT snapshot_id, symbol, captured_at,
           well_formed AND json_type(CASE WHEN well_formed THEN payload ELSE '0' END) = 'OBJECT'
               AS payload_ok,
           CASE WHEN well_formed THEN payload ELSE '{{}}' END AS doc
    FROM valid
)
SELECT snapshot_id, symbol, captured_at, payload_ok,
       CASE WHEN payload_ok THEN json_extract_string(doc, '$.quoteType') END AS quote_type,
       CASE WHEN payload_ok THEN json_extract_string(doc, '$.longName') END AS long_name,
       {_number("currentPrice", "DOUBLE")} AS current_price,
       {_number("regularMarketChange", "DOUBLE")} AS change,
       {_number("regularMarketChangePercent", "DOUBLE")} AS change_percent,
       {_number("regularMarketVolume", "BIGINT")} AS volume,
       {_number("marketCap", "BIGINT")} AS market_cap
FROM checked
"""

QUOTES_SCAN_SQL = f"""
SELECT * FROM ({PARSED_QUOTES_SQL})
QUALIFY row_number() OVER (PARTITION BY snapshot_id) = 1
"""

LATEST_QUOTES_SQL = f"""
SELECT symbol, snapshot_id, captured_at, long_name, current_price, change, change_percent,
       volume, market_cap
FROM ({PARSED_QUOTES_SQL})
WHERE payload_ok
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY captured_at DESC, snapshot_id DESC) = 1
"""

WATCHLIST_SQL = f"""
WITH latest AS ({LATEST_QUOTES_SQL})
SELECT b.position, b.symbol, long_name, current_price, change, change_percent, volume, market_cap
FROM board_symbols b JOIN latest q ON b.symbol = q.symbol
ORDER BY b.position
"""

MARKET_SNAPSHOT_SQL = f"""
WITH latest AS ({LATEST_QUOTES_SQL}),
clean AS ({CLEAN_BARS_SQL})
SELECT b.position, b.symbol,
       coalesce(q.long_name, b.symbol) AS name,
       coalesce(q.current_price, c.close) AS price,
       coalesce(q.change, 0.0) AS change,
       coalesce(q.change_percent, 0.0) AS change_percent,
       coalesce(q.volume, 0) AS volume,
       coalesce(q.market_cap, 0) AS market_cap
FROM board_symbols b
JOIN clean c ON c.symbol = b.symbol AND c.trade_date = DATE '2026-12-31'
JOIN latest q ON q.symbol = b.symbol
"""

MARKET_REPORT_SQL = f"""
WITH snapshot AS ({MARKET_SNAPSHOT_SQL})
SELECT position, symbol,
       CASE WHEN length(name) > 25 THEN substr(name, 1, 25) || '...' ELSE name END AS company,
       coalesce(price, 0.0) AS price, coalesce(change, 0.0) AS change,
       coalesce(change_percent, 0.0) AS change_percent, coalesce(volume, 0) AS volume,
       CASE WHEN market_cap IS NULL OR market_cap = 0 THEN 'N/A'
            ELSE '$' || printf('%.1f', market_cap / 1e9) || 'B' END AS market_cap_b
FROM snapshot
"""

CHANGE_DIRECTION_SQL = f"""
WITH report AS ({MARKET_REPORT_SQL})
SELECT position, symbol,
       CASE WHEN change < 0 THEN 'down' WHEN change > 0 THEN 'up' ELSE 'flat' END AS change_dir,
       CASE WHEN change_percent < 0 THEN 'down' WHEN change_percent > 0 THEN 'up' ELSE 'flat' END
           AS change_percent_dir
FROM report
"""

MARKET_FORMAT_SQL = f"""
WITH report AS ({MARKET_REPORT_SQL})
SELECT position, symbol, company,
       '$' || printf('%.2f', price) AS price_text,
       '$' || printf('%.2f', change) AS change_text,
       printf('%.2f', change_percent) || '%' AS change_percent_text,
       format('{{:,}}', volume) AS volume_text,
       market_cap_b
FROM report
"""

MARKET_BOARD_SQL = f"""
WITH report AS ({MARKET_REPORT_SQL})
SELECT position, symbol, company, price, change, change_percent, volume, market_cap_b,
       CASE WHEN change < 0 THEN 'down' WHEN change > 0 THEN 'up' ELSE 'flat' END AS change_dir,
       CASE WHEN change_percent < 0 THEN 'down' WHEN change_percent > 0 THEN 'up' ELSE 'flat' END
           AS change_percent_dir,
       '$' || printf('%.2f', price) AS price_text,
       '$' || printf('%.2f', change) AS change_text,
       printf('%.2f', change_percent) || '%' AS change_percent_text,
       format('{{:,}}', volume) AS volume_text
FROM report
ORDER BY position
"""
