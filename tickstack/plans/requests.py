"""The history of forecast requests, each answered as of its own time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstack import sources
from tickstack.operators import point_in_time
from tickstack.plans.board import PARSED_QUOTES_SQL


def request_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with the status, name and price it would have been answered with at that moment."""
    requests = sources.normalize_symbols(sources.forecast_requests(spark, data_dir), "user_id", "requested_at")
    return point_in_time.request_history(requests, sources.price_bars(spark, data_dir), sources.quote_snapshots(spark, data_dir))


# Reference SQL (DuckDB, feed tables registered as views by name): every request meets
# all deliveries that it could have seen.

ANSWERS_AT_REQUEST_TIME_SQL = f"""
WITH asked AS (
    SELECT request_id, user_id, requested_at, upper(replace(replace(symbol_text, 'ß', 'SS'), 'ﬁ', 'FI')) AS symbol, length(symbol_text) > 0 AS accepted,
           CAST(timezone('UTC', requested_at) AS DATE) AS today
    FROM forecast_requests
),
valid AS (
    SELECT * FROM (SELECT symbol, trade_date, received_at, volume, if(isnan(open), NULL, open) AS open,
                          if(isnan(high), NULL, high) AS high, if(isnan(low), NULL, low) AS low,
                          if(isnan(close), NULL, close) AS close FROM price_bars)
    WHERE NOT coalesce(least(open, high, low, close) <= 0 OR high < low OR volume < 0, false)
),
bars AS (
    SELECT request_id, count(DISTINCT trade_date) AS n_all, arg_max(struct_pack(c := close), (trade_date, received_at)).c AS close,
           count(DISTINCT trade_date) FILTER (trade_date >= today - INTERVAL 60 MONTH) AS n_period
    FROM asked a JOIN valid v ON v.symbol = a.symbol AND v.received_at <= a.requested_at AND v.trade_date <= a.today
    GROUP BY request_id
),
quotes AS (
    SELECT p.*, received_at
    FROM ({PARSED_QUOTES_SQL}) p JOIN (SELECT DISTINCT snapshot_id, received_at FROM quote_snapshots) USING (snapshot_id)
    WHERE payload_ok
),
latest AS (
    SELECT request_id, arg_max(struct_pack(name := long_name, price := current_price), (captured_at, snapshot_id)) AS q
    FROM asked a JOIN quotes q ON q.symbol = a.symbol AND q.received_at <= a.requested_at
    GROUP BY request_id
),
counted AS (
    SELECT a.*, b.close, q.q, CASE WHEN coalesce(n_period, 0) > 0 THEN n_period ELSE coalesce(n_all, 0) END AS n
    FROM asked a LEFT JOIN bars b USING (request_id) LEFT JOIN latest q USING (request_id)
),
judged AS (
    SELECT *, CASE WHEN NOT coalesce(accepted, false) THEN 'empty_symbol' WHEN n = 0 THEN 'no_data'
                   WHEN n < 200 THEN 'insufficient_history' WHEN n < 301 THEN 'insufficient_training' ELSE 'ok' END AS status
    FROM counted
)
SELECT request_id, user_id, requested_at, symbol, status, CASE WHEN status <> 'empty_symbol' THEN n END AS n_bars,
       CASE WHEN status = 'ok' THEN coalesce(q.name, symbol) END AS company_name,
       CASE WHEN status = 'ok' THEN coalesce(q.price, close) END AS current_price
FROM judged
"""
