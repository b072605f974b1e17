"""Shared inputs of the jobs, each a lazy DataFrame over the feed tables.

Jobs take the folder holding the feed tables and read them with declared
schemas; nothing is materialised unless a job writes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickstack import sources

AS_OF = "2026-12-31"     # the as-of date the daily jobs run for
PERIOD_MONTHS = 60       # the trailing five-year history
SEED = 42


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean bars over the whole feed."""
    return sources.clean_bars(sources.price_bars(spark, data_dir))


def normalized_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.normalize_symbols(sources.forecast_requests(spark, data_dir))


def requested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct accepted request symbols."""
    return sources.requested_symbols(normalized_requests(spark, data_dir))


def history(spark: SparkSession, data_dir: str, symbols: DataFrame | None = None,
            as_of: str = AS_OF) -> DataFrame:
    """Five-year bars per symbol with the whole-history fallback."""
    return sources.period_fallback(clean(spark, data_dir), symbols, as_of, PERIOD_MONTHS)


def latest_quotes(spark: SparkSession, data_dir: str, symbols: DataFrame | None = None) -> DataFrame:
    """The latest quote of every symbol, or of ``symbols`` only, whose payloads alone are then parsed."""
    snapshots = sources.quote_snapshots(spark, data_dir)
    if symbols is not None:
        snapshots = snapshots.join(symbols.select("symbol"), "symbol", "left_semi")
    return sources.latest_quotes(sources.parse_payloads(snapshots))


def board(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.board_symbols(spark, data_dir)
