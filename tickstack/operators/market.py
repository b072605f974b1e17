"""The market board: a fixed ticker list joined to latest bars and quotes.

The board list is small, so Spark broadcasts it by its size.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstack.functions.display import (
    billions_text, direction_label, dollars, percent_text, thousands, truncate_name,
)

NAME_LIMIT = 25

SNAPSHOT_COLUMNS = ["position", "symbol", "name", "price", "change", "change_percent",
                    "volume", "market_cap"]
REPORT_COLUMNS = ["position", "symbol", "company", "price", "change", "change_percent",
                  "volume", "market_cap_b"]


def watchlist_filter(latest: DataFrame, board: DataFrame) -> DataFrame:
    """Board positions whose symbol has a latest quote, with that quote, by position."""
    fields = ["long_name", "current_price", "change", "change_percent", "volume", "market_cap"]
    return (board.select("position", "symbol")
            .join(latest, "symbol")
            .select("position", "symbol", *fields)
            .orderBy("position"))


def market_snapshot(board: DataFrame, clean: DataFrame, latest: DataFrame, as_of) -> DataFrame:
    """Board rows for listed tickers with a bar on ``as_of`` and a well-formed quote.

    Name and price fall back to the symbol and the bar's close; change, volume
    and market cap come from the quote only, NULL read as 0.
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    listed = board.select("position", "symbol")
    today = clean.filter(F.col("trade_date") == F.lit(as_of)).select("symbol", "close")
    return (listed.join(today, "symbol").join(latest, "symbol")
            .select("position", "symbol",
                    F.coalesce("long_name", "symbol").alias("name"),
                    F.coalesce("current_price", "close").alias("price"),
                    F.coalesce("change", F.lit(0.0)).alias("change"),
                    F.coalesce("change_percent", F.lit(0.0)).alias("change_percent"),
                    F.coalesce("volume", F.lit(0).cast("bigint")).alias("volume"),
                    F.coalesce("market_cap", F.lit(0).cast("bigint")).alias("market_cap")))


def market_report(snapshot: DataFrame) -> DataFrame:
    """Display-ready rows: names cut to 25 characters, missing numbers 0, cap in billions."""
    return snapshot.select(
        "position", "symbol", truncate_name("name", NAME_LIMIT).alias("company"),
        F.coalesce("price", F.lit(0.0)).alias("price"),
        F.coalesce("change", F.lit(0.0)).alias("change"),
        F.coalesce("change_percent", F.lit(0.0)).alias("change_percent"),
        F.coalesce("volume", F.lit(0).cast("bigint")).alias("volume"),
        billions_text("market_cap").alias("market_cap_b"))


def change_direction(report: DataFrame) -> DataFrame:
    """Label change and change percent as down, up or flat."""
    return report.select("position", "symbol",
                         direction_label("change").alias("change_dir"),
                         direction_label("change_percent").alias("change_percent_dir"))


def market_format(report: DataFrame) -> DataFrame:
    """Board numbers as text: dollars, percent and volume with separators."""
    return report.select(
        "position", "symbol", "company",
        dollars("price").alias("price_text"),
        dollars("change").alias("change_text"),
        percent_text("change_percent").alias("change_percent_text"),
        thousands("volume").alias("volume_text"),
        "market_cap_b")


def market_board(report: DataFrame) -> DataFrame:
    """Report, direction labels and display text in one row per position, by position."""
    return report.select(
        "position", "symbol", "company", "price", "change", "change_percent", "volume",
        "market_cap_b",
        direction_label("change").alias("change_dir"),
        direction_label("change_percent").alias("change_percent_dir"),
        dollars("price").alias("price_text"),
        dollars("change").alias("change_text"),
        percent_text("change_percent").alias("change_percent_text"),
        thousands("volume").alias("volume_text")).orderBy("position")
