"""Forecast requests as users typed them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalize_symbols(requests: DataFrame, *kept: str) -> DataFrame:
    """Upper-case each typed ticker with full Unicode case mapping, trimming nothing.

    ``upper`` maps ß to SS and the ligature ﬁ to FI and keeps full-width
    letters full-width.  A NULL or empty text is not accepted.  Columns ``kept`` are carried.
    """
    text = F.col("symbol_text")
    return requests.select(
        "request_id", "symbol_text",
        F.upper(text).alias("symbol"),
        F.coalesce(F.char_length(text) > 0, F.lit(False)).alias("accepted"), *kept)


def requested_symbols(normalized: DataFrame) -> DataFrame:
    """The distinct accepted symbols."""
    return normalized.filter(F.col("accepted")).select("symbol").distinct()
