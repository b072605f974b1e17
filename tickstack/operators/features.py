"""The feature table: 123 indicators per bar, gaps filled, as one array column.

Filling runs per symbol: a NULL takes the latest earlier value (a running
``last`` ignoring NULLs, in date order) and, with back-filling on, the leading
NULLs that remain take the symbol's first value, which is the earliest later one.
Both share one window pass over the partitioning and order that the indicators
already use, so the table costs one shuffle by symbol in total and no sort of wide rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickstack.operators.indicators import FEATURE_NAMES, technical_features
from tickstack.sources.schemas import BAR_COLUMNS

TABLE_COLUMNS = ["symbol", "trade_date", *BAR_COLUMNS, "features"]


def gap_fill(df: DataFrame, columns, backfill: bool = True) -> DataFrame:
    """Fill NULLs per symbol: forward, then (optionally) backward for leading gaps.

    A column NULL on all of a symbol's rows stays NULL; values never cross symbols.
    """
    targets = set(columns)
    return df.selectExpr(*[_fill_sql(c, backfill) if c in targets else f"`{c}`" for c in df.columns])


def _fill_sql(column: str, backfill: bool) -> str:
    # Written as SQL text so a wide fill is parsed once in the JVM rather
    # than assembled expression by expression from Python.
    rows = "OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND"
    known = f"last(`{column}`, true) {rows} CURRENT ROW)"
    if backfill:
        known = f"coalesce({known}, first(`{column}`, true) {rows} UNBOUNDED FOLLOWING))"
    return f"{known} AS `{column}`"


def feature_table(history: DataFrame, backfill: bool = True) -> DataFrame:
    """Bars plus the 123-element ``features`` array for every input bar.

    ``history`` holds the bars each symbol's features are computed over, one
    row per ``(symbol, trade_date)``; extra columns are ignored.
    """
    bars = history.select("symbol", "trade_date", *BAR_COLUMNS)
    wide = gap_fill(technical_features(bars), [*BAR_COLUMNS, *FEATURE_NAMES], backfill)
    return wide.select("symbol", "trade_date", *BAR_COLUMNS,
                       F.array(*[F.col(c).cast("double") for c in FEATURE_NAMES]).alias("features"))


def invalid_features(table: DataFrame) -> DataFrame:
    """Symbols with a feature NULL on every row, listing those names in code-point order."""
    feats = F.col("features")
    missing = F.array(*[F.when(F.count(feats[i]) == 0, F.lit(name))
                        for i, name in enumerate(FEATURE_NAMES)])
    return (table.groupBy("symbol").agg(F.array_sort(F.array_compact(missing)).alias("invalid_features"))
            .withColumn("n_invalid", F.size("invalid_features").cast("int"))
            .filter(F.col("n_invalid") > 0)
            .select("symbol", "n_invalid", "invalid_features"))


def latest_rows(table: DataFrame) -> DataFrame:
    """Each symbol's row with the greatest ``trade_date``, all columns unchanged."""
    rest = [c for c in table.columns if c != "symbol"]
    latest = F.max_by(F.struct(*[F.col(c) for c in rest]), F.col("trade_date"))
    return (table.groupBy("symbol").agg(latest.alias("r"))
            .select("symbol", *[F.col(f"r.{c}").alias(c) for c in rest]))

