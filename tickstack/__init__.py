"""tickstack: daily price-series analytics as composable Spark DataFrame operators.

The package turns raw bar and quote feeds into clean tables, computes 123
per-bar technical features with window functions, prepares chronological
training data, fits a pooled gradient-boosted model with MLlib, scores it, and
builds seeded price scenarios and a market board.  Every operator takes and
returns DataFrames; none collects data to the driver.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
