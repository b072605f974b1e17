"""Window specs shared by the per-symbol operators.

Every series operator orders a symbol's rows by ``trade_date`` and counts rows,
not days.  Using one partition and order spec everywhere lets Spark plan all
of them over a single hash exchange and sort.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Window, WindowSpec
from pyspark.sql import functions as F

SYMBOL = "symbol"
DATE = "trade_date"
ROW = "_rn"

_MADE: dict = {}


def once(key, make):
    """Window specs and columns are immutable; build each once per running SparkContext."""
    k = (id(SparkContext._active_spark_context), key)
    made = _MADE.get(k)
    if made is None:
        made = _MADE[k] = make()
    return made


def by_symbol() -> WindowSpec:
    """All rows of a symbol, in date order."""
    return once("by_symbol", lambda: Window.partitionBy(SYMBOL).orderBy(DATE))


def whole_symbol() -> WindowSpec:
    """All rows of a symbol, unordered (for per-symbol aggregates kept on each row)."""
    return once("whole", lambda: Window.partitionBy(SYMBOL))


def trailing(n: int) -> WindowSpec:
    """The current row and up to ``n - 1`` rows before it."""
    return once(("trailing", n), lambda: by_symbol().rowsBetween(-(n - 1), 0))


def running() -> WindowSpec:
    """All rows up to and including the current one."""
    return once("running", lambda: by_symbol().rowsBetween(Window.unboundedPreceding, 0))


def up_to(k: int) -> WindowSpec:
    """All rows up to ``k`` rows before the current one (a growing frame, linear cost)."""
    return once(("up_to", k), lambda: by_symbol().rowsBetween(Window.unboundedPreceding, -k))


def running_backward() -> WindowSpec:
    """All rows from the last one back to the current one (date order reversed)."""
    return once("backward", lambda: Window.partitionBy(SYMBOL).orderBy(F.col(DATE).desc())
                 .rowsBetween(Window.unboundedPreceding, 0))
