"""Null-safe arithmetic used by every operator.

ANSI mode raises on division by zero; feeds carry NaN.  Operators therefore
divide with ``try_divide`` (zero or NULL gives NULL) and turn NaN into NULL at
the scan, so comparisons never see NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; every other value, NULL included, passes through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def safe_div(num, den) -> Column:
    """num / den, NULL when den is 0 or either side is NULL."""
    return F.try_divide(_col(num), _col(den))


def flag(condition: Column) -> Column:
    """1 when the condition holds, else 0; a NULL condition reads 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")
