"""Column-level helpers built only from Spark's built-in expressions."""

from tickstack.functions.columns import nan_to_null, safe_div, flag

__all__ = [
    "nan_to_null", "safe_div", "flag",
    
]
