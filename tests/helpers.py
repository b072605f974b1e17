from __future__ import annotations

import numpy as np
import pandas as pd


def to_pandas(df) -> pd.DataFrame:
    return df.toPandas()


def assert_close(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], cols: list[str],
                 rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Rows match on ``key``; each column agrees within tolerance, NULL with NULL."""
    assert len(actual) == len(expected), (len(actual), len(expected))
    merged = actual.merge(expected, on=key, suffixes=("_a", "_e"), how="outer", indicator=True)
    assert (merged["_merge"] == "both").all(), merged[merged["_merge"] != "both"].head()
    problems = []
    for c in cols:
        a = pd.to_numeric(merged[f"{c}_a"], errors="coerce").to_numpy(dtype="float64")
        e = pd.to_numeric(merged[f"{c}_e"], errors="coerce").to_numpy(dtype="float64")
        both_nan = np.isnan(a) & np.isnan(e)
        ok = both_nan | np.isclose(a, e, rtol=rtol, atol=atol)
        if not ok.all():
            bad = merged.loc[~ok, key + [f"{c}_a", f"{c}_e"]]
            problems.append(f"{c}: {int((~ok).sum())} rows differ, e.g.\n{bad.head(5)}")
    assert not problems, "\n".join(problems)
