"""Brute-force single-machine versions of the operators, written from their definitions.

They loop or use pandas on one symbol at a time and serve only as the
independent answer the Spark operators are compared with.
"""

from __future__ import annotations

import json
import math
from decimal import Decimal

import numpy as np
import pandas as pd

PRICES = ["open", "high", "low", "close"]
BARS = ["open", "high", "low", "close", "volume", "dividends", "stock_splits"]


def clean_bars(raw: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    df = raw.copy()
    for c in PRICES:
        df[c] = df[c].astype("float64")
    reasons = []
    for row in df.itertuples(index=False):
        prices = [getattr(row, c) for c in PRICES]
        if any((p is not None and not math.isnan(p) and p <= 0) for p in prices):
            reasons.append("non_positive_price")
        elif (not _missing(row.high) and not _missing(row.low) and row.high < row.low):
            reasons.append("high_below_low")
        elif not _missing(row.volume) and row.volume < 0:
            reasons.append("negative_volume")
        else:
            reasons.append(None)
    df["reason"] = reasons
    bad = df[df["reason"].notna()].drop_duplicates(["symbol", "trade_date", "received_at"])
    good = df[df["reason"].isna()].sort_values("received_at")
    good = good.drop_duplicates(["symbol", "trade_date"], keep="last").drop(columns="reason")
    return good.reset_index(drop=True), bad.reset_index(drop=True)


def _missing(x) -> bool:
    return x is None or (isinstance(x, float) and math.isnan(x)) or pd.isna(x)


def _frame(values: np.ndarray, t: int, n: int) -> np.ndarray:
    return values[max(0, t - n + 1): t + 1]


def _present(a: np.ndarray) -> np.ndarray:
    return a[~np.isnan(a)]


def _mean_flat(frame: np.ndarray) -> float:
    """Exact mean of the decimal prices, rounded once."""
    p = _present(frame)
    if len(p) == 0:
        return np.nan
    return float(sum(Decimal(repr(float(x))) for x in p) / len(p))


def _div(a, b):
    if a is None or b is None or np.isnan(a) or np.isnan(b) or b == 0:
        return np.nan
    return a / b


def _ffill(a: np.ndarray) -> np.ndarray:
    return pd.Series(a).ffill().to_numpy()


def _ema(values: np.ndarray, span: int) -> np.ndarray:
    b = 1 - 2 / (span + 1)
    num = den = 0.0
    out = np.full(len(values), np.nan)
    for t, x in enumerate(values):
        num *= b
        den *= b
        if not np.isnan(x):
            num += x
            den += 1.0
        out[t] = num / den if den > 0 else np.nan
    return out


def _std(frame: np.ndarray) -> float:
    p = _present(frame)
    if len(p) < 2:
        return np.nan
    if p.min() == p.max():
        return 0.0
    return float(np.std(p, ddof=1))


def symbol_features(g: pd.DataFrame) -> dict[str, np.ndarray]:
    """Every indicator column for one symbol's rows in date order."""
    c = g["close"].to_numpy(dtype="float64")
    o = g["open"].to_numpy(dtype="float64")
    h = g["high"].to_numpy(dtype="float64")
    lo = g["low"].to_numpy(dtype="float64")
    v = g["volume"].to_numpy(dtype="float64")
    dates = pd.to_datetime(g["trade_date"])
    n = len(c)
    cf = _ffill(c)
    out: dict[str, np.ndarray] = {}

    def col(name, fn):
        out[name] = np.array([fn(t) for t in range(n)], dtype="float64")

    col("price_change", lambda t: _div(cf[t], cf[t - 1]) - 1 if t > 0 else np.nan)
    pc = out["price_change"]
    col("high_low_ratio", lambda t: _div(h[t], lo[t]))
    col("close_open_ratio", lambda t: _div(c[t], o[t]))
    col("price_range", lambda t: _div(h[t] - lo[t], c[t]))
    for w in (5, 10, 20, 50, 100, 200):
        col(f"sma_{w}", lambda t, w=w: _mean_flat(_frame(c, t, w)))
    for s in (5, 10, 20, 50, 100, 200):
        out[f"ema_{s}"] = _ema(c, s)
    for w in (5, 10, 20, 50, 100, 200):
        col(f"price_sma_ratio_{w}", lambda t, w=w: _div(c[t], out[f"sma_{w}"][t]))
    for s in (5, 10, 20, 50, 100, 200):
        col(f"price_ema_ratio_{s}", lambda t, s=s: _div(c[t], out[f"ema_{s}"][t]))
    for w in (5, 10, 20, 30, 50):
        col(f"volatility_{w}", lambda t, w=w: _std(_frame(pc, t, w)))
    for w in (5, 10, 20, 30, 50):
        col(f"return_{w}", lambda t, w=w: _div(cf[t], cf[t - w]) - 1 if t >= w else np.nan)
    for w in (5, 10, 20, 30, 50):
        col(f"rolling_min_{w}", lambda t, w=w: np.nanmin(_frame(c, t, w)) if len(_present(_frame(c, t, w))) else np.nan)
        col(f"rolling_max_{w}", lambda t, w=w: np.nanmax(_frame(c, t, w)) if len(_present(_frame(c, t, w))) else np.nan)
    for w in (5, 10, 20, 30, 50):
        col(f"price_position_{w}", lambda t, w=w: _div(c[t] - out[f"rolling_min_{w}"][t],
                                                     out[f"rolling_max_{w}"][t] - out[f"rolling_min_{w}"][t]))
    d = np.array([c[t] - c[t - 1] if t > 0 else np.nan for t in range(n)])
    gain = np.where(np.isnan(d), 0.0, np.where(d > 0, d, 0.0))
    loss = np.where(np.isnan(d), 0.0, np.where(d < 0, -d, 0.0))
    for w in (6, 14, 21):
        def rsi(t, w=w):
            gg, dd = _frame(gain, t, w).mean(), _frame(loss, t, w).mean()
            return (100.0 if gg > 0 else np.nan) if dd == 0 else 100 * gg / (gg + dd)
        col(f"rsi_{w}", rsi)
    macd = _ema(c, 12) - _ema(c, 26)
    signal = _ema(macd, 9)
    out["macd"] = macd
    out["macd_signal"] = signal
    out["macd_histogram"] = macd - signal
    out["macd_slope"] = np.array([macd[t] - macd[t - 1] if t > 0 else np.nan for t in range(n)])
    m20 = np.array([_mean_flat(_frame(c, t, 20)) for t in range(n)])
    s20 = np.array([_std(_frame(c, t, 20)) for t in range(n)])
    for k in (1, 2):
        up, dn = m20 + k * s20, m20 - k * s20
        out[f"bb_upper_{k}"] = up
        out[f"bb_lower_{k}"] = dn
        out[f"bb_position_{k}"] = np.array([_div(c[t] - dn[t], up[t] - dn[t]) for t in range(n)])
    for w in (5, 10, 20, 50):
        col(f"volume_ma_{w}", lambda t, w=w: np.nanmean(_frame(v, t, w)) if len(_present(_frame(v, t, w))) else np.nan)
        col(f"volume_ratio_{w}", lambda t, w=w: _div(v[t], out[f"volume_ma_{w}"][t]))
    out["volume_price_trend"] = out["volume_ratio_20"] * pc
    for p in (1, 3, 5, 10, 20, 50):
        col(f"momentum_{p}", lambda t, p=p: (_div(c[t], c[t - p]) - 1) * 100 if t >= p else np.nan)
    for w in (20, 50, 100, 200):
        col(f"resistance_{w}", lambda t, w=w: np.nanmax(_frame(h, t, w)) if len(_present(_frame(h, t, w))) else np.nan)
        col(f"support_{w}", lambda t, w=w: np.nanmin(_frame(lo, t, w)) if len(_present(_frame(lo, t, w))) else np.nan)
    for w in (20, 50, 100, 200):
        col(f"resistance_distance_{w}", lambda t, w=w: _div(c[t] - out[f"resistance_{w}"][t], c[t]))
        col(f"support_distance_{w}", lambda t, w=w: _div(c[t] - out[f"support_{w}"][t], c[t]))
    for w in (10, 20, 50):
        def trend(t, w=w):
            if t < w - 1:
                return np.nan
            y = c[t - w + 1: t + 1]
            if np.isnan(y).any():
                return np.nan
            x = np.arange(w, dtype="float64")
            slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
            return _div(slope, _mean_flat(y)) * 100
        col(f"trend_strength_{w}", trend)
    for w in (50, 200):
        out[f"above_sma_{w}"] = np.array([1.0 if (not np.isnan(c[t]) and not np.isnan(out[f"sma_{w}"][t])
                                                  and c[t] > out[f"sma_{w}"][t]) else 0.0 for t in range(n)])
    s50 = out["sma_50"]
    s200 = out["sma_200"]
    out["golden_cross"] = np.array([1.0 if t > 0 and s50[t] > s200[t] and s50[t - 1] <= s200[t - 1] else 0.0
                                    for t in range(n)])
    out["day_of_week"] = dates.dt.weekday.to_numpy(dtype="float64")
    out["month"] = dates.dt.month.to_numpy(dtype="float64")
    out["week_of_year"] = dates.dt.isocalendar().week.to_numpy(dtype="float64")
    out["quarter"] = dates.dt.quarter.to_numpy(dtype="float64")
    out["is_month_end"] = dates.dt.is_month_end.to_numpy(dtype="float64")
    for k in (1, 2, 3, 5, 10):
        out[f"close_lag_{k}"] = np.array([c[t - k] if t >= k else np.nan for t in range(n)])
        out[f"volume_lag_{k}"] = np.array([v[t - k] if t >= k else np.nan for t in range(n)])
        out[f"price_change_lag_{k}"] = np.array([pc[t - k] if t >= k else np.nan for t in range(n)])
    return out


def all_features(bars: pd.DataFrame) -> pd.DataFrame:
    parts = []
    for _, g in bars.sort_values(["symbol", "trade_date"]).groupby("symbol", sort=False):
        g = g.reset_index(drop=True)
        feats = symbol_features(g)
        parts.append(pd.concat([g[["symbol", "trade_date"]], pd.DataFrame(feats)], axis=1))
    return pd.concat(parts, ignore_index=True)


def scored_metrics(y: np.ndarray, p: np.ndarray) -> dict[str, float]:
    e = y - p
    n = len(y)
    out = {"n": n, "mae": np.mean(np.abs(e)), "mse": np.mean(e * e)}
    out["rmse"] = math.sqrt(out["mse"])
    out["mape"] = np.mean(np.abs(e) / np.maximum(np.abs(y), np.finfo(float).eps))
    if n < 2:
        out["r2"] = np.nan
    elif y.min() == y.max():
        out["r2"] = 1.0 if np.all(e == 0) else 0.0
    else:
        out["r2"] = 1 - np.sum(e * e) / np.sum((y - y.mean()) ** 2)
    out["direction_accuracy"] = (np.mean((np.diff(y) > 0) == (np.diff(p) > 0)) if n >= 2 else np.nan)
    with np.errstate(divide="ignore", invalid="ignore"):
        within = np.where(y != 0, np.abs(e / np.where(y == 0, 1, y)) <= 0.02, False)
    out["percentage_accuracy"] = float(np.mean(within))
    my = y.mean()
    out["overall_accuracy"] = 0.0 if my <= 0 else max(0.0, 100 * (1 - out["mae"] / my))
    return out


def parse_quote(payload):
    """(payload_ok, fields) of one payload by the json module."""
    names = [("quote_type", "quoteType"), ("long_name", "longName"), ("current_price", "currentPrice"),
             ("change", "regularMarketChange"), ("change_percent", "regularMarketChangePercent"),
             ("volume", "regularMarketVolume"), ("market_cap", "marketCap")]
    if payload is None:
        return False, {k: None for k, _ in names}
    try:
        obj = json.loads(payload)
    except ValueError:
        return False, {k: None for k, _ in names}
    if not isinstance(obj, dict):
        return False, {k: None for k, _ in names}
    out = {}
    for k, key in names:
        val = obj.get(key)
        if isinstance(val, float) and math.isnan(val):
            val = None
        out[k] = val
    return True, out
