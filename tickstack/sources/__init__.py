"""Feed scans: price bars, quote snapshots, forecast requests and the board list."""

from tickstack.sources.tables import (
    read_table, price_bars, quote_snapshots, forecast_requests, board_symbols,
)
from tickstack.sources.bars import (
    with_reason, clean_bars, quarantine_bars, resolve_latest, bars_scan, period_fallback,
    latest_bar, restrict_symbols, cluster_by_symbol,
)
from tickstack.sources.quotes import parse_payloads, scan_quotes, latest_quotes
from tickstack.sources.requests import normalize_symbols, requested_symbols

__all__ = [
    "read_table", "price_bars", "quote_snapshots", "forecast_requests", "board_symbols",
    "with_reason", "clean_bars", "quarantine_bars", "resolve_latest",
    "period_fallback", "restrict_symbols", "cluster_by_symbol", "parse_payloads", "scan_quotes",
    "latest_quotes", "normalize_symbols", "requested_symbols",
]
