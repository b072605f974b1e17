"""DataFrame operators: indicators, feature table, dataset, model, metrics, forecast, board."""
from tickstack.operators.smoothing import with_adjusted_ema
from tickstack.operators.features import (
    feature_table, gap_fill, invalid_features, latest_rows,
)
from tickstack.operators.dataset import (
    chrono_split, feature_rows, next_close_label, shared_cutoff_split, standardize, training_rows,
)
from tickstack.operators.market import (
    change_direction, market_board, market_format, market_report, market_snapshot, watchlist_filter,
)
from tickstack.operators.eligibility import (
    bar_counts, history_eligibility, request_status, status_from_count, stock_profile,
)

__all__ = [
     "with_adjusted_ema",
    "feature_table", "gap_fill", "invalid_features", "latest_rows",
    "chrono_split", "feature_rows", "next_close_label", "shared_cutoff_split", "standardize",
    "training_rows",
    
    "change_direction", "market_board", "market_format", "market_report",
    "market_snapshot", "watchlist_filter", "bar_counts", "history_eligibility", "request_status",
    "status_from_count", "stock_profile",
]
