"""Structured Streaming jobs over the feeds.

Every job reads a folder that files land in, with a declared schema, keeps
its progress in a checkpoint folder and writes through a sink that tolerates
replays: the file sink's commit log for appends, or a ``foreachBatch`` whose
write is idempotent (an upsert, or an overwrite from aggregation state).  A
job stopped at any point restarts from its checkpoint without loss or double
effect.  Lateness is never a reason to drop a row, so no watermark discards
data; state stays bounded by the number of symbols or positions, except the
snapshot de-duplication, which must remember every id it has passed on.
"""

from tickstack.streaming.bars import start_bar_ingest
from tickstack.streaming.quotes import (
    start_board_updates, start_latest_quotes, start_quote_dedupe,
)
from tickstack.streaming.requests import start_request_status

__all__ = ["start_bar_ingest", "start_board_updates", "start_latest_quotes",
           "start_quote_dedupe", "start_request_status"]
