"""Forecast requests answered as they stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickstack.operators.eligibility import request_status
from tickstack.sources.requests import normalize_symbols
from tickstack.sources.schemas import FORECAST_REQUESTS
from tickstack.streaming.common import read_folder, with_trigger


def start_request_status(spark: SparkSession, source: str, counts: DataFrame, table_path: str,
                         checkpoint: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append one status row per request to a file table, exactly once.

    ``counts`` (``symbol, n_bars``) is a static table of bar counts, joined to
    each micro-batch; the file sink's commit log keeps replays from
    duplicating rows.
    """
    stream = normalize_symbols(read_folder(spark, source, FORECAST_REQUESTS, max_files_per_trigger))
    writer = (request_status(stream, counts).writeStream.format("parquet")
              .option("path", table_path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return with_trigger(writer, available_now).start()
