"""Quote snapshot streams: latest quote per symbol, de-duplication and the live board."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickstack.operators.market import SNAPSHOT_COLUMNS
from tickstack.sources.quotes import LATEST_COLUMNS, newest, parse_payloads
from tickstack.session import fresh_path, path_exists
from tickstack.sources.schemas import QUOTE_SNAPSHOTS
from tickstack.streaming.common import read_folder, with_trigger

BOARD_COLUMNS = ("position int, symbol string, name string, price double, change double, "
                 "change_percent double, volume bigint, market_cap bigint")
QUOTE_COLUMNS = ("symbol string, snapshot_id bigint, captured_at timestamp, long_name string, current_price double, "
                 "change double, change_percent double, volume bigint, market_cap bigint")
_FIELDS = [c for c in LATEST_COLUMNS if c != "symbol"]


def _latest_state(parsed: DataFrame, keys) -> DataFrame:
    """Streaming aggregate: per key, the snapshot with the greatest (captured_at, snapshot_id).

    Arrival order, lateness and repeats do not change a maximum, so the
    state is exact without a watermark; it holds one row per key.
    """
    return (parsed.groupBy(*keys).agg(newest(_FIELDS).alias("q")).filter(F.col("q").isNotNull())
            .select(*keys, *[F.col(f"q.{c}").alias(c) for c in _FIELDS]))


def _newest_rows(spark: SparkSession, path: str, schema: str, key: str) -> DataFrame:
    """For each ``key``, the appended row with the greatest (captured_at, snapshot_id); repeated rows change nothing."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(path)
    newest_row = F.max_by(F.struct("*"), F.struct("captured_at", "snapshot_id"))
    return rows.groupBy(F.col(key).alias("_key")).agg(newest_row.alias("row")).select("row.*")


def latest_quote_table(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``start_latest_quotes`` keeps: one row per symbol."""
    return _newest_rows(spark, path, QUOTE_COLUMNS, "symbol")


def board_table(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``start_board_updates`` keeps: one row per listed position."""
    return _newest_rows(spark, path, f"{BOARD_COLUMNS}, captured_at timestamp, snapshot_id bigint", "position").select(*SNAPSHOT_COLUMNS)


def start_latest_quotes(spark: SparkSession, source: str, table_path: str, rejects_path: str,
                        checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Keep the latest-quote table (one row per symbol) current; set malformed payloads aside.

    Each micro-batch appends the latest quotes that changed, and readers take the
    newest of each symbol (``latest_quote_table``), so a replayed batch changes nothing.
    Malformed snapshots go to an append-only file sink.
    """
    parsed = parse_payloads(read_folder(spark, source, QUOTE_SNAPSHOTS, max_files_per_trigger))

    def add(batch, _batch_id):
        batch.select(*LATEST_COLUMNS).write.mode("append").parquet(table_path)

    latest = (_latest_state(parsed, ["symbol"]).writeStream.outputMode("update")
              .foreachBatch(add).option("checkpointLocation", f"{checkpoint}/latest"))
    rejects = (parsed.filter(~F.col("payload_ok")).select("snapshot_id", "symbol", "captured_at")
               .writeStream.format("parquet").option("path", rejects_path)
               .option("checkpointLocation", f"{checkpoint}/rejects"))
    return [with_trigger(latest, available_now).start(),
            with_trigger(rejects, available_now).start()]


def start_quote_dedupe(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                       available_now: bool = True,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each snapshot id once to a file table, however late its copies arrive.

    De-duplication state keeps every id seen, so it grows with the feed; the
    RocksDB state store (set by ``tickstack.session.build_session``) keeps it on
    local disk, checkpointed with the query, instead of on the JVM heap.
    """
    stream = read_folder(spark, source, QUOTE_SNAPSHOTS, max_files_per_trigger)
    writer = (stream.dropDuplicates(["snapshot_id"]).writeStream.format("parquet")
              .option("path", table_path).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    return with_trigger(writer, available_now).start()


def start_board_updates(spark: SparkSession, source: str, board: DataFrame, clean: DataFrame,
                        as_of, table_path: str, checkpoint: str, available_now: bool = True,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the market board current from the quote stream.

    Snapshots are joined to the board list as they arrive (a stream-static join), so only listed ones are parsed.  The latest
    per position is kept in state, and each micro-batch appends the positions that
    changed (see ``board_table``), with the clean bars of ``as_of`` as they were
    written when the stream started.
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    listed = board.select("position", "symbol")
    snapshots = read_folder(spark, source, QUOTE_SNAPSHOTS, max_files_per_trigger).join(listed, "symbol")
    state = _latest_state(parse_payloads(snapshots, "position"), ["position", "symbol"])
    bars = fresh_path(spark, "board-bars")
    (clean.filter(F.col("trade_date") == F.lit(as_of)).join(listed.select("symbol").distinct(), "symbol", "left_semi")
     .select("symbol", "close").write.parquet(bars))
    today = spark.read.schema("symbol string, close double").parquet(bars)

    def add(batch, _batch_id):
        rows = batch.join(today, "symbol").select(
            "position", "symbol",
            F.coalesce("long_name", "symbol").alias("name"),
            F.coalesce("current_price", "close").alias("price"),
            F.coalesce("change", F.lit(0.0)).alias("change"),
            F.coalesce("change_percent", F.lit(0.0)).alias("change_percent"),
            F.coalesce("volume", F.lit(0).cast("bigint")).alias("volume"),
            F.coalesce("market_cap", F.lit(0).cast("bigint")).alias("market_cap"), "captured_at", "snapshot_id")
        rows.write.mode("append").parquet(table_path)

    writer = (state.writeStream.outputMode("update").foreachBatch(add)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, available_now).start()
