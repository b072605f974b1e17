"""Bar feed ingestion as a stream, upserting each micro-batch into the stored table."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickstack.plans.bar_table import BarStore
from tickstack.sources.schemas import PRICE_BARS
from tickstack.streaming.common import read_folder, with_trigger


def start_bar_ingest(spark: SparkSession, source: str, store_path: str, checkpoint: str,
                     available_now: bool = True,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert every micro-batch of delivered bars into the clean table and quarantine.

    The upsert is idempotent and order-free, so a micro-batch replayed after a
    restart changes nothing, and a correction arriving days late still wins
    its key when its delivery time is later.
    """
    store = BarStore(spark, store_path)

    def apply(batch, _batch_id):
        store.upsert(batch)

    stream = read_folder(spark, source, PRICE_BARS, max_files_per_trigger)
    writer = (stream.writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    return with_trigger(writer, available_now).start()
