"""Run streaming queries in micro-batches."""

import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from mastlake.sources.tables import Batch

# A trigger is either a processing-time interval or DRAIN, which processes all available data and stops.
DEFAULT_TRIGGER = "30 seconds"
DRAIN = "drain"

_log = logging.getLogger(__name__)


def start(writer: DataStreamWriter, checkpoint: str, trigger: str) -> StreamingQuery:
    """Start a streaming query that resumes from `checkpoint`. With DRAIN, block until it terminates."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger != DRAIN:
        return writer.trigger(processingTime=trigger).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, Batch], None],
    checkpoint: str,
    trigger: str,
) -> StreamingQuery:
    """Call `process_batch` on each micro-batch. An interrupted batch is replayed on restart."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids reset with a new checkpoint, so the query id is needed to identify a batch uniquely.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        start_time = time.monotonic()
        process_batch(batch_df, Batch(query_id, batch_id))
        _log.info(
            "batch %d of %s took %.1f s",
            batch_id,
            checkpoint,
            time.monotonic() - start_time,
        )

    return start(stream.writeStream.foreachBatch(run_batch), checkpoint, trigger)
