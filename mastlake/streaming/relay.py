"""Relay messages from a folder topic to Kafka."""

from pyspark.sql.functions import col, get_json_object
from pyspark.sql.streaming import StreamingQuery

from mastlake.functions.documents import decode_message
from mastlake.sources.topics import FolderTopic, KafkaTopic
from mastlake.streaming.runner import DRAIN, for_each_batch


def relay_to_kafka(
    source: FolderTopic, target: KafkaTopic, checkpoint: str, trigger: str = DRAIN
) -> StreamingQuery:
    """Send new messages since `checkpoint` to Kafka, keyed by customer id to preserve per-customer order.

    The folder topic acts as an outbox that tracks which files were published. Delivery is at-least-once:
    an interrupted batch is resent in full, which is idempotent for consumers of full-state messages.
    """
    customer_id = get_json_object(decode_message(col("payload")), "$.customer.id")
    messages = source.subscribe(checkpoint, "earliest")
    return for_each_batch(
        messages,
        lambda batch_df, _: target.send(batch_df, customer_id),
        checkpoint,
        trigger,
    )
