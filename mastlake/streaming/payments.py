"""Maintain each customer's payment state from the payment topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lower, trim
from pyspark.sql.streaming import StreamingQuery

from mastlake.functions.documents import decode_message, with_json_fields
from mastlake.functions.text import empty_to_null, fingerprint
from mastlake.functions.times import parse_strict_timestamp
from mastlake.operators.merge import append_new, cached
from mastlake.plans.party import filter_accepted, rejection_reason
from mastlake.sources.keyed import KeyedTable
from mastlake.sources.tables import Batch, Table
from mastlake.sources.topics import Topic
from mastlake.sources.warehouse import Warehouse
from mastlake.streaming.party import quarantine, rejects_table
from mastlake.streaming.runner import DEFAULT_TRIGGER, for_each_batch

PAYMENT_LOG = "payments"
PAYMENT_STATE = "payment_state"
PAYMENT_REJECTS = "payment_rejects"

_MESSAGE_PATHS = {
    "id": "customer.id",
    "payment_id": "payment.id",
    "payment_ts": "created-at",
    "amount": "payment.amount",
    "status": "payment.status",
}
_LOG_SCHEMA = (
    "id string, payment_id string, payment_ts timestamp_ntz, amount decimal(38, 2), status string, "
    "msg_offset bigint, fingerprint binary, payment_day date"
)

_CUSTOMER_STATE_SQL = """
    WITH latest_updates AS (
        SELECT max(struct(payment_ts, msg_offset, amount, status, id)) AS payment
        FROM {log}
        GROUP BY payment_id, if(payment_id IS NULL, fingerprint, NULL)
    )
    SELECT payment.id,
           count(*) AS payments,
           count_if(payment.status = 'failed') AS failed_payments,
           sum(if(payment.status = 'settled', payment.amount, 0)) AS settled_amount,
           max(payment).payment_ts AS last_payment_ts,
           max(payment).amount AS last_amount,
           max(payment).status AS last_status,
           max(payment).msg_offset AS last_offset,
           count_if(payment.status = 'settled') AS settled_payments
    FROM latest_updates
    GROUP BY payment.id
"""


def payment_log(warehouse: Warehouse) -> Table:
    """Return the table of deduplicated payment updates, each with its first-seen offset.

    Also creates the `payment_state` view, which selects each payment's latest update by event time and
    reports the payment counts, settled amount and latest payment per customer.
    """
    table = warehouse.table(PAYMENT_LOG, _LOG_SCHEMA, "payment_day")
    warehouse.create_view(PAYMENT_STATE, _CUSTOMER_STATE_SQL.format(log=table.name))
    return table


def payment_rejects(warehouse: Warehouse) -> KeyedTable:
    """Return the quarantine table for payment messages missing a customer, timestamp, amount or status."""
    return rejects_table(warehouse, PAYMENT_REJECTS)


def decode_payments(messages: DataFrame) -> DataFrame:
    """Add typed payment columns and a rejection `reason`, which is null for valid messages."""
    parsed = with_json_fields(
        messages, decode_message(col("payload")), _MESSAGE_PATHS
    ).withColumns(
        {
            "payment_id": empty_to_null("payment_id"),
            "payment_ts": parse_strict_timestamp(col("payment_ts")),
            "amount": col("amount").try_cast("decimal(20, 2)"),
            "status": empty_to_null(lower(trim("status"))),
        }
    )
    is_incomplete = isnull("payment_ts") | isnull("amount") | isnull("status")
    return parsed.withColumn(
        "reason", rejection_reason().when(is_incomplete, "incomplete")
    )


def sync_payments(
    topic: Topic,
    warehouse: Warehouse,
    checkpoint: str,
    trigger: str = DEFAULT_TRIGGER,
    starting: str = "latest",
) -> StreamingQuery:
    """Start the payment stream, appending deduplicated updates and quarantining invalid messages.

    Appended updates are immediately visible in `payment_state`. Updates without a payment id are treated
    as separate payments, deduplicated by customer, timestamp, amount and status.
    """
    log_table = payment_log(warehouse)
    rejects = payment_rejects(warehouse)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            quarantine(rejects, batch_df, batch)
            append_new(
                log_table,
                _deduplicate_payments(filter_accepted(batch_df)),
                ["payment_ts", "fingerprint"],
            )

    return for_each_batch(
        decode_payments(topic.subscribe(checkpoint, starting)),
        process_batch,
        checkpoint,
        trigger,
    )


def _deduplicate_payments(payments: DataFrame) -> DataFrame:
    return (
        payments.groupBy(*_MESSAGE_PATHS)
        .agg(F.min("msg_offset").alias("msg_offset"))
        .withColumn(
            "fingerprint",
            fingerprint(*(col(name).cast("string") for name in _MESSAGE_PATHS)),
        )
        .withColumn("payment_day", col("payment_ts").cast("date"))
    )
