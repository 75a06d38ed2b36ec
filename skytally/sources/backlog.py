"""Idempotent batch loads that process each message exactly once, regardless of retries or batch boundaries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from skytally.functions.clock import DAY, period_index
from skytally.sources.append_table import AppendTable
from skytally.sources.delivery import Delivery
from skytally.sources.parquet_table import ParquetTable
from skytally.sources.partitioning import Partitioning

_WRITER_ID = "backlog"
_BY_DELIVERY_AND_DAY = Partitioning(
    "delivery_and_day",
    "received_at",
    f"concat(delivery, '_', floor(unix_seconds(received_at) / {DAY}))",
)

# Composite key: two feeds may assign the same ID, but are unlikely to do so in the same microsecond.
_MESSAGE_KEY = ["message_id", "received_at"]


def deliver_new_messages(
    target: AppendTable | ParquetTable,
    messages_df: DataFrame,
    write_batch: Callable[[DataFrame, Delivery], object],
) -> int:
    """Call `write_batch` with the messages not yet loaded into `target`, and return their count.

    `write_batch` must update the target in a single write that records the given delivery. The message keys are
    first written to a ledger table next to the target, and count as processed only once the target commits the
    delivery. A crash between the two writes therefore neither loses nor duplicates a message.

    Only ledger partitions within the input's date range are read. Concurrent backlog loads into
    the same target are not supported.
    """
    delivery = target.next_delivery(_WRITER_ID)
    keys_df = messages_df.select(*_MESSAGE_KEY, lit(delivery.number).alias("delivery"))
    ledger = ParquetTable(target.spark, f"{target.name}_ledger", _BY_DELIVERY_AND_DAY)
    ledger.create(keys_df.schema)
    day_col = period_index("received_at", DAY)
    total_count, first_day, last_day = keys_df.agg(
        count("*"), F.min(day_col), F.max(day_col)
    ).first()
    if not total_count:
        return 0
    partitions = [(name, *map(int, name.split("_"))) for name in ledger.partitions()]
    committed = [
        name
        for name, number, day in partitions
        if number < delivery.number and first_day <= day <= last_day
    ]
    processed_df = ledger.read(committed)

    def list_pending_partitions() -> list[str]:
        return [
            name
            for name in ledger.partitions()
            if name.startswith(f"{delivery.number}_")
        ]

    # Anti-join on the keys only, so the payloads of an already loaded backlog are never read.
    new_count = ledger.rewrite(
        list_pending_partitions(),
        lambda _: keys_df.join(processed_df, _MESSAGE_KEY, "anti"),
    )
    if new_count:
        write_batch(
            (
                messages_df
                if new_count == total_count
                else messages_df.join(
                    ledger.read(list_pending_partitions()), _MESSAGE_KEY, "semi"
                )
            ),
            delivery,
        )
    return new_count
