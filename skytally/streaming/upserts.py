"""Upsert airport pages into a table with one row per airport."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from skytally.operators import pages
from skytally.operators.airports import get_changed_airports, get_latest_airports
from skytally.sources.delivery import Delivery
from skytally.sources.messages import spread
from skytally.sources.partitioning import by_bucket
from skytally.sources.store import FolderStore
from skytally.streaming.runner import StreamSettings, start
from skytally.workspace import cached

log = logging.getLogger(__name__)


def start_airport_upsert(
    messages: DataFrame,
    store: FolderStore,
    settings: StreamSettings,
    airports: DataFrame,
    buckets: int = 8,
) -> StreamingQuery:
    """Maintain `current_airports`: the latest revision of each airport, seeded from the stored `airports`.

    The latest revision wins regardless of arrival order, so duplicate and stale pages write nothing. Each batch
    is compared only with the existing rows for its airports, and only changed rows are written.
    """
    target = store.keyed_table("current_airports", by_bucket("api_id", buckets))
    target.check()
    if not target.exists():
        target.upsert(get_latest_airports(airports), ["api_id"])

    def upsert_batch(batch: DataFrame, delivery: Delivery) -> None:
        with cached(pages.decode_airports(spread(batch))) as incoming:
            existing = target.read().join(
                incoming.select("api_id").distinct(), "api_id", "semi"
            )
            with cached(get_changed_airports(existing, incoming)) as changes:
                is_new = col("action") == "inserted"
                inserted, updated = changes.agg(
                    count_if(is_new), count_if(~is_new)
                ).first()
                if inserted or updated:
                    target.upsert(changes.drop("action"), ["api_id"])
        log.info(
            "batch %d: inserted %d and updated %d rows in %s",
            delivery.number,
            inserted,
            updated,
            target.name,
        )

    return start("airport_upsert", messages, upsert_batch, settings)
