"""Streaming jobs that keep results exact by recomputing them when late data arrives.

These jobs need state about as large as their input, which a state store cannot hold without a watermark.
They keep that state in time-partitioned tables. A batch reads and rewrites only the period it affects, so
its cost does not grow with the history, and arbitrarily late rows are still included.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from skytally.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    period_start,
    add_seconds,
    seconds_between,
)
from skytally.operators import cleaning, flights, indicators, snapshots
from skytally.sources.append_table import AppendTable
from skytally.sources.delivery import Delivery
from skytally.sources.messages import spread
from skytally.sources.parquet_table import ParquetTable
from skytally.sources.partitioning import (
    BY_INGESTION_HOUR,
    HourlyPartitioning,
    by_period,
    by_span,
)
from skytally.sources.store import FolderStore
from skytally.streaming.periods import Period
from skytally.streaming.runner import (
    StreamSettings,
    ensure_table,
    log_batch_write,
    start,
)
from skytally.workspace import cached, observe_metrics

log = logging.getLogger(__name__)

_TIME_COLUMN = "ingestion_time"

# Report times come from the payload. Times outside the years 2000 to 2099 go to two overflow partitions.
_BY_REPORT_HOUR = HourlyPartitioning(
    "report_time", "report", earliest=946_684_800, latest=4_102_444_799
)


@dataclass(frozen=True)
class _DerivedTable:
    """A fact table partitioned by `ingestion_time`, and a result table batch-derived from facts close in time."""

    facts: AppendTable
    derive: Callable[[DataFrame], DataFrame]
    result: ParquetTable
    result_time: str

    @classmethod
    def prepare(
        cls,
        store: FolderStore,
        facts_name: str,
        facts_template: DataFrame,
        result_name: str,
        derive: Callable[[DataFrame], DataFrame],
        result_time: str,
    ) -> _DerivedTable:
        """Create both tables if they do not exist. The fact table uses the schema of `facts_template`."""
        facts = ensure_table(
            store.append_table(facts_name, BY_INGESTION_HOUR), facts_template.schema
        )
        result = ensure_table(
            store.table(result_name, by_period(result_time, DAY)),
            derive(facts.read([])).schema,
        )
        return cls(facts, derive, result, result_time)

    def add(
        self, new_facts: DataFrame, delivery: Delivery, looks_ahead: int = 0
    ) -> None:
        """Append facts and recompute the results for their period and the preceding `looks_ahead` seconds.

        Facts are appended once per delivery and recomputation is idempotent, so a crash in between is safe.
        """
        log_batch_write(
            self.facts, delivery, self.facts.append(new_facts, delivery, gather=True)
        )
        affected_period = Period.of(new_facts, _TIME_COLUMN).widened(
            before=looks_ahead, after=0
        )
        if affected_period.spans:
            input_facts = affected_period.widened(before=0, after=looks_ahead).read(
                self.facts
            )
            log_batch_write(
                self.result,
                delivery,
                affected_period.replace(
                    self.result, self.result_time, self.derive(input_facts)
                ),
            )


def start_aircraft_per_minute(
    positions: DataFrame, store: FolderStore, settings: StreamSettings
) -> StreamingQuery:
    """Maintain `aircraft_per_minute`: the exact count of distinct aircraft per minute."""
    sightings = positions.select(
        "icao24", period_start(_TIME_COLUMN, MINUTE).alias(_TIME_COLUMN)
    )

    def count_aircraft(df: DataFrame) -> DataFrame:
        window = col(_TIME_COLUMN).alias("window_start"), add_seconds(
            _TIME_COLUMN, MINUTE
        ).alias("window_end")
        return df.groupBy(*window).agg(count_distinct("icao24").alias("nb_avions"))

    minute_counts = _DerivedTable.prepare(
        store,
        "minute_sightings",
        sightings,
        "aircraft_per_minute",
        count_aircraft,
        "window_start",
    )

    def process_batch(batch: DataFrame, delivery: Delivery) -> None:
        with cached(batch.distinct()) as distinct_sightings:
            minute_counts.add(distinct_sightings, delivery)

    return start("aircraft_per_minute", sightings, process_batch, settings)


def start_live_indicators(
    messages: DataFrame,
    store: FolderStore,
    settings: StreamSettings,
    countries: DataFrame,
) -> StreamingQuery:
    """Decode and clean snapshots into `clean_states`, and maintain `live_indicators` per minute and country."""
    continents = indicators.build_continent_lookup(countries).pinned()
    minute_indicators = _DerivedTable.prepare(
        store,
        "clean_states",
        snapshots.decode_positions(messages),
        "live_indicators",
        lambda clean_states: indicators.compute_minute_indicators(
            clean_states, continents
        ),
        "minute",
    )

    def process_batch(batch: DataFrame, delivery: Delivery) -> None:
        with cached(
            cleaning.validate_positions(snapshots.decode_positions(spread(batch)))
        ) as validated:
            validated, observation = observe_metrics(
                validated, rejected=count("reason")
            )
            minute_indicators.add(
                validated.filter("reason IS NULL").drop("reason"),
                delivery,
                looks_ahead=MINUTE - 1,
            )
            log.info(
                "batch %d: rejected %d states",
                delivery.number,
                observation.get["rejected"],
            )

    return start("live_indicators", messages, process_batch, settings)


def start_emergency_landings(
    positions: DataFrame,
    store: FolderStore,
    settings: StreamSettings,
    max_wait: int = HOUR,
) -> StreamingQuery:
    """Maintain `emergency_landings`: write each signal immediately and add its aircraft's next ground report later."""
    reports = flights.get_emergency_and_ground_reports(positions)
    landings = _DerivedTable.prepare(
        store,
        "signals_and_ground_reports",
        reports,
        "emergency_landings",
        lambda stored_reports: flights.match_emergencies_to_ground_reports(
            stored_reports, max_wait
        ),
        "signal_time",
    )

    def process_batch(batch: DataFrame, delivery: Delivery) -> None:
        with cached(batch.distinct()) as new_reports:
            landings.add(new_reports, delivery, looks_ahead=max_wait)

    return start("emergency_landings", reports, process_batch, settings)


def start_report_dedup(
    messages: DataFrame, store: FolderStore, settings: StreamSettings
) -> StreamingQuery:
    """Append deduplicated position reports to `reports`, however late a duplicate arrives."""
    target = ensure_table(
        store.append_table("reports", _BY_REPORT_HOUR),
        snapshots.decode_reports(messages).schema,
    )

    def process_batch(batch: DataFrame, delivery: Delivery) -> None:
        with cached(snapshots.decode_reports(spread(batch)).distinct()) as incoming:
            existing = Period.of(incoming, "report_time").read(target)
            log_batch_write(
                target,
                delivery,
                target.append(incoming.subtract(existing), delivery, gather=True),
            )

    return start("report_dedup", messages, process_batch, settings)


def start_contact_sessions(
    positions: DataFrame,
    store: FolderStore,
    settings: StreamSettings,
    max_gap: int = flights.CONTACT_GAP_SECONDS,
) -> StreamingQuery:
    """Maintain `contact_sessions`: continuous contacts, `closed` once event time is over `max_gap` past their end.

    A batch updates the open sessions, which have their own partition, and the closed sessions adjacent to it.
    """
    reports = positions.select("icao24", _TIME_COLUMN, "on_ground")
    sessions_template = flights.build_contact_spans(reports).withColumn(
        "closed", lit(False)
    )
    partitioning = by_span("first_seen", "last_seen", DAY, is_open="NOT closed")
    sessions = ensure_table(
        store.table("contact_sessions", partitioning), sessions_template.schema
    )
    high_water_mark = ensure_table(
        store.table("contact_clock"), reports.select(_TIME_COLUMN).schema
    )

    def process_batch(batch: DataFrame, delivery: Delivery) -> None:
        (latest_micros,) = (
            batch.select(_TIME_COLUMN)
            .unionByName(high_water_mark.read())
            .agg(unix_micros(F.max(_TIME_COLUMN)))
            .first()
        )
        if latest_micros is None:
            return
        latest_time = timestamp_micros(lit(latest_micros))
        affected_period = Period.of(batch, _TIME_COLUMN).widened(max_gap, max_gap)
        may_change = ~col("closed") | affected_period.overlaps(
            "first_seen", "last_seen"
        )
        existing = sessions.read(affected_period.partitions(sessions)).filter(
            may_change
        )
        merged = flights.merge_contact_spans(
            existing.drop("closed").unionByName(
                flights.build_contact_spans(batch, max_gap)
            ),
            max_gap,
        )
        updated = merged.withColumn(
            "closed", seconds_between("last_seen", latest_time) > max_gap
        )
        log_batch_write(
            sessions, delivery, sessions.exchange(existing, updated, delivery)
        )
        high_water_mark.replace(
            batch.sparkSession.range(1, numPartitions=1).select(
                latest_time.alias(_TIME_COLUMN)
            )
        )

    return start("contact_sessions", reports, process_batch, settings)
