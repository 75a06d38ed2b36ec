"""Load air-traffic feeds, keep live tables and run the named jobs.

A STORE is a folder or a JDBC URL; database credentials come from SKYTALLY_DB_USER, SKYTALLY_DB_PASSWORD and
SKYTALLY_DB_CLASS. A SOURCE is kafka://SERVERS/TOPIC, landing:FOLDER, or a folder of Parquet messages.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skytally import upkeep
from skytally.operators.snapshots import decode_positions
from skytally.plans import (
    aircraft,
    airfields,
    dashboards,
    examples,
    learning,
    live,
    loading,
    maintenance,
    quality,
    traffic,
)
from skytally.schemas import TABLES
from skytally.session import build_session
from skytally.sources.append_table import AppendTable
from skytally.sources.delivery import TargetUnreachable
from skytally.sources.messages import stream_messages
from skytally.sources.store import FolderStore, open_folder, open_store, read_table
from skytally.streaming import aggregates, alerts, loads, revised, upserts, watermarked
from skytally.streaming.runner import StreamSettings, await_all

log = logging.getLogger("skytally")

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        loading,
        quality,
        maintenance,
        dashboards,
        examples,
        traffic,
        aircraft,
        airfields,
        live,
        learning,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}

# Streaming jobs by table name. A job's first parameter name selects its input: raw messages or decoded positions.
STREAMING_TABLES = {
    "positions": loads.start_position_load,
    "airports": loads.start_airport_load,
    "traced_states": loads.start_traced_load,
    "enriched_states": loads.start_enriched_load,
    "current_airports": upserts.start_airport_upsert,
    "latest_per_aircraft": aggregates.start_latest_per_aircraft,
    "speed_by_zone": aggregates.start_speed_by_zone,
    "aircraft_estimates": aggregates.start_aircraft_estimates,
    "feed_health": aggregates.start_feed_health,
    "aircraft_per_minute": revised.start_aircraft_per_minute,
    "live_indicators": revised.start_live_indicators,
    "altitude_alerts": alerts.start_altitude_alerts,
    "emergency_landings": revised.start_emergency_landings,
    "contact_sessions": revised.start_contact_sessions,
    "reports": revised.start_report_dedup,
    "closed_minutes": watermarked.start_closed_minutes,
    "recent_reports": watermarked.start_recent_report_dedup,
}


class UsageError(ValueError):
    """Raised when a command-line argument is not valid for the selected job."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name:35}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.execute(build_session(f"skytally {options.command}"), options)
    except UsageError as error:
        parser.error(str(error))
    except (TargetUnreachable, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    return 0


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    job_kwargs = _parse_job_parameters([job], options.set)
    job_writes_output = "output" in inspect.signature(job).parameters
    if job_writes_output:
        job_kwargs["output"] = options.output
    result_df = job(spark, options.data, **job_kwargs)
    if options.output and not job_writes_output:
        table = open_store(spark, options.output).table(options.job)
        log.info("wrote %d rows to %s", table.replace(result_df), table.name)
    else:
        result_df.show(options.rows, truncate=False)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    store = open_store(spark, options.data)
    for name in options.table or filter(store.has, TABLES):
        table = store.written_table(name) if isinstance(store, FolderStore) else None
        df = (
            table.read(with_labels=True)
            if isinstance(table, AppendTable)
            else store.read(name)
        )
        df.createOrReplaceTempView(name)
    spark.sql(options.statement, args=dict(options.set)).show(
        options.rows, truncate=False
    )


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    sources = dict(options.endpoints)
    loads.run_endpoints(
        sources,
        lambda name: stream_messages(spark, sources[name], dict(options.source_option)),
        open_store(spark, options.output),
        _build_stream_settings(options),
        **_parse_job_parameters(
            [endpoint.start for endpoint in loads.ENDPOINTS.values()], options.set
        ),
    )


def _live(spark: SparkSession, options: argparse.Namespace) -> None:
    start_job = STREAMING_TABLES[options.table]
    input_param, *other_params = inspect.signature(start_job).parameters
    job_kwargs = _parse_job_parameters([start_job], options.set)
    for name in TABLES.keys() & other_params:
        job_kwargs[name] = read_table(spark, options.data or options.output, name)
    stream_df = stream_messages(spark, options.source, dict(options.source_option))
    stream_df = decode_positions(stream_df) if input_param == "positions" else stream_df
    rewrites_partitions = inspect.getmodule(start_job) in (alerts, revised, upserts)
    store = (open_folder if rewrites_partitions else open_store)(spark, options.output)
    await_all(
        [start_job(stream_df, store, _build_stream_settings(options), **job_kwargs)]
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    store = open_folder(spark, options.data)
    for name in options.tables:
        if (table := store.written_table(name)) is None:
            raise FileNotFoundError(f"no job has written {name} in {options.data}")
        if isinstance(table, AppendTable):
            # Deduplicate only positions. Duplicates matter elsewhere: the dashboard counts every airport poll.
            upkeep.compact_closed_partitions(table, drop_repeats=name == "positions")
        for path in table.unused_paths():
            print(path)


def _build_stream_settings(options: argparse.Namespace) -> StreamSettings:
    return StreamSettings(options.checkpoint, options.trigger, options.catch_up)


def _parse_job_parameters(
    jobs: Sequence[Callable], overrides: list[tuple[str, str]]
) -> dict:
    """Convert overrides to job keyword arguments, passing string parameters through and parsing the rest as JSON."""
    all_params = (
        param for job in jobs for param in inspect.signature(job).parameters.values()
    )
    optional_params = {
        param.name: param for param in all_params if param.default is not param.empty
    }
    job_kwargs = {}
    for name, text in overrides:
        if name not in optional_params:
            raise UsageError(
                f"there is no parameter {name!r}; the job takes: {', '.join(optional_params) or 'none'}"
            )
        try:
            job_kwargs[name] = (
                text
                if optional_params[name].annotation.startswith("str")
                else json.loads(text)
            )
        except json.JSONDecodeError:
            raise UsageError(
                f"{name} must be {optional_params[name].annotation}, not {text!r}"
            ) from None
    return job_kwargs


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "skytally", description=__doc__, formatter_class=argparse.RawTextHelpFormatter
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    key_value_kwargs = {
        "type": _pair,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }

    query_parser = argparse.ArgumentParser(add_help=False)
    query_parser.add_argument(
        "--data", required=True, metavar="STORE", help="where the tables are"
    )
    query_parser.add_argument(
        "--set", help="a parameter of the job or statement", **key_value_kwargs
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    stream_parser = argparse.ArgumentParser(add_help=False)
    stream_parser.add_argument(
        "--output", required=True, metavar="STORE", help="where the tables go"
    )
    stream_parser.add_argument(
        "--checkpoint", required=True, metavar="FOLDER", help="where progress is kept"
    )
    stream_parser.add_argument(
        "--trigger",
        type=float,
        default=StreamSettings.trigger_seconds,
        metavar="SECONDS",
    )
    stream_parser.add_argument(
        "--catch-up", action="store_true", help="work off what has arrived, then end"
    )
    stream_parser.add_argument(
        "--source-option",
        help="an option for Spark's stream reader",
        **key_value_kwargs,
    )

    subparsers.add_parser("list", help="list the named jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[query_parser], help="run a named job"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument("--output", metavar="STORE", help="where the result goes")
    run_parser.set_defaults(execute=_run)

    sql_parser = subparsers.add_parser(
        "sql", parents=[query_parser], help="run Spark SQL, with :NAME for parameters"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--table",
        action="append",
        help="a table to offer in place of the standard ones",
    )
    sql_parser.set_defaults(execute=_sql)

    load_parser = subparsers.add_parser(
        "load", parents=[stream_parser], help="run the load jobs of some endpoints"
    )
    load_parser.add_argument(
        "endpoints",
        type=_pair,
        nargs="+",
        metavar="ENDPOINT=SOURCE",
        help=" or ".join(loads.ENDPOINTS),
    )
    load_parser.add_argument(
        "--set",
        help="batch_clock, table, airports_table or runways_table",
        **key_value_kwargs,
    )
    load_parser.set_defaults(execute=_load)

    live_parser = subparsers.add_parser(
        "live", parents=[stream_parser], help="keep a live table up to date"
    )
    live_parser.add_argument("table", choices=STREAMING_TABLES)
    live_parser.add_argument("--source", required=True)
    live_parser.add_argument(
        "--data",
        metavar="STORE",
        help="where the tables to join are, if not in the output",
    )
    live_parser.add_argument("--set", help="a parameter of the job", **key_value_kwargs)
    live_parser.set_defaults(execute=_live)

    compact_parser = subparsers.add_parser(
        "compact",
        help="merge the small files of tables and list what they no longer use",
    )
    compact_parser.add_argument(
        "tables", nargs="*", default=["positions"], metavar="TABLE"
    )
    compact_parser.add_argument("--data", required=True, metavar="FOLDER")
    compact_parser.set_defaults(execute=_compact)
    return parser
