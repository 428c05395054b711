"""Run a job or a report from the command line. Each command's options are its function's parameters."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import SparkSession

from postroom.jobs import (
    archive,
    daily,
    downloads,
    exchange,
    receiving,
    relaying,
    repair,
    sending,
    traffic,
)
from postroom.plans.catalog import REPORTS
from postroom.scratch import workspace
from postroom.session import build_session
from postroom.sources.tables import Table
from postroom.streaming import ingest, monitoring
from postroom.streaming import receiving as receiving_streams
from postroom.streaming import relaying as relaying_streams
from postroom.streaming import sending as sending_streams
from postroom.streaming.runner import Pace


def report(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str,
    at: datetime | None = None,
) -> None:
    """Run a report or model on a directory of input tables and write the result table under the output directory.

    ``at`` is the snapshot timestamp, or the start of the day to forecast.
    """
    result = (
        REPORTS[name](spark, data_dir, at) if at else REPORTS[name](spark, data_dir)
    )
    Table(spark, f"{output}/{name}").replace(result)


COMMANDS = (
    sending.send_requests,
    sending.send_folder,
    relaying.replay,
    relaying.deliver_to_inboxes,
    relaying.trace_deliveries,
    relaying.resend_lost,
    repair.repair_statuses,
    repair.compact_log,
    daily.relay_one_date,
    daily.relay_daily,
    receiving.poll,
    receiving.listen,
    receiving.recover_files,
    receiving.recover_unheard,
    downloads.update_folders,
    downloads.keep_versions,
    exchange.run_exchange,
    archive.ingest_lines,
    archive.decode_log,
    archive.quarantine_malformed,
    archive.write_audit_trail,
    archive.extract_files,
    archive.store_files_once,
    traffic.update_hourly_traffic,
    traffic.sketch_active_users,
    sending_streams.run_sender,
    relaying_streams.run_relays,
    relaying_streams.run_relays_and_inboxes,
    relaying_streams.run_relays_as_collected,
    relaying_streams.run_recipient_buffers,
    relaying_streams.run_presence,
    relaying_streams.run_overdue_alerts,
    receiving_streams.run_listeners,
    receiving_streams.run_download_folders,
    receiving_streams.run_recent_dedup,
    ingest.run_log_ingest,
    monitoring.run_heartbeat_sessions,
    monitoring.run_traffic_windows,
    monitoring.run_replication_check,
    monitoring.finish_replication_check,
    report,
)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc)


_OPTION_TYPES = {
    str: {},
    str | None: {},
    int: {"type": int},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    datetime | None: {"type": _moment, "metavar": "ISO_TIME"},
    timedelta: {"type": _seconds, "metavar": "SECONDS"},
}


def _add_options(parser: argparse.ArgumentParser, command: Callable) -> None:
    for parameter in list(inspect.signature(command).parameters.values())[1:]:
        flag = "--" + parameter.name.replace("_", "-")
        if parameter.annotation is Pace:
            parser.add_argument(
                "--every",
                help="keep running and look for files this often, such as '1 minute'",
            )
            parser.add_argument("--files-per-batch", type=int)
        elif command is report and parameter.name == "name":
            parser.add_argument("name", choices=sorted(REPORTS))
        else:
            required = parameter.default is parameter.empty
            type_kwargs = _OPTION_TYPES[parameter.annotation]
            parser.add_argument(
                flag, required=required, default=parameter.default, **type_kwargs
            )


def parse(argv: Sequence[str] | None = None) -> Callable[[SparkSession], None]:
    """Parse command-line arguments and return a function that runs the command in a Spark session."""
    parser = argparse.ArgumentParser(prog="postroom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        docstring = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(command=command)
        _add_options(subparser, command)

    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    if "every" in options:
        options["pace"] = Pace(options.pop("every"), options.pop("files_per_batch"))

    def run(spark: SparkSession) -> None:
        with workspace(spark):
            command(spark, **options)

    return run


if __name__ == "__main__":
    parse()(build_session())
