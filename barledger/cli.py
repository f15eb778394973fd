"""Command-line interface: `python -m barledger COMMAND --landing FOLDER --store FOLDER`."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import datetime

from barledger.jobs import bar_log, csv_exchange, history, intake, partitioned
from barledger.jobs.reports import RunReport
from barledger.queries import catalogue
from barledger.session import build_session
from barledger.sources.answer_files import READERS
from barledger.sources.history_csv import HeaderError, read_csv
from barledger.sources.landing import Landing
from barledger.storage.store import Store
from barledger.streaming import bars, monitoring
from barledger.streaming.follow import TriggerConfig

STREAMS = {
    "history": bars.stream_history,
    "fetch-accounts": bars.stream_fetch_accounts,
    "payload-bars": bars.stream_payload_bars,
    "latest-bars": bars.stream_latest_bars,
    "daily-bars": bars.stream_daily_bars,
    "feed-health": monitoring.stream_feed_health,
    "silence-alerts": monitoring.stream_silence_alerts,
}

_FOLDER_HELP = {
    "landing": "folder with the landed tables",
    "store": "folder for the results",
}
_HANDLED_ERRORS = (
    FileNotFoundError,
    HeaderError,
    history.BrokenHistoryError,
    bar_log.RollbackError,
)
_TYPE_PARSERS = {datetime: datetime.fromisoformat, bool: json.loads, int: int, str: str}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return exit code 1 if an input is missing or invalid, or a seed has no bars."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("barledger").setLevel(logging.INFO)
    spark = build_session(f"barledger {args.command}")
    if "landing" in args:
        args.landing = Landing(spark, args.landing, args.first_run, args.last_run)
    if "store" in args:
        args.store = Store(spark, args.store)
    try:
        result = args.run(args)
    except _HANDLED_ERRORS as error:
        print(error, file=sys.stderr)
        return 1
    if isinstance(result, RunReport):
        counts = {
            name: value for name, value in asdict(result).items() if value is not None
        }
        print(json.dumps(counts))
        return int(args.command == "seed" and not result.written)
    return 0


def _seed(args):
    """Seed the history from the initial runs."""
    return history.seed(args.landing, args.store)


def _hourly(args):
    """Merge new fetches from hourly runs into the sorted history."""
    return history.update_hourly(args.landing, args.store)


def _repair(args):
    """Merge new fetches from repair runs into the sorted history."""
    return history.repair(args.landing, args.store, args.strict, args.complete_only)


def _merge(args):
    """Merge new fetches from hourly and repair runs, and refresh the CSV."""
    return history.merge_landed(args.landing, args.store, csv=True)


def _wide_repair(args):
    """Repair the sorted history from multi-ticker frames."""
    report, _ = history.repair_from_wide_frames(args.landing, args.store)
    return report


def _replay(args):
    """Apply new fetches from seed, hourly and repair runs, in order."""
    return history.replay(args.landing, args.store)


def _partition(args):
    """Load the sorted history into the partitioned history."""
    history_df = history.current_lines(args.landing, args.store)
    partitioned.load_partitions(history_df, args.store, args.keep_incomplete)


def _upsert(args):
    """Upsert hourly runs into the affected partitions."""
    report, _ = partitioned.upsert_hourly(args.landing, args.store, args.with_repairs)
    return _refresh_csv(report, args)


def _repair_partitions(args):
    """Upsert repair runs into the affected partitions; recovered bars take precedence."""
    report, _ = partitioned.repair_partitions(args.landing, args.store)
    return _refresh_csv(report, args)


def _refresh_csv(report: RunReport, args) -> RunReport:
    if args.csv and report.written:
        csv_exchange.publish_csv(args.store.bars.read(), args.store)
    return report


def _refresh_weekly(args):
    """Refresh the weekly bars in the partitioned history."""
    partitioned.refresh_weekly(args.store)


def _append_log(args):
    """Append the accepted bars to the bar log."""
    bar_log.append_to_log(args.landing, args.store)


def _compact_log(args):
    """Compact the bar log's files and drop superseded deliveries up to a horizon."""
    bar_log.compact_log(args.store, args.horizon)


def _rebuild(args):
    """Rebuild the partitioned history from the bar log."""
    bar_log.rebuild_history(args.store.bar_log.read(), args.store)


def _rollback(args):
    """Roll back runs from the rebuilt history."""
    runs_df = args.store.spark.createDataFrame(
        [(run_id,) for run_id in args.runs], "run_id BIGINT"
    )
    bar_log.roll_back(args.store.bar_log.read(), runs_df, args.store)


def _compact_versions(args):
    """Compact the bar log into the version table."""
    bar_log.compact_versions(args.store.bar_log.read(), args.store)


def _quarantine(args):
    """Quarantine rejected bars and payloads with their rejection reasons."""
    intake.quarantine_bars(args.landing, args.store)
    intake.quarantine_payloads(args.landing, args.store)


def _land(args):
    """Append saved vendor response files to the landing zone."""
    intake.land_response_files(args.path, args.table, args.landing)


def _land_csv(args):
    """Load an existing CSV history into the landing zone as the baseline for merges."""
    csv_exchange.land_csv(read_csv(args.landing.spark, args.path), args.landing)


def _import_csv(args):
    """Load a CSV history into the partitioned history."""
    csv_exchange.import_csv(read_csv(args.store.spark, args.path), args.store)


def _export_csv(args):
    """Export a stored history as sorted CSV files and print the output folder."""
    table = args.store.bars if args.partitioned else args.store.history
    print(
        csv_exchange.export_csv(
            table.read(), args.store, follows_history=not args.partitioned
        )
    )


def _stream(args):
    """Run a streaming query that updates a table as extracts land."""
    trigger = TriggerConfig(args.files_per_batch, args.every)
    STREAMS[args.name](args.landing, args.store, trigger).awaitTermination()


def _query(args):
    """Run a predefined query; show the first rows or write the full result as Parquet."""
    query = catalogue()[args.name]
    parameters = inspect.signature(query).parameters
    settings = dict(setting.split("=", 1) for setting in args.set)
    kwargs = {
        name: _TYPE_PARSERS[parameters[name].annotation](text)
        for name, text in settings.items()
    }
    result_df = query(build_session(), args.folder, **kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


def _list_unused(args):
    """List folders that no current version references."""
    for folder in args.store.unused_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barledger", description="Keep a history of price bars."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *folders: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for folder in folders:
            command.add_argument(
                f"--{folder}", required=True, help=_FOLDER_HELP[folder]
            )
        if "landing" in folders:
            command.add_argument("--first-run", type=int, help="leave out earlier runs")
            command.add_argument("--last-run", type=int, help="leave out later runs")
        return command

    add_command("seed", _seed, "landing", "store")
    add_command("hourly", _hourly, "landing", "store")
    repair = add_command("repair", _repair, "landing", "store")
    repair.add_argument(
        "--strict", action="store_true", help="stop on a broken history time"
    )
    repair.add_argument(
        "--complete-only", action="store_true", help="keep incomplete bars out"
    )
    add_command("merge", _merge, "landing", "store")
    add_command("wide-repair", _wide_repair, "landing", "store")
    add_command("replay", _replay, "landing", "store")

    partition = add_command("partition", _partition, "landing", "store")
    partition.add_argument(
        "--keep-incomplete", action="store_true", help="as a repair would"
    )
    upsert = add_command("upsert", _upsert, "landing", "store")
    upsert.add_argument(
        "--with-repairs", action="store_true", help="take repair runs too"
    )
    for merge in (
        upsert,
        add_command("repair-partitions", _repair_partitions, "landing", "store"),
    ):
        merge.add_argument(
            "--csv", action="store_true", help="export the whole table afterwards"
        )
    add_command("refresh-weekly", _refresh_weekly, "store")

    add_command("log", _append_log, "landing", "store")
    compact = add_command("compact-log", _compact_log, "store")
    compact.add_argument(
        "horizon", type=datetime.fromisoformat, help="a landing time in UTC"
    )
    add_command("rebuild", _rebuild, "store")
    add_command("rollback", _rollback, "store").add_argument(
        "runs", type=int, nargs="+"
    )
    add_command("versions", _compact_versions, "store")
    add_command("quarantine", _quarantine, "landing", "store")

    land = add_command("land", _land, "landing")
    land.add_argument("table", choices=READERS)
    land.add_argument("path")
    add_command("land-csv", _land_csv, "landing").add_argument("path")
    add_command("import-csv", _import_csv, "store").add_argument("path")
    export = add_command("export-csv", _export_csv, "store")
    export.add_argument(
        "--partitioned", action="store_true", help="instead of the sorted history"
    )

    stream = add_command("stream", _stream, "landing", "store")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--files-per-batch", type=int, default=TriggerConfig.files_per_batch
    )
    stream.add_argument(
        "--every", help='keep running and look for files, as in "1 minute"'
    )

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=sorted(catalogue()), metavar="NAME", help="%(choices)s"
    )
    query.add_argument("folder", help=_FOLDER_HELP["landing"])
    query.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")
    query.add_argument("--output", help="a folder that does not exist yet")

    add_command("unused", _list_unused, "store")
    return parser
