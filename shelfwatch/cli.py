"""Command-line interface. Jobs read from a data folder and persist state under `--home`."""

import argparse
import tomllib
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfwatch.alerts.digest import Mail
from shelfwatch.pages.shops import ALL_PLATFORMS, BUILT_IN, Runway
from shelfwatch.plans.load_and_alert import load_and_alert
from shelfwatch.plans.monitor import RUNS_PER_PASS, Monitor
from shelfwatch.registry import PACKAGES, all_queries, package_queries
from shelfwatch.session import build_session
from shelfwatch.sources.files import write_new_table, staging
from shelfwatch.sources.page_folder import import_page_folder
from shelfwatch.sources.tables import STORE_TABLES, read_store, read_table, stream_table
from shelfwatch.store.base import Store
from shelfwatch.store.database import DatabaseStore
from shelfwatch.store.folder import FolderStore
from shelfwatch.store.legacy import LegacyStore
from shelfwatch.store.loading import load
from shelfwatch.store.migration import migrate
from shelfwatch.store.named import CatalogStore
from shelfwatch.store.rollback import roll_back_run
from shelfwatch.store.views import get_sku_history
from shelfwatch.streaming.alerts import BargainAlerts, ChangeAlerts
from shelfwatch.streaming.fetch_patterns import PollingBursts, SilentTargets
from shelfwatch.streaming.figures import BrandPulse, CaptureHealth, FreshestState
from shelfwatch.streaming.price_gaps import PriceGaps
from shelfwatch.watching.lists import watch_lists_from_toml

STREAM_JOBS = {
    "change_alerts": ChangeAlerts,
    "bargain_alerts": BargainAlerts,
    "cross_platform_gaps": PriceGaps,
    "freshest_state": FreshestState,
    "brand_pulse": BrandPulse,
    "capture_health": CaptureHealth,
    "polling_bursts": PollingBursts,
    "silent_targets": SilentTargets,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.command(args)


def _run(args: argparse.Namespace) -> None:
    """Process one monitor run and show its alerts."""
    spark = build_session()
    _build_monitor(spark, args).run(
        args.run_id, args.platform, *_read_run_inputs(spark, args)
    ).show()


def _catch_up(args: argparse.Namespace) -> None:
    """Process all unfinished runs and show a report of the latest ones."""
    spark = build_session()
    report = _build_monitor(spark, args).catch_up(*_read_run_inputs(spark, args))
    report.orderBy("run_id", ascending=False).show()


def _follow(args: argparse.Namespace) -> None:
    """Process runs as their capture files arrive."""
    spark = build_session()
    captures = _read_stream(spark, args, "page_captures")
    readers = (
        partial(read_table, spark, args.data, n)
        for n in ("page_captures", "monitor_runs")
    )
    _run_stream_writer(_build_monitor(spark, args).follow(captures, *readers), args)


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job to update its output table, then show the first rows."""
    spark = build_session()
    job_cls = STREAM_JOBS[args.job]
    job = job_cls.over(spark, args.data, f"{args.home}/streams/{args.job}")
    _run_stream_writer(job.writer(_read_stream(spark, args, job_cls.source)), args)
    job.result().show()


def _load(args: argparse.Namespace) -> None:
    """Load validated observations into the store."""
    spark = build_session()
    store = _store(spark, args)
    store.create()
    load(store, read_table(spark, args.data, "sku_observations")).groupBy(
        "run_id"
    ).count().show()


def _load_and_alert(args: argparse.Namespace) -> None:
    """Load validated observations run by run, and write each run's digests."""
    spark = build_session()
    store = _store(spark, args)
    observations = read_table(spark, args.data, "sku_observations")
    store.create()
    mail = Mail(args.subject, args.address)
    outcomes = load_and_alert(store, observations, f"{args.home}/loads", mail)
    outcomes.groupBy("run_id", "alerted").count().show()


def _history(args: argparse.Namespace) -> None:
    """Show the latest snapshots of the given SKUs, or write their full history."""
    spark = build_session()
    with staging(spark):
        history = get_sku_history(_store(spark, args).tables(), args.specs_ids)
        _output_result(history.orderBy("status_id", ascending=False), args)


def _migrate(args: argparse.Namespace) -> None:
    """Migrate a data folder's store tables into an empty store, inferring their run IDs."""
    spark = build_session()
    runs = read_table(spark, args.data, "monitor_runs")
    migrate(_store(spark, args), read_store(spark, args.data), runs).orderBy(
        "run_id"
    ).show()


def _rollback(args: argparse.Namespace) -> None:
    """Copy the store to a new home folder excluding one run, and write the affected alerts."""
    spark = build_session()
    with staging(spark):
        target_store = FolderStore(spark, f"{args.new_home}/store")
        changes = roll_back_run(_store(spark, args).tables(), args.run_id, target_store)
        write_new_table(changes, f"{args.new_home}/changed_alerts").groupBy(
            "action"
        ).count().show()


def _export(args: argparse.Namespace) -> None:
    """Export the store's four tables to a new data folder that the queries can read."""
    for name, df in zip(STORE_TABLES, _store(build_session(), args).tables()):
        write_new_table(df, f"{args.output}/{name}.parquet")


def _import_pages(args: argparse.Namespace) -> None:
    """Import a folder of fetched HTML files into the page captures table."""
    import_page_folder(
        build_session(), args.folder, f"{args.data}/page_captures.parquet"
    )


def _query(args: argparse.Namespace) -> None:
    """Run one query, and show its first rows or write the full result."""
    spark = build_session()
    with staging(spark):
        _output_result(all_queries()[args.name](spark, args.data), args)


def _list(_: argparse.Namespace) -> None:
    """List the available queries."""
    for package in PACKAGES:
        print(package)
        for name, query in package_queries(package).items():
            print(f"  {name:28}{query.__doc__.splitlines()[0]}")


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        write_new_table(result, args.output)
    else:
        result.show()


def _read_stream(
    spark: SparkSession, args: argparse.Namespace, table: str
) -> DataFrame:
    options = (
        {"maxFilesPerTrigger": args.files_per_batch} if args.files_per_batch else {}
    )
    return stream_table(spark, args.data, table, **options)


def _store(spark: SparkSession, args: argparse.Namespace) -> Store:
    if args.database:
        settings = tomllib.loads(args.database.read_text(encoding="utf-8"))
        if settings.pop("legacy", False):
            return LegacyStore(spark, folder=f"{args.home}/stored_runs", **settings)
        return DatabaseStore(spark, **settings)
    if args.namespace:
        return CatalogStore(spark, f"{args.home}/store", args.namespace)
    base_tables = read_store(spark, args.start_from) if args.start_from else None
    return FolderStore(spark, f"{args.home}/store", base_tables)


def _build_monitor(spark: SparkSession, args: argparse.Namespace) -> Monitor:
    shops = BUILT_IN.register(Runway(args.runway_url_prefix))
    mail = Mail(args.subject, args.address)
    return Monitor(
        _store(spark, args), f"{args.home}/monitor", shops, mail, args.runs_per_pass
    )


def _read_run_inputs(spark: SparkSession, args: argparse.Namespace) -> list[DataFrame]:
    if args.watch_file:
        watch_lists = watch_lists_from_toml(
            spark, args.watch_file.read_text(encoding="utf-8")
        )
    else:
        watch_lists = read_table(spark, args.data, "watch_lists")
    return [
        watch_lists,
        *(read_table(spark, args.data, n) for n in ("page_captures", "monitor_runs")),
    ]


def _run_stream_writer(writer: DataStreamWriter, args: argparse.Namespace) -> None:
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    writer.trigger(**trigger).start().awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    data, home, store, mail, watch = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    data.add_argument("--data", required=True, help="folder with the input tables")
    home.add_argument(
        "--home", required=True, help="folder for the store, results and progress"
    )
    backend = store.add_mutually_exclusive_group()
    backend.add_argument(
        "--start-from", help="data folder whose stored tables the store extends"
    )
    backend.add_argument(
        "--database", type=Path, help="TOML file with JDBC settings for the store"
    )
    backend.add_argument(
        "--namespace", help="catalog database in which SQL finds the store"
    )
    mail.add_argument(
        "--subject", default=Mail().subject, help="subject of the digests"
    )
    mail.add_argument(
        "--address", default=Mail().address, help="their sender and recipient"
    )
    monitor = argparse.ArgumentParser(add_help=False, parents=[mail])
    monitor.add_argument(
        "--runway-url-prefix",
        default=Runway().url_prefix,
        help="what precedes an item id",
    )
    monitor.add_argument(
        "--runs-per-pass",
        type=int,
        default=RUNS_PER_PASS,
        help="waiting runs to take together",
    )
    watch.add_argument(
        "--watch-file", type=Path, help="TOML file to use as the watch lists"
    )

    parser = argparse.ArgumentParser(prog="shelfwatch", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Callable, *parents: argparse.ArgumentParser):
        subparser = commands.add_parser(name, help=command.__doc__, parents=parents)
        subparser.set_defaults(command=command)
        return subparser

    run = add_command("run", _run, data, home, store, monitor, watch)
    run.add_argument("--run-id", type=int, required=True)
    run.add_argument(
        "--platform", choices=[*BUILT_IN.names, ALL_PLATFORMS], required=True
    )
    add_command("catch-up", _catch_up, data, home, store, monitor, watch)
    follow = add_command("follow", _follow, data, home, store, monitor)
    stream = add_command("stream", _stream, data, home)
    stream.add_argument("job", choices=STREAM_JOBS)
    for streaming in (follow, stream):
        streaming.add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )
        streaming.add_argument(
            "--files-per-batch", type=int, help="most files to take at once"
        )
    add_command("load", _load, data, home, store)
    add_command("load-and-alert", _load_and_alert, data, home, store, mail)
    history = add_command("history", _history, home, store)
    history.add_argument("specs_ids", type=int, nargs="*", metavar="SKU_ID")
    history.add_argument("--output", help="new folder for the history as Parquet")
    add_command("migrate", _migrate, data, home, store)
    rollback = add_command("rollback", _rollback, home, store)
    rollback.add_argument("--run-id", type=int, required=True)
    rollback.add_argument(
        "--new-home", required=True, help="folder for the store without the run"
    )
    add_command("export", _export, home, store).add_argument("--output", required=True)
    add_command("import-pages", _import_pages, data).add_argument("folder")
    query = add_command("query", _query, data)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument("--output", help="new folder for the result as Parquet")
    add_command("list", _list)
    return parser
