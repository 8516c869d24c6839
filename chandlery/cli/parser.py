"""Parsing the command line and running the chosen command."""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.errors import AnalysisException

from chandlery.cli import commands
from chandlery.cli.config import Config
from chandlery.cli.context import Context
from chandlery.cli.reports import REPORTS
from chandlery.intervals import INTERVALS, parse_interval
from chandlery.jobs.candles import InstrumentNotFound
from chandlery.jobs.maintenance import upgrade_schema
from chandlery.plans.window import LoadWindow, utc_now
from chandlery.runtime import build_session
from chandlery.sources.landing import FORMATS
from chandlery.store import Store, layout


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Returns 0, or 1 after a message if the request makes no sense."""
    args = build_parser().parse_args(argv)
    try:
        _run(args)
    except (
        ValueError,
        FileNotFoundError,
        InstrumentNotFound,
        AnalysisException,
    ) as error:
        print(f"chandlery: {error}", file=sys.stderr)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """The parser of all commands and their options."""
    parser = ArgumentParser(
        prog="chandlery", description="Load, maintain and analyse a market-data store."
    )
    parser.add_argument("-c", "--config", help="a TOML file of settings")
    parser.add_argument("--store", help="the folder of the store")
    parser.add_argument(
        "--database", help="the name of the store in Spark SQL (default: market)"
    )
    parser.add_argument("--landing", help="the folder in which feeds land")
    parser.add_argument("--start-date", help="load history from this day, YYYY-MM-DD")
    parser.add_argument(
        "--now",
        type=_utc_time,
        help="act as if it were this time (default: the current time)",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine with so many cores",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *options: Callable[[ArgumentParser], None], migrates: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run, migrates=migrates)
        for add_options in options:
            add_options(subparser)
        return subparser

    command(commands.migrate, migrates=False)
    importable = [*layout.CORE_TABLES, "legacy_instruments"]
    command(commands.import_tables).add_argument(
        "tables", nargs="+", choices=importable
    )
    command(commands.bootstrap, _selection_options, migrates=False)
    command(commands.daily_refresh, migrates=False)

    catalogue = command(commands.load_instruments)
    catalogue.add_argument(
        "--include-halted",
        action="store_true",
        help="also save instruments that are not trading",
    )
    catalogue.add_argument(
        "--enable-tradable",
        action="store_true",
        help="start new, tradable instruments enabled",
    )
    command(commands.enable, _selection_options)
    command(commands.disable, _selection_options)
    most_traded = command(commands.enable_most_traded)
    most_traded.add_argument("--count", type=int, default=20)
    most_traded.add_argument("--days", type=int, default=30)

    candles = command(commands.load_candles, _output_options)
    candles.add_argument(
        "-i",
        "--interval",
        nargs="+",
        required=True,
        choices=[known.text for known in INTERVALS],
    )
    candles.add_argument(
        "-f", "--figi", help="load only this instrument, enabled or not"
    )
    candles.add_argument(
        "--log", action="store_true", help="add the run to the table load_log"
    )
    command(commands.load_archives, _zip_option)
    command(commands.load_dividends)
    command(commands.merge_candles)
    command(commands.merge_dividends)
    command(commands.backfill_gaps)
    command(commands.retry_rejected, _output_options)
    command(commands.repair_candles, _output_options)
    refresh = command(commands.refresh_bars)
    refresh.add_argument(
        "--without-feed",
        action="store_true",
        help="only follow what other jobs have stored",
    )
    for derive in (refresh, command(commands.rebuild_bars)):
        derive.add_argument("-i", "--interval", type=parse_interval, default="1day")

    stream = command(commands.stream, _zip_option)
    stream.add_argument("name", choices=commands.STREAMS)
    stream.add_argument(
        "--every",
        help="keep running and look for files this often, such as '2 minutes'",
    )
    stream.add_argument("--files-per-batch", type=int)

    command(commands.delete_instruments)
    command(commands.rename_instruments, _output_options)
    command(commands.check_integrity, _output_options)
    command(commands.retain).add_argument("--years", type=int, default=5)
    command(commands.archive).add_argument("--before", type=_utc_time, required=True)
    command(commands.year_end).add_argument("--years", type=int, default=5)
    command(commands.compact).add_argument("--file-mb", type=int, default=128)

    command(commands.report, _output_options, migrates=False).add_argument(
        "name", choices=REPORTS
    )
    command(commands.search_isin, _output_options, migrates=False).add_argument(
        "fragment"
    )
    command(commands.sql, _output_options, migrates=False).add_argument("query")
    return parser


def _run(args: Namespace) -> None:
    config = Config.load(
        args.config, store=args.store, database=args.database, landing=args.landing
    )
    now = args.now or utc_now()
    if args.start_date is None:
        window = LoadWindow.configured(config.start_date, now)
    else:
        window = LoadWindow.since(args.start_date, now)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("chandlery").setLevel(config.log_level.upper())

    store = Store.open(build_session(args.local), config.store, config.database)
    if args.migrates:
        upgrade_schema(store)
    args.run(Context(config, store, window), args)


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _selection_options(parser: ArgumentParser) -> None:
    for listed in ("tickers", "figis", "isins"):
        parser.add_argument(f"--{listed}", nargs="+")
    parser.add_argument(
        "--type", dest="instrument_type", choices=["share", "bond", "etf"]
    )
    parser.add_argument("--currency")
    parser.add_argument("--name-contains", metavar="TEXT")
    parser.add_argument("--ticker-range", nargs=2, metavar=("FIRST", "LAST"))
    parser.add_argument("--shortable", action="store_const", const=True)
    parser.add_argument("--ipo-since", type=date.fromisoformat, metavar="DATE")
    parser.add_argument("--all", action="store_true", help="no criterion at all")


def _zip_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--zip-folder",
        help="read FIGI_YYYY.zip files from here instead of the candle_archives feed",
    )


def _output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show (default: 50)"
    )
    parser.add_argument(
        "--output", help="write all rows to this new folder instead of showing some"
    )
    parser.add_argument("--output-format", choices=[*FORMATS, "csv"], default="parquet")
