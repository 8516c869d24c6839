"""CLI command handlers, one per subcommand. Each docstring is used as the command's help text."""

from argparse import Namespace
from dataclasses import fields
from datetime import timedelta

from pyspark.sql import DataFrame

from chandlery.cli.context import Context
from chandlery.cli.reports import REPORTS
from chandlery.jobs import (
    archives,
    bars,
    candles,
    dividends,
    edits,
    instruments,
    integrity,
    maintenance,
    repairs,
    workflows,
)
from chandlery.operators import universe
from chandlery.operators.universe import Selection
from chandlery.sources.landing import read_zip_folder
from chandlery.streaming import ingest, monitors

# Stream name -> (start function, source feed, whether the function takes `now`).
STREAMS = {
    "candles": (ingest.stream_candles, "candle_feed", True),
    "dividends": (ingest.stream_dividends, "dividend_feed", True),
    "archives": (ingest.stream_archives, "candle_archives", True),
    "hourly-bars": (monitors.stream_hourly_bars, "candle_feed", False),
    "freshness": (monitors.stream_marks, "candle_feed", True),
    "sessions": (monitors.stream_sessions, "candle_feed", False),
}


def migrate(c: Context, _: Namespace) -> None:
    """Create missing store objects, upgrade legacy tables and deduplicate dividends."""
    maintenance.migrate(c.store)
    print(f"the store in {c.store.location} is up to date")


def import_tables(c: Context, args: Namespace) -> None:
    """Import tables that another system exported to the landing folder."""
    c.store.import_tables(
        {name.removeprefix("legacy_"): c.landing.read(name) for name in args.tables}
    )
    maintenance.migrate(c.store)


def load_instruments(c: Context, args: Namespace) -> None:
    """Load the share, bond and ETF catalogues."""
    options = {
        "include_halted": args.include_halted,
        "enable_tradable": args.enable_tradable,
    }
    instruments.load_instruments(c.store, c.landing.catalogue(), c.now, **options)


def enable(c: Context, args: Namespace) -> None:
    """Enable the normally trading instruments that meet all the given criteria."""
    instruments.enable(c.store, _build_selection(args))


def disable(c: Context, args: Namespace) -> None:
    """Disable loading for instruments that match all the given criteria. Existing history is retained."""
    instruments.disable(c.store, _build_selection(args))


def enable_most_traded(c: Context, args: Namespace) -> None:
    """Enable the instruments with the highest recent trading volume."""
    recent_candles = c.store.read_candles(since=c.now - timedelta(days=args.days))
    instruments.enable_most_traded(
        c.store, recent_candles, c.now, args.days, args.count
    )


def load_candles(c: Context, args: Namespace) -> None:
    """Incrementally load candles for all enabled instruments, or a single FIGI, and show a load summary."""
    load = candles.load_on_request(
        c.store, c.landing.catalogue, c.candle_feed, args.interval, c.window, args.figi
    )
    if args.log:
        load.add_to_log(c.now)
    _write_output(load.progress().orderBy("figi", "interval_type"), args)


def load_archives(c: Context, args: Namespace) -> None:
    """Backfill minute candles for enabled instruments from yearly archives."""
    archives_df = (
        read_zip_folder(c.store.spark, args.zip_folder)
        if args.zip_folder
        else c.landing.read("candle_archives")
    )
    archives.load_archives(c.store, archives_df, c.window.start.year, c.now)


def load_dividends(c: Context, _: Namespace) -> None:
    """Incrementally load dividends for each enabled share since its last stored payment."""
    dividends.load_dividends(c.store, c.landing.read("dividend_feed"), c.window)


def merge_candles(c: Context, _: Namespace) -> None:
    """Upsert the full candle feed, applying corrections regardless of age."""
    candles.upsert_candles(c.store, c.candle_feed, c.now)


def merge_dividends(c: Context, _: Namespace) -> None:
    """Upsert the full dividend feed, including revised and announced payments."""
    dividends.upsert_dividends(c.store, c.landing.read("dividend_feed"), c.now)


def backfill_gaps(c: Context, _: Namespace) -> None:
    """Backfill gaps in daily candle history from the feed."""
    candles.backfill_gaps(c.store, c.candle_feed, c.now)


def retry_rejected(c: Context, args: Namespace) -> None:
    """Load quarantined candles that are now valid, for example after a catalogue refresh."""
    _write_output(
        candles.retry_rejected(c.store, c.now)
        .groupBy("figi", "outcome")
        .count()
        .orderBy("figi"),
        args,
    )


def repair_candles(c: Context, args: Namespace) -> None:
    """Repair damaged candles from valid copies in the feed or archives, and show the outcome for each."""
    _write_output(
        repairs.repair_candles(
            c.store, c.candle_feed, c.landing.read("candle_archives"), c.now
        ),
        args,
    )


def refresh_bars(c: Context, args: Namespace) -> None:
    """Upsert the feed's minute candles, then rebuild derived bars whose source candles have changed."""
    if args.without_feed:
        bars.refresh_stale_bars(c.store, args.interval)
    else:
        bars.refresh_bars(c.store, c.candle_feed, c.now, args.interval)


def rebuild_bars(c: Context, args: Namespace) -> None:
    """Rebuild all bars for one interval from the stored minute candles."""
    bars.rebuild_bars(c.store, args.interval)


def bootstrap(c: Context, args: Namespace) -> None:
    """Initialise a new store with the catalogue, selected universe, archives, recent minute candles and dividends."""
    workflows.bootstrap(c.store, c.landing, c.window, [_build_selection(args)])


def daily_refresh(c: Context, _: Namespace) -> None:
    """Refresh the catalogue, then daily candles, then dividends."""
    workflows.run_daily_refresh(c.store, c.landing, c.window)


def year_end(c: Context, args: Namespace) -> None:
    """Drop expired months, archive completed years, load all intervals and refresh the daily bars."""
    workflows.run_year_end(c.store, c.candle_feed, c.window, args.years)
    _list_dropped_folders(c)


def delete_instruments(c: Context, _: Namespace) -> None:
    """Apply delete requests from the landing zone to instruments, candles and dividends."""
    edits.cascade_delete(c.store, c.landing.read("instrument_edits"))
    _list_dropped_folders(c)


def rename_instruments(c: Context, args: Namespace) -> None:
    """Apply rename requests from the landing zone and show any that were rejected."""
    _write_output(
        edits.cascade_rename(c.store, c.landing.read("instrument_edits")), args
    )


def check_integrity(c: Context, args: Namespace) -> None:
    """Copy orphan rows that reference a missing instrument or data source to quarantine tables, and show counts."""
    child_tables = {
        "candles": c.store.read_candles(),
        "dividends": c.store.read_dividends(),
    }
    _write_output(
        integrity.quarantine_orphans(
            c.store, c.instruments, c.store.data_sources.read(), child_tables, c.now
        ),
        args,
    )


def retain(c: Context, args: Namespace) -> None:
    """Drop months of candles that fall entirely before the retention window."""
    print(
        f"dropped {len(maintenance.drop_expired_months(c.store, c.now, args.years))} months"
    )
    _list_dropped_folders(c)


def archive(c: Context, args: Namespace) -> None:
    """Move old months of candles to the archive table."""
    print(f"archived {len(maintenance.archive_months(c.store, args.before))} months")
    _list_dropped_folders(c)


def compact(c: Context, args: Namespace) -> None:
    """Compact each partition's files up to a target file size."""
    for name, partitions in maintenance.compact(
        c.store, args.file_mb * 1024 * 1024
    ).items():
        print(f"{name}: compacted {len(partitions)} partitions")


def stream(c: Context, args: Namespace) -> None:
    """Run a streaming query that processes each incoming file once."""
    start_stream, feed, accepts_now = STREAMS[args.name]
    if args.zip_folder and args.name != "archives":
        raise ValueError("only the archives stream reads a folder of zip files")
    if args.zip_folder:
        query = ingest.stream_zip_files(
            c.store, args.zip_folder, args.now, args.every, args.files_per_batch
        )
    else:
        options = {"now": args.now} if accepts_now else {}
        query = start_stream(
            c.store,
            c.landing.stream(feed, args.files_per_batch),
            every=args.every,
            **options,
        )
    query.awaitTermination()


def search_isin(c: Context, args: Namespace) -> None:
    """Find trading instruments whose ISIN contains the given substring."""
    _write_output(universe.search_isin(c.instruments, args.fragment), args)


def report(c: Context, args: Namespace) -> None:
    """Show or save a report, a load plan or an analysis."""
    _write_output(REPORTS[args.name](c), args)


def sql(c: Context, args: Namespace) -> None:
    """Run a SQL query against the store's tables and instrument_view."""
    c.store.register_all()
    c.store.spark.catalog.setCurrentDatabase(c.store.database)
    _write_output(c.store.spark.sql(args.query), args)


def _build_selection(args: Namespace) -> Selection:
    selection = Selection(
        **{
            criterion.name: getattr(args, criterion.name)
            for criterion in fields(Selection)
        }
    )
    if selection == Selection() and not args.all:
        raise ValueError("give at least one criterion, or --all for every instrument")
    return selection


def _write_output(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.save(args.output, args.output_format, header=True)
    else:
        df.show(args.rows, truncate=60)


def _list_dropped_folders(c: Context) -> None:
    for table in c.store.child_tables():
        for folder in table.dropped_folders():
            print(f"no longer part of the store: {folder}")
