import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from chandlery.cli import main
from chandlery.cli.config import Config
from chandlery.cli.context import Context
from chandlery.cli.reports import REPORTS
from chandlery.queries.common import create_scratch_store
from chandlery.sources.landing import LandingZone
from chandlery.store import layout
from tests.compare import assert_rows_equal, collect_rows
from tests.rows import NOW, WINDOW, make_feed_candle, t


@pytest.fixture
def chandlery(store, tiny_data_dir, tmp_path, capsys):
    """Yield a CLI runner for the test store that returns the exit code and combined stdout and stderr."""
    config_path = tmp_path / "config.toml"
    config_path.write_text(
        f'store = "{store.location}"\ndatabase = "{store.database}"\n'
        f'landing = "{tiny_data_dir}"\nstart_date = 2017-01-01\n[limits]\n1day = 365\n'
    )

    def run_cli(*args):
        exit_code = main(
            ["--config", str(config_path), "--now", "2025-01-15T15:00+03:00", *args]
        )
        return exit_code, "".join(capsys.readouterr())

    yield run_cli
    store.spark.catalog.setCurrentDatabase("default")


@pytest.fixture(scope="module")
def context(spark, tiny_data_dir):
    store = create_scratch_store(spark, tiny_data_dir, *layout.CORE_TABLES)
    return Context(Config(store.location, landing=tiny_data_dir), store, WINDOW)


def test_end_to_end_from_empty_store_to_report(spark, chandlery, tmp_path):
    assert chandlery("load-instruments")[0] == 0
    assert chandlery("enable", "--figis", "ZZG000000001")[0] == 0
    exit_code, output = chandlery("load-candles", "--interval", "1min", "--log")
    assert exit_code == 0 and "ZZG000000001|CANDLE_INTERVAL_1_MIN|  full" in output
    assert "XZ0000000003" in chandlery("search-isin", "XZ000000000")[1]

    exit_code, output = chandlery(
        "sql", "SELECT DISTINCT figi FROM candles JOIN instrument_view USING (figi)"
    )
    assert exit_code == 0 and output.count("ZZG") == 1 and "ZZG000000001" in output

    assert chandlery("report", "chunk-plan", "--output", str(tmp_path / "plan"))[0] == 0
    daily_plan_df = spark.read.parquet(str(tmp_path / "plan")).where(
        "interval_type = 'CANDLE_INTERVAL_DAY'"
    )
    assert_rows_equal(daily_plan_df.groupBy("width_hours").count(), [(365 * 24, 9)])

    assert chandlery("disable", "--all")[0] == 0
    assert "ZZG" not in chandlery("report", "enabled")[1]


def test_imported_candles_can_be_archived_and_dropped(chandlery, store):
    assert chandlery("import-tables", "legacy_instruments", "candles")[0] == 0
    assert store.instruments.read().where("enabled IS NULL").isEmpty()
    retained_count = store.read_candles(since=t("2020-01-01")).count()

    assert "no longer part of the store" in chandlery("retain", "--years", "5")[1]
    assert "archived 12 months" in chandlery("archive", "--before", "2021-01-01")[1]

    total_count_sql = (
        "SELECT count(*) AS n FROM (TABLE candles UNION ALL TABLE candles_archive)"
    )
    assert f"|{retained_count}|" in chandlery("sql", total_count_sql)[1]


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["--start-date", "2025-01-16", "load-dividends"], "after now"),
        (["--start-date", "soon", "load-dividends"], "cannot read the start date"),
        (["stream", "candles"], "a stream needs a folder"),
        (["sql", "SELECT * FROM nothing"], "TABLE_OR_VIEW_NOT_FOUND"),
        (["enable"], "at least one criterion"),
        (
            ["load-candles", "-i", "1day", "-f", "NOWHERE"],
            "no normally trading instrument",
        ),
    ],
)
def test_invalid_command_exits_with_error_message(chandlery, arguments, message):
    exit_code, output = chandlery(*arguments)
    assert exit_code == 1 and message in output


def test_unknown_config_key_is_rejected(tmp_path):
    (tmp_path / "config.toml").write_text(
        'store = "somewhere"\nstart-date = "2020-01-01"\n'
    )
    with pytest.raises(ValueError, match="unknown settings: start-date"):
        Config.load(tmp_path / "config.toml")


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_and_has_unique_column_names(context, name):
    report_df = REPORTS[name](context)
    report_df.write.format("noop").mode("overwrite").save()
    assert len(set(report_df.columns)) == len(report_df.columns)


@pytest.mark.parametrize("file_format", ["json", "orc"])
def test_landing_zone_reads_json_and_orc_feeds(spark, frames, tmp_path, file_format):
    feed_df = frames.candle_feed(
        make_feed_candle(1, "A", "2024-03-10 02:30:00.25", "1.5"),
        make_feed_candle(2, "Я", NOW, None),
    )
    landing = LandingZone(spark, tmp_path, file_format)
    feed_df.write.save(landing.path("candle_feed"), file_format)
    assert_rows_equal(landing.read("candle_feed"), collect_rows(feed_df))


def test_json_schema_mismatch_raises_instead_of_reading_zero_prices(spark, tmp_path):
    # Synthetic malformed record.
    (tmp_path / "candle_feed.json").write_text(
        '{"feed_id": 1, "figi": "A", "open_price": {"units": "many"}}\n'
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="MALFORMED_RECORD|FAILED_READ_FILE"
    ):
        LandingZone(spark, tmp_path, "json").read("candle_feed").collect()
