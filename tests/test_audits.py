from decimal import Decimal

from chandlery.jobs.integrity import quarantine_orphans
from chandlery.operators import audits
from chandlery.operators.candles import revisions
from tests.compare import assert_rows_equal
from tests.rows import (
    EARLIER,
    NOW,
    candle,
    make_feed_candle,
    make_feed_dividend,
    instrument,
    make_listing,
)


def test_each_failed_sanity_check_sets_its_flag(frames):
    instruments_df = frames.instruments(
        instrument("A"), instrument("NO_STEP", min_price_increment=Decimal(0))
    )
    candles_df = frames.candles(
        candle("A", NOW, "99999999999.99", volume=1),
        candle("A", NOW, 0, volume=2),
        candle("A", NOW, 2, high_price=Decimal(1), volume=3),
        candle("A", NOW, volume=-4),
        candle("A", NOW, "272.269999999", volume=5),
        candle("A", NOW, "99999999999.990000001", volume=6),
        candle("NO_STEP", NOW, "0.123"),
        candle("UNKNOWN", NOW, "0.123"),
    )
    flagged_rows = (
        audits.with_sanity_flags(candles_df, instruments_df).where("damaged").collect()
    )
    assert {
        row.volume: [flag for flag in audits.SANITY_FLAGS if row[flag]]
        for row in flagged_rows
    } == {
        2: ["nonpositive_price"],
        3: ["bad_range"],
        -4: ["negative_volume"],
        5: ["off_step"],
        6: ["off_step"],
    }


def test_feed_violations_use_character_length_and_report_duplicates_once(frames):
    required_fields = {
        "min_price_increment": {"units": None, "nano": None},
        "short_enabled_flag": False,
    }
    invalid_row = make_listing(2, "B", currency="rub ", name=None, **required_fields)
    feeds = {
        "etf_feed": frames.etf_feed(
            make_listing(1, "", currency="руб", **required_fields),
            invalid_row,
            invalid_row,
        ),
        "dividend_feed": frames.dividend_feed(
            make_feed_dividend(3, "A", NOW, -(10**10), "euro")
        ),
    }
    assert_rows_equal(
        audits.find_feed_violations(feeds),
        [
            ("etf_feed", 2, "currency", "length"),
            ("etf_feed", 2, "name", "null"),
            ("dividend_feed", 3, "dividend_net", "length"),
            ("dividend_feed", 3, "dividend_net", "range"),
        ],
    )


def test_revisions_are_compared_by_normalized_value(frames):
    original = make_feed_candle(
        1, "A", NOW, {"units": 2, "nano": None}, volume=None, received_at=EARLIER
    )
    equivalent = make_feed_candle(2, "A", NOW, {"units": 1, "nano": 10**9}, volume=0)
    unrevised = make_feed_candle(4, "B", NOW)
    feed_df = frames.candle_feed(
        original,
        original,
        equivalent,
        make_feed_candle(3, "A", NOW, 3),
        unrevised,
        unrevised,
    )
    assert_rows_equal(
        revisions(feed_df).drop("candle_time", "interval_type"),
        [("A", 3, 2, EARLIER, NOW)],
    )


def test_orphans_are_copied_to_quarantine(spark, store, frames):
    instruments_df = frames.instruments(
        instrument("A"),
        instrument("B", data_source_id=1),
        instrument("C", data_source_id=9),
    )
    child_tables = {
        "candles": frames.candles(
            candle("A", NOW), candle("a", NOW), candle("a", EARLIER)
        ),
        "dividends": frames.dividends(),
    }
    counts_df = quarantine_orphans(
        store,
        instruments_df,
        frames.data_sources({"id": 1, "name": "Manual"}),
        child_tables,
        NOW,
    )

    assert_rows_equal(counts_df, [("candles", "a", 2), ("instruments", "9", 1)])
    assert_rows_equal(
        spark.table(f"{store.database}.orphan_candles").select("candle_time"),
        [(NOW,), (EARLIER,)],
    )
