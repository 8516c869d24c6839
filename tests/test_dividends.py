from decimal import Decimal

from chandlery.jobs import dividends
from tests.compare import assert_rows_equal, collect_rows
from tests.rows import (
    EARLIER,
    NOW,
    WINDOW,
    list_data_files,
    dividend,
    make_feed_dividend,
    instrument,
    make_quotation,
    t,
)


def test_dedupe_keeps_lowest_id_and_preserves_its_nulls(store, frames):
    rows = [
        dividend(5, "A", "2024-05-01", 2),
        dividend(3, "A", "2024-05-01", 1, currency=None),
        dividend(4, "A", "2023-05-01"),
    ]
    frames.fill(store, dividends=rows)
    unaffected_partition_files = list_data_files(store.dividends, "year=2023")
    dividends.dedupe_dividends(store)

    assert_rows_equal(
        store.read_dividends().select("id", "currency"), [(3, None), (4, "rub")]
    )
    assert list_data_files(store.dividends, "year=2023") == unaffected_partition_files


def test_incremental_load_inserts_only_payments_after_last_stored_date(store, frames):
    instruments = [
        instrument("A"),
        instrument("QUIET"),
        instrument("BOND", instrument_type="bond"),
    ]
    frames.fill(
        store, instruments=instruments, dividends=[dividend(1, "A", "2024-05-01")]
    )
    dates = [
        "2024-05-01",
        "2024-05-01 23:59",
        "2024-05-02",
        NOW,
        "2025-01-15 12:01",
        None,
    ]
    feed_df = frames.dividend_feed(
        *[make_feed_dividend(n, "A", day, 7) for n, day in enumerate(dates)],
        make_feed_dividend(9, "BOND", NOW),
    )

    assert dividends.load_dividends(store, feed_df, WINDOW) == 2

    rows_before_rerun = collect_rows(store.read_dividends())
    assert_rows_equal(
        store.read_dividends().select("payment_date", "amount"),
        [(t("2024-05-01"), 1), (t("2024-05-02"), 7), (NOW, 7)],
    )
    dividends.load_dividends(store, feed_df, WINDOW)
    assert_rows_equal(store.read_dividends(), rows_before_rerun)


def test_upsert_overwrites_with_nulls_and_preserves_id(spark, store, frames):
    existing_row = dividend(
        8, "A", "2024-05-01", declared_date=EARLIER, yield_percent=Decimal(3)
    )
    frames.fill(
        store, instruments=[instrument("A", enabled=False)], dividends=[existing_row]
    )
    feed_df = frames.dividend_feed(
        make_feed_dividend(1, "A", "2024-05-01", None),
        make_feed_dividend(
            2, "A", "2026-05-01", "-0.25", "", yield_value=make_quotation("12.345")
        ),
        make_feed_dividend(3, "A", "2024-05-01", 10**10),
        make_feed_dividend(4, "A", "2024-05-01", 1, "roubles"),
        make_feed_dividend(5, "A", "2024-05-01", yield_value=make_quotation("999.995")),
        make_feed_dividend(6, "a", "2024-05-01"),
    )
    dividends.upsert_dividends(store, feed_df, NOW)

    updated_row, inserted_row = sorted(collect_rows(store.read_dividends()))
    assert updated_row == (8, "A", t("2024-05-01"), None, 0, None, None, EARLIER)
    assert inserted_row[0] > 8 and inserted_row[4:] == (
        Decimal("-0.25"),
        "",
        Decimal("12.35"),
        NOW,
    )
    assert_rows_equal(
        spark.table(f"{store.database}.rejected_dividends").select("feed_id", "reason"),
        [
            (3, "dividend_net: range"),
            (4, "dividend_net: length"),
            (5, "yield_value: range"),
            (6, "figi: unknown"),
        ],
    )
