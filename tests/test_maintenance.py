from dataclasses import replace

import pytest

from chandlery.intervals import DAY
from chandlery.jobs import bars, edits, maintenance
from chandlery.operators.edits import resolve_chains
from chandlery.schemas import LEGACY_INSTRUMENTS
from chandlery.store import layout
from tests.compare import assert_rows_equal
from tests.rows import (
    NOW,
    SimulatedJobFailure,
    candle,
    closes,
    list_data_files,
    dividend,
    make_edit,
    instrument,
    reopen_store,
    fail_next_write,
    t,
)


def figis(table):
    return sorted(row.figi for row in table.read().collect())


@pytest.fixture
def populated(store, frames):
    frames.fill(
        store,
        instruments=map(instrument, "ABC"),
        candles=[
            candle("A", "2023-01-10"),
            candle("A", "2024-01-10"),
            candle("B", "2024-01-10"),
            candle("ORPHAN", NOW),
        ],
        dividends=[dividend(1, "A", "2024-05-01"), dividend(2, "A", "2024-05-01")],
    )
    return store


def test_migrating_empty_store_creates_tables_and_view(spark, store):
    maintenance.migrate(store)
    tables = {
        table.name
        for table in spark.catalog.listTables(store.database)
        if not table.isTemporary
    }
    assert tables == {
        "data_sources",
        "instruments",
        "candles",
        "dividends",
        "instrument_view",
    }


@pytest.mark.parametrize("same_session", [True, False])
def test_migration_is_resumable_and_idempotent(
    spark, store, frames, monkeypatch, same_session
):
    legacy_table = store.table(replace(layout.INSTRUMENTS, schema=LEGACY_INSTRUMENTS))
    legacy_table.overwrite(
        frames.legacy_instruments(instrument("A", name="Tab\tName", currency="RUB"))
    )
    frames.fill(store, dividends=[dividend(2, "A", NOW), dividend(1, "A", NOW)])
    fail_next_write(monkeypatch, "instruments")
    with pytest.raises(SimulatedJobFailure):
        maintenance.migrate(store)

    store = store if same_session else reopen_store(store)
    maintenance.migrate(store)

    view_df = spark.table(f"{store.database}.instrument_view")
    assert_rows_equal(
        view_df.select("name", "currency", "enabled", "short_enabled_flag", "isin"),
        [("Tab\tName", "RUB", False, False, None)],
    )
    assert_rows_equal(store.read_dividends().select("id"), [(1,)])
    files_before = list_data_files(store.instruments) | list_data_files(store.dividends)
    maintenance.migrate(store)
    assert (
        list_data_files(store.instruments) | list_data_files(store.dividends)
        == files_before
    )


def test_retention_drops_only_whole_months(store, frames):
    frames.fill(
        store,
        candles=[
            candle("A", "2019-12-31 23:59"),
            candle("A", "2019-12-02", interval=DAY),
            candle("A", "2020-01-01"),
        ],
    )
    retained_files = list_data_files(store.candles, "month=202001")

    assert maintenance.drop_expired_months(store, NOW, years=5) == [201912]
    assert maintenance.drop_expired_months(reopen_store(store), NOW, years=5) == []
    assert (
        list(closes(store)) == [("A", t("2020-01-01"))]
        and list_data_files(store.candles, "month=202001") == retained_files
    )


@pytest.mark.parametrize(
    "stop", [("candles_archive", "overwrite"), ("candles", "drop")]
)
def test_interrupted_archiving_does_not_lose_or_duplicate_candles(
    populated, monkeypatch, stop
):
    fail_next_write(monkeypatch, *stop)
    with pytest.raises(SimulatedJobFailure):
        maintenance.archive_months(populated, t("2024-02-20"))
    assert figis(populated.candles) == ["A", "A", "B", "ORPHAN"]

    assert maintenance.archive_months(populated, t("2024-02-20")) == [202301, 202401]
    assert figis(populated.candles) == ["ORPHAN"]
    assert figis(populated.table(layout.CANDLES_ARCHIVE)) == ["A", "A", "B"]


def test_late_arriving_candles_are_merged_into_archived_month(populated, frames):
    maintenance.archive_months(populated, t("2024-01-01"))
    frames.fill(populated, candles=[candle("C", "2023-01-11")])
    maintenance.archive_months(populated, t("2024-01-01"))
    assert figis(populated.table(layout.CANDLES_ARCHIVE)) == ["A", "C"]


@pytest.mark.parametrize("stop_at", [None, "dividends", "instruments"])
def test_delete_cascades_to_child_tables_even_after_failure(
    populated, frames, monkeypatch, stop_at
):
    edits_df = frames.instrument_edits(
        make_edit(1, "delete", "A"),
        make_edit(2, "delete", "A"),
        make_edit(3, "delete", "ORPHAN"),
        make_edit(4, "rename", "B", "X"),
    )
    unaffected_files = list_data_files(populated.candles, "month=202501")
    if stop_at:
        fail_next_write(monkeypatch, stop_at)
        with pytest.raises(SimulatedJobFailure):
            edits.cascade_delete(populated, edits_df)
    edits.cascade_delete(populated, edits_df)

    store = reopen_store(populated)
    assert figis(store.instruments) == ["B", "C"]
    assert figis(store.candles) == ["B", "ORPHAN"] and figis(store.dividends) == []
    assert list_data_files(store.candles, "month=202501") == unaffected_files


def test_edits_cascade_to_archive_and_derived_bars(populated, frames):
    bars.rebuild_bars(populated, DAY)
    maintenance.archive_months(populated, t("2024-01-01"))
    store = reopen_store(populated)
    edits.cascade_rename(
        store, frames.instrument_edits(make_edit(1, "rename", "A", "X"))
    )

    assert figis(store.table(layout.CANDLES_ARCHIVE)) == ["X"]
    assert figis(store.table(layout.derived_bars(DAY))) == ["B", "ORPHAN", "X", "X"]


@pytest.mark.parametrize("stop_at", [None, "instruments"])
def test_rename_is_idempotent_and_reports_rejected_edits(
    populated, frames, monkeypatch, stop_at
):
    pairs = [
        ("A", "B"),
        ("A", "X"),
        ("A", "Y"),
        ("B", "X"),
        ("C", None),
        ("C", "ORPHAN"),
        ("X", "Z"),
    ]
    edits_df = frames.instrument_edits(
        *[make_edit(n, "rename", *pair) for n, pair in enumerate(pairs, 1)]
    )
    if stop_at:
        fail_next_write(monkeypatch, stop_at)
        with pytest.raises(SimulatedJobFailure):
            edits.cascade_rename(populated, edits_df)
    else:
        edits.cascade_rename(populated, edits_df)

    rejected_df = edits.cascade_rename(populated, edits_df)

    assert figis(populated.instruments) == ["B", "C", "X"]
    assert figis(populated.candles) == ["B", "ORPHAN", "X", "X"] and figis(
        populated.dividends
    ) == ["X", "X"]
    assert dict(rejected_df.select("edit_id", "refusal").collect()) == {
        1: "new figi in use",
        3: "conflicts with an earlier request",
        4: "conflicts with an earlier request",
        5: "no new figi",
        6: "new figi in use",
        7: "unknown figi",
    }


def test_resolves_long_rename_chains_and_detects_cycles(frames):
    chain = [(f"N{n}", f"N{n + 1}") for n in range(300)]
    edge_cases = [
        ("N0", "LATER"),
        ("SELF", "SELF"),
        ("P", "Q"),
        ("Q", "R"),
        ("R", "P"),
        ("INTO", "P"),
        ("NOWHERE", None),
    ]
    edits_df = frames.instrument_edits(
        *[make_edit(n, "rename", *pair) for n, pair in enumerate(chain + edge_cases)]
    )
    cyclic_rows = [(figi, None, None, True) for figi in ("SELF", "P", "Q", "R", "INTO")]
    assert_rows_equal(
        resolve_chains(edits_df),
        [(f"N{n}", "N300", 300 - n, False) for n in range(300)] + cyclic_rows,
    )
    assert resolve_chains(frames.instrument_edits()).isEmpty()
