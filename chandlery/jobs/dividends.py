"""Jobs that load dividends from the feed."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from chandlery.operators.dividends import (
    validate_dividends,
    to_dividends,
    drop_duplicate_payments,
)
from chandlery.operators.keys import find_duplicate_keys, find_id_offset
from chandlery.operators.rules import ValidationResult
from chandlery.plans.dividends import load_plan, filter_requested_dividends
from chandlery.plans.window import LoadWindow
from chandlery.runtime import checkpointed, run_concurrently
from chandlery.schemas import DIVIDEND_KEY
from chandlery.store import Store, layout
from chandlery.store.upsert import prepare_upsert

log = logging.getLogger(__name__)


def dedupe_dividends(store: Store) -> None:
    """Deduplicate by FIGI and payment date, keeping the lowest id. Only affected year partitions are rewritten."""
    store.recover()
    table = store.dividends
    years = table.sizes_of(find_duplicate_keys(table.read(), DIVIDEND_KEY))
    if not years:
        return
    table.overwrite(drop_duplicate_payments(table.read(table.within(years))))
    if not find_duplicate_keys(table.read(table.within(years)), DIVIDEND_KEY).isEmpty():
        raise RuntimeError(
            f"{table.name} still repeats payments; is another job writing to it?"
        )
    log.info(
        "removed repeated payments from %d years; figi and payment date are now unique",
        len(years),
    )


def load_dividends(store: Store, feed: DataFrame, window: LoadWindow) -> int:
    """Load each enabled share's dividends since its last stored payment and return the number of shares processed."""
    dedupe_dividends(store)
    plan = checkpointed(
        load_plan(store.instruments.read(), store.read_dividends(), window)
    )
    save_dividends(
        store, validate_dividends(filter_requested_dividends(feed, plan)), window.now
    )
    share_count = plan.count()
    log.info("processed the dividends of %d shares", share_count)
    return share_count


def upsert_dividends(store: Store, feed: DataFrame, now: datetime) -> DataFrame:
    """Upsert the entire feed, including revised and announced payments, and return the outcomes."""
    dedupe_dividends(store)
    return save_dividends(
        store, validate_dividends(feed, store.instruments.read()), now
    )


def save_dividends(
    store: Store, validation: ValidationResult, now: datetime, by_delivery: bool = False
) -> DataFrame:
    """Upsert the accepted feed rows, preserving ``id`` and ``created_at``, and quarantine the rejected ones."""
    incoming = to_dividends(
        validation.accepted, now, find_id_offset(store.dividends.read())
    )
    pending_upsert, _ = run_concurrently(
        store.spark,
        lambda: prepare_upsert(
            store.dividends,
            incoming,
            ["id", "created_at"],
            by_delivery,
            validation.offered,
        ),
        lambda: store.quarantine(layout.REJECTED_DIVIDENDS, validation.rejected),
    )
    pending_upsert.commit()
    return pending_upsert.outcomes
