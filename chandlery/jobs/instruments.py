"""Jobs that load the broker's catalogue and select the instruments the other loaders process."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.functions.times import at
from chandlery.operators.candles import most_traded
from chandlery.operators.catalogue import validate_catalogue, to_instruments
from chandlery.operators.keys import union_all
from chandlery.operators.universe import (
    Selection,
    with_disabled,
    with_enabled,
    with_enabled_figis,
)
from chandlery.runtime import run_concurrently
from chandlery.schemas import LONG
from chandlery.store import Store, layout
from chandlery.store.upsert import upsert

log = logging.getLogger(__name__)

BROKER_SOURCE = "Broker API"


def ensure_data_source(store: Store, name: str, now: datetime) -> int:
    """Return the id of the data source with this exact name, inserting it with the next id if it is missing."""
    sources = store.data_sources.read()
    existing_id, max_id = sources.agg(
        F.min(F.when(F.col("name") == name, F.col("id"))), F.max("id")
    ).first()
    if existing_id is not None:
        return existing_id
    source_id = (max_id or 0) + 1
    new_source = store.spark.range(1, numPartitions=1).withColumns(
        {
            "id": F.lit(source_id).cast(LONG),
            "name": F.lit(name),
            "created_at": at(now),
            "updated_at": at(now),
        }
    )
    store.data_sources.overwrite(union_all([sources, new_source]))
    return source_id


def load_instruments(
    store: Store,
    catalogue: DataFrame,
    now: datetime,
    source: str = BROKER_SOURCE,
    include_halted: bool = False,
    enable_tradable: bool = False,
) -> dict[str, int]:
    """Upsert the catalogue into the instrument table and return the number of instruments saved per type.

    Existing ``enabled`` and ``last_loaded_time`` values are preserved. Instruments that are not trading normally
    are skipped unless ``include_halted`` is set. Invalid rows are quarantined in ``rejected_instruments``.
    """
    store.recover()
    validation = validate_catalogue(catalogue, include_halted)
    rejected_spec = layout.quarantine(
        "rejected_instruments", validation.rejected.schema, "instrument_type", "feed_id"
    )
    incoming = to_instruments(
        validation.accepted,
        ensure_data_source(store, source, now),
        now,
        enable_tradable,
    )
    outcomes, _ = run_concurrently(
        store.spark,
        lambda: upsert(
            store.instruments,
            incoming,
            keep=("enabled", "created_at", "last_loaded_time"),
        ),
        lambda: store.quarantine(rejected_spec, validation.rejected),
    )
    counts_by_type = dict(sorted(outcomes.groupBy("instrument_type").count().collect()))
    log.info("instruments saved per type: %s", counts_by_type)
    return counts_by_type


def enable(store: Store, *selections: Selection) -> None:
    """Enable the normally trading instruments that are in any of the ``selections``."""
    store.recover()
    store.instruments.overwrite(with_enabled(store.instruments.read(), selections))


def disable(store: Store, *selections: Selection) -> None:
    """Disable instruments that match any of the ``selections``, keeping their history. ``Selection()`` matches all."""
    store.recover()
    store.instruments.overwrite(with_disabled(store.instruments.read(), selections))


def enable_most_traded(
    store: Store, candles: DataFrame, now: datetime, days: int = 30, count: int = 20
) -> None:
    """Enable the top ``count`` FIGIs by volume in ``candles`` over the last ``days`` days."""
    store.recover()
    store.instruments.overwrite(
        with_enabled_figis(
            store.instruments.read(), most_traded(candles, now, days, count)
        )
    )
