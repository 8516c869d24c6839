"""Job that restores candles corrupted during ingestion from valid source records. Nothing is imputed or deleted."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chandlery.intervals import MINUTE, has_interval
from chandlery.operators.audits import with_sanity_flags
from chandlery.operators.candles import validate_candles, to_candles
from chandlery.operators.joins import skew_safe_join
from chandlery.operators.keys import first_per_key, union_all
from chandlery.runtime import checkpointed
from chandlery.schemas import CANDLE_KEY, CANDLE_VALUES
from chandlery.sources.archives import read_archives, with_name_parts
from chandlery.store import Store, layout
from chandlery.store.history import prepare_candle_upsert


def repair_candles(
    store: Store, feed: DataFrame, archives: DataFrame, now: datetime
) -> DataFrame:
    """Repair each damaged candle from its latest feed delivery if valid, falling back to a valid archive record.

    Returns every originally damaged candle with its final stored values and ``repaired_from``: ``'feed'``,
    ``'archive'`` or ``'none'``. Archives are read only for FIGIs with damaged minute candles.
    """
    store.recover()
    instruments = store.instruments.read()
    join_keys = list(CANDLE_KEY)
    flagged = with_sanity_flags(store.read_candles(), instruments)
    damaged = checkpointed(flagged.where("damaged").select(*join_keys, *CANDLE_VALUES))

    feed_matches = skew_safe_join(feed, damaged.select(*join_keys), join_keys, "semi")
    figis = damaged.where(has_interval(MINUTE)).select("figi").distinct()
    archived = read_archives(
        skew_safe_join(with_name_parts(archives), figis, ["figi"], "semi")
    ).to_candles(now)
    sources = {
        "feed": to_candles(validate_candles(feed_matches, instruments).accepted, now),
        "archive": archived,
    }
    candidates = union_all(
        df.withColumns({"repaired_from": F.lit(name), "preference": F.lit(priority)})
        for priority, (name, df) in enumerate(sources.items())
    )
    valid = with_sanity_flags(
        checkpointed(candidates.join(damaged, join_keys, "semi")), instruments
    ).where("NOT damaged")
    valid = valid.select(*layout.CANDLES.schema.names, "repaired_from", "preference")
    repairs = checkpointed(first_per_key(valid, join_keys, ["preference"]))
    prepare_candle_upsert(store, repairs).commit()

    unrepaired = damaged.join(repairs, join_keys, "anti").withColumn(
        "repaired_from", F.lit("none")
    )
    report = union_all([repairs, unrepaired])
    return report.select(
        "figi", "candle_time", "interval_type", *CANDLE_VALUES, "repaired_from"
    )
