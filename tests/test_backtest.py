"""Test that the backtest shuffles close prices only once and that results are independent of block boundaries."""

import random
from datetime import timedelta

import pytest

from chandlery.analytics import backtest
from chandlery.intervals import DAY, INTERVALS, MINUTE
from chandlery.operators.timeline import candle_timeline
from tests.compare import assert_rows_equal
from tests.rows import EARLIER, candle, t


def run_reference_backtest(closes):
    """Run the moving average crossover strategy sequentially over integer close prices."""
    signals = [False] * 51 + [
        5 * sum(closes[end - 20 : end]) > 2 * sum(closes[end - 50 : end])
        for end in range(50, len(closes) + 1)
    ]
    buy_count = 0
    equity = 1.0
    peak = 1.0
    min_peak_ratio = 1.0
    for i, close in enumerate(closes):
        was_long, is_long = signals[i : i + 2]
        buy_count += is_long and not was_long
        equity *= close / closes[i - 1] if was_long else 1
        peak = max(peak, equity)
        min_peak_ratio = min(min_peak_ratio, equity / peak)
    return len(closes), buy_count, equity, closes[-1] / closes[0], min_peak_ratio


def test_closes_are_not_reshuffled_after_computing_signals(frames):
    result_df = backtest.crossover_backtest(
        frames.candles(candle("A", EARLIER), candle("B", EARLIER))
    )
    plan_above_union = (
        result_df._jdf.queryExecution().executedPlan().toString().partition("Union")[0]
    )
    assert plan_above_union.count("Exchange") == 2


def test_blocks_have_same_slot_count_for_every_interval(frames):
    rows = [
        candle("A", t("1970-01-01") + n * i.length, interval=i)
        for i in INTERVALS
        for n in range(-10, 10)
    ]
    block_counts_df = (
        frames.candles(*rows)
        .groupBy("interval_type", candle_timeline(10).block_number())
        .count()
    )
    assert_rows_equal(block_counts_df.select("count"), [(10,)] * 2 * len(INTERVALS))


@pytest.mark.parametrize("slots", [7, backtest.BLOCK_SLOTS])
def test_backtest_matches_reference_for_any_block_size(frames, monkeypatch, slots):
    monkeypatch.setattr(backtest, "BLOCK_SLOTS", slots)
    random_closes = random.Random(3).choices(range(50, 150), k=300)
    series = {
        ("A", DAY.code): random_closes,
        (None, "fortnight"): random_closes[::-1],
        ("A", None): random_closes[:51],
        ("FLAT", MINUTE.code): [99_999_999_999] * 120,
    }
    rows = [
        candle(figi, t("1969-10-01") + timedelta(days=n), close, interval_type=code)
        for (figi, code), closes in series.items()
        for n, close in enumerate(closes)
    ]
    edge_cases = [
        *[candle("ODD", EARLIER, 4)] * 2,
        candle("ODD", None, 2),
        candle("NONE", EARLIER, close_price=None),
    ]

    expected = [
        (*key, *run_reference_backtest(closes)) for key, closes in series.items()
    ]
    result_df = backtest.crossover_backtest(
        frames.candles(*rows, *edge_cases, candle("ZERO", EARLIER, 0))
    )
    assert_rows_equal(result_df, [*expected, ("ODD", MINUTE.code, 3, 0, 1.0, 1.0, 1.0)])
    assert backtest.crossover_backtest(frames.candles()).isEmpty()
