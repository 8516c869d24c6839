import math
import random
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import permutations

import numpy as np
import pytest

from chandlery.analytics import (
    anomalies,
    forecast,
    income,
    peers,
    sketches,
    smoothing,
    tiers,
)
from chandlery.intervals import DAY
from chandlery.queries import analytics as queries
from chandlery.queries.common import read
from tests.compare import assert_rows_equal, connect, collect_rows
from tests.rows import candle, dividend, instrument, t

START = t("2024-01-01")


def history(figi, prices, volumes=None, step=timedelta(days=1), **overrides):
    """Build daily candles starting at ``START``, spaced by ``step``, skipping entries whose price is None."""
    return [
        candle(
            figi,
            START + n * step,
            round(price, 2),
            **{"interval": DAY, "volume": volumes[n] if volumes else 10, **overrides},
        )
        for n, price in enumerate(prices)
        if price is not None
    ]


def generate_random_walk(rng, length, volatility=0.01):
    return list(
        100 * np.exp(np.cumsum([rng.gauss(0, volatility) for _ in range(length)]))
    )


def compute_reference_emas(rows, spans):
    emas = {}
    for figi, time, interval, price in sorted(rows):
        if (close := float(price)) > 0:
            prev_emas = emas.get((figi, interval), [close] * len(spans))
            emas[figi, interval] = [
                ema + 2 / (span + 1) * (close - ema)
                for ema, span in zip(prev_emas, spans)
            ]
            yield figi, time, interval, *emas[figi, interval]


def test_emas_match_reference_on_stored_series(spark, data_dir):
    rows = collect_rows(
        read(spark, data_dir, "candles").select(
            "figi", "candle_time", "interval_type", "close_price"
        )
    )
    assert_rows_equal(
        queries.smoothed_closes(spark, data_dir), compute_reference_emas(rows, (12, 26))
    )


def test_emas_handle_dense_blocks_long_gaps_and_extreme_prices(frames, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    rng = random.Random(2)
    candles_df = frames.candles(
        *history(
            "DENSE",
            [9e10, *generate_random_walk(rng, 3000), 0, -1, 0.01],
            step=timedelta(seconds=1),
        ),
        *history(
            "SPARSE",
            generate_random_walk(rng, 40),
            step=timedelta(days=400),
            interval_type="fortnight",
        ),
        *history("LONE", [5]),
    )
    expected = compute_reference_emas(
        collect_rows(
            candles_df.select("figi", "candle_time", "interval_type", "close_price")
        ),
        (2, 2000),
    )
    assert_rows_equal(smoothing.compute_emas(candles_df, (2, 2000)), expected)


def test_trailing_yield_excludes_window_start_and_allows_stale_close(frames):
    payments = [
        (1, "2019-01-01", 1),
        (2, "2023-01-01", 2),
        (3, "2023-01-01", 99),
        (4, "2023-12-31", 4),
        (5, "2024-01-01", 8),
    ]
    candles_df = frames.candles(
        candle("A", "2019-06-01", 50, DAY),
        candle("A", "2023-06-01", 0, DAY),
        candle("A", START, 200, DAY),
    )
    yields_df = income.compute_dividend_yields(
        frames.dividends(
            *[dividend(n, "A", day, amount) for n, day, amount in payments]
        ),
        candles_df,
    )
    assert_rows_equal(
        yields_df.select("amount", "trailing_amount", "close_price", "trailing_yield"),
        [(1, 1, None, None), (2, 2, 50, 4.0), (4, 6, 50, 12.0), (8, 12, 200, 6.0)],
    )


def test_dividends_are_reinvested_at_next_close(frames):
    candles_df = frames.candles(
        candle("A", "2020-01-01", 100, DAY),
        candle("A", "2023-01-01", 50, DAY),
        candle("A", START, 100, DAY),
    )
    dividends_df = frames.dividends(
        dividend(1, "A", "2020-01-01", 7),
        dividend(2, "A", "2020-01-02", 2),
        dividend(3, "A", "2023-01-01", 3),
        dividend(4, "A", "2023-06-01", 7, currency="usd"),
        dividend(5, "A", "2023-06-01", 7),
        dividend(6, "A", "2023-07-01", -7),
        dividend(7, "A", "2025-01-01", 7),
    )
    index_df = income.compute_total_return_index(
        candles_df, dividends_df, frames.instruments(instrument("A"))
    )
    assert_rows_equal(
        index_df.orderBy("candle_time").drop("figi", "candle_time"),
        [(0, 1.0, 1.0), (5, 0.5, 0.55), (0, 1.0, 1.1)],
        ordered=True,
    )


@pytest.mark.parametrize("panel_size", [1, 5, 512])
def test_peers_match_brute_force_for_any_panel_size(frames, panel_size):
    rng = random.Random(3)
    prices = {
        f"S{n:02}": [
            price if rng.random() > 0.15 else None
            for price in generate_random_walk(rng, 30)
        ]
        for n in range(12)
    }
    prices |= dict.fromkeys(
        ["TWIN_A", "TWIN_B", "TWIN_C", "TWIN_D", "TWIN_Я"],
        generate_random_walk(rng, 30),
    )
    prices |= {
        "FLAT": [5] * 30,
        "DOUBLING": [2**n for n in range(30)],
        "SHORT": generate_random_walk(rng, 8),
    }
    prices |= {
        "FLAT_AT_FIRST": [5] * 25 + generate_random_walk(rng, 5),
        "EARLY": generate_random_walk(rng, 24),
    }
    rows = {figi: history(figi, series) for figi, series in prices.items()}
    returns = {
        figi: {
            curr["candle_time"]: math.log(curr["close_price"] / prev["close_price"])
            for prev, curr in zip(series, series[1:])
        }
        for figi, series in rows.items()
    }
    candidates = defaultdict(list)
    for figi, peer in permutations(prices, 2):
        common_days = [
            time
            for time in returns[figi]
            if time in returns[peer] and time >= t("2024-01-03")
        ]
        x, y = ([returns[key][time] for time in common_days] for key in (figi, peer))
        if len(common_days) >= 20 and len(set(x)) > 1 and len(set(y)) > 1:
            candidates[figi].append(
                (peer, len(common_days), float(np.corrcoef(x, y)[0, 1]))
            )
    expected = [
        (figi, peer, rank, *stats)
        for figi, peer_stats in candidates.items()
        for rank, (peer, *stats) in enumerate(
            sorted(peer_stats, key=lambda row: (-row[2], row[0]))[:3], 1
        )
    ]

    candles_df = frames.candles(
        *sum(rows.values(), []), *history("ELSEWHERE", prices["TWIN_A"])
    )
    instruments_df = frames.instruments(
        *[instrument(figi, sector="it") for figi in prices],
        instrument("ELSEWHERE", sector="IT"),
    )
    result_df = peers.find_correlated_peers(
        candles_df,
        instruments_df,
        t("2024-01-03"),
        t("2024-03-01"),
        min_common_days=20,
        panel_size=panel_size,
    )
    assert_rows_equal(result_df, expected)


def assert_quantile(estimate, values, probability, tolerance):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (probability + tolerance) * len(
        values
    )
    assert sum(value <= estimate for value in values) >= (
        probability - tolerance
    ) * len(values)


def test_volume_quantiles_are_within_rank_tolerance(spark, data_dir):
    with connect(data_dir) as conn:
        exact_rows = conn.sql(
            "SELECT (instrument_type, interval_type, year(candle_time)), list(volume) "
            "FROM candles JOIN instruments USING (figi) GROUP BY ALL"
        ).fetchall()
    actual = {
        row[:3]: row[3:]
        for row in collect_rows(queries.approx_volume_quantiles(spark, data_dir))
    }
    assert len(actual) == len(exact_rows)
    for group, volumes in exact_rows:
        assert actual[group][0] == len(volumes)
        for quantile, probability in zip(actual[group][1:], (0.5, 0.9, 0.99)):
            assert_quantile(quantile, volumes, probability, 0.005)


def test_feed_delay_quantiles_are_within_rank_tolerance(spark, data_dir):
    with connect(data_dir) as conn:
        exact_rows = conn.sql(
            "SELECT (received_at::DATE, interval_type), list(floor(epoch(received_at - candle_time))) "
            "FROM (SELECT DISTINCT * FROM candle_feed WHERE candle_time IS NOT NULL) GROUP BY ALL"
        ).fetchall()
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(queries.approx_feed_delay(spark, data_dir))
    }
    assert len(actual) == len(exact_rows)
    for group, delays in exact_rows:
        assert actual[group][:2] == (len(delays), max(delays))
        for quantile, probability in zip(actual[group][2:], (0.5, 0.95)):
            assert_quantile(quantile, delays, probability, 0.01)


def test_cardinality_estimates_are_within_tolerance_and_ignore_duplicates_and_order(
    spark, data_dir
):
    with connect(data_dir) as conn:
        exact_rows = conn.sql(
            "SELECT coalesce(period, 'all'), count(*), count(DISTINCT (figi, candle_time, interval_type)), "
            "count(DISTINCT figi) FROM (SELECT *, strftime(candle_time, '%Y-%m') AS period FROM candle_feed) "
            "WHERE candle_time IS NOT NULL GROUP BY ROLLUP (period) ORDER BY 1"
        ).fetchall()
    result_df = queries.approx_feed_cardinality(spark, data_dir)
    for actual, expected in zip(
        sorted(collect_rows(result_df)), exact_rows, strict=True
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.05, abs=2
        )

    feed_df = read(spark, data_dir, "candle_feed")
    assert_rows_equal(
        sketches.estimate_feed_cardinality(feed_df.union(feed_df).repartition(5)).drop(
            "feed_rows"
        ),
        collect_rows(result_df.drop("feed_rows")),
    )


def test_clusters_are_compact_ordered_and_deterministic(spark, data_dir):
    result_df = queries.cluster_instruments(spark, data_dir)
    with connect(data_dir) as conn:
        expected_features = conn.sql(
            "SELECT figi, avg(ln(1 + greatest(volume, 0))), avg(abs(ln(close_price / before))) FROM ("
            "  SELECT *, lag(close_price) OVER (PARTITION BY figi ORDER BY candle_time) AS before"
            f" FROM candles WHERE interval_type = '{DAY.code}' AND close_price > 0"
            ") GROUP BY figi HAVING count(*) >= 21"
        ).fetchall()
    assert_rows_equal(result_df.drop("cluster"), expected_features)

    matrix = np.array([row[1:] for row in collect_rows(result_df)])
    points = (matrix[:, :2] - matrix[:, :2].mean(0)) / matrix[:, :2].std(0)
    labels = matrix[:, 2].astype(int)
    centroids = np.array([points[labels == label].mean(0) for label in range(4)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert np.all(np.diff(centroids[:, 0]) > 0)
    assert ((points - centroids[labels]) ** 2).sum() <= (points**2).sum() / 2
    assert np.mean(squared_distances.argmin(1) == labels) >= 0.95
    assert_rows_equal(
        tiers.cluster_instruments(read(spark, data_dir, "candles").repartition(7)),
        collect_rows(result_df),
    )


@pytest.mark.parametrize(
    ("volumes", "labels"),
    [
        ([], []),
        ([5, 5, 5], [0, 0, 0]),
        ([5, 5, 900], [0, 0, 1]),
        ([5, 10**6, 10**6 + 1, 10**6 + 2], [0, 1, 2, 3]),
    ],
)
def test_cluster_count_matches_distinct_points_for_small_inputs(
    frames, volumes, labels
):
    candles_df = frames.candles(
        *sum(
            (
                history(f"S{n}", [7] * 21, [volume] * 21)
                for n, volume in enumerate(volumes)
            ),
            [],
        )
    )
    assert [
        row.cluster
        for row in tiers.cluster_instruments(candles_df).orderBy("figi").collect()
    ] == labels


def test_forecast_outperforms_previous_day_baseline_on_holdout(spark, data_dir):
    result = forecast.forecast_daily_volume(
        read(spark, data_dir, "candles"), t("2024-12-01")
    )
    with connect(data_dir) as conn:
        expected = conn.sql(
            "SELECT figi, candle_time, ln(1 + greatest(volume, 0)) AS actual, lag(actual) OVER w FROM candles "
            f"WHERE interval_type = '{DAY.code}' WINDOW w AS (PARTITION BY figi ORDER BY candle_time) "
            "QUALIFY row_number() OVER w > 20 AND candle_time >= '2024-12-01'"
        ).fetchall()
    assert_rows_equal(result.predictions.drop("predicted"), expected)
    assert result.model_error < 0.95 * result.baseline_error


@pytest.mark.parametrize("cutoff_day", [0, 200])
def test_forecast_has_no_lookahead_bias(frames, cutoff_day):
    rng = random.Random(4)
    volumes = [rng.randrange(-5, 1000) for _ in range(220)]

    def predict_by_day(series):
        result = forecast.forecast_daily_volume(
            frames.candles(*history("A", [1] * 220, series)),
            START + timedelta(cutoff_day),
        )
        return {
            (row.candle_time - START).days: row.predicted
            for row in result.predictions.collect()
        }

    original = predict_by_day(volumes)
    perturbed = predict_by_day(volumes[:210] + [10**9] * 10)
    assert all(math.isfinite(value) for value in original.values())
    assert (
        all(original[day] == perturbed[day] for day in original if day <= 210)
        and original[219] != perturbed[219]
    )


def test_injected_anomalies_are_detected_and_classified(frames):
    rng = random.Random(5)
    prices = [
        price / (2 if day >= 200 else 1)
        for day, price in enumerate(generate_random_walk(rng, 300))
    ]
    prices[100] *= 10
    prices[299] *= 10
    volumes = [rng.randrange(500, 1500) for _ in prices]
    volumes[50], volumes[60] = 3 * 10**9, -1
    rows = history("A", prices, volumes)
    rows[150]["high_price"] = Decimal(900)
    candles_df = frames.candles(
        *rows, *history("STILL", [5] * 50 + [5.01] + [5] * 50), *history("LONE", [1])
    )

    scored_rows = anomalies.score_anomalies(
        candles_df, frames.instruments(instrument("A"), instrument("STILL"))
    ).collect()

    assert len(scored_rows) == 299 + 101 + 1 and all(
        math.isfinite(row.score) for row in scored_rows
    )
    assert {
        (row.figi, (row.candle_time - START).days): row.anomaly
        for row in scored_rows
        if row.anomaly
    } == {
        ("A", 50): "volume_spike",
        ("A", 100): "price_spike",
        ("A", 150): "wide_range",
        ("A", 200): "level_shift",
        ("A", 299): "price_jump",
    }


def test_weekend_stock_split_is_flagged_but_normal_opening_gaps_are_not(frames):
    rng, price, rows = random.Random(6), 100.0, []
    for day in (0, 1, 2, 3, 4, 7, 8, 9, 10, 11, 14):
        price *= 0.5 if day == 7 else rng.uniform(0.97, 1.03)
        for minute in range(60):
            price *= math.exp(rng.gauss(0, 0.002))
            rows.append(
                candle(
                    "A",
                    START + timedelta(day, hours=10, minutes=minute),
                    round(price, 2),
                )
            )
    scored_df = anomalies.score_anomalies(
        frames.candles(*rows), frames.instruments(instrument("A"))
    )
    assert_rows_equal(
        scored_df.select("candle_time", "anomaly").dropna(),
        [(t("2024-01-08 10:00"), "level_shift")],
    )


def test_forecast_fits_small_training_set_and_logs_when_empty(frames, caplog):
    daily_df = frames.candles(
        *history("A", [1] * 40, [10 + day * 37 % 90 for day in range(40)])
    )
    assert forecast.forecast_daily_volume(daily_df, START + timedelta(30)).weights
    assert (
        not forecast.forecast_daily_volume(daily_df, START).weights
        and "nothing to learn" in caplog.text
    )


def test_clustering_raises_on_non_convergence(frames, monkeypatch):
    monkeypatch.setattr(tiers, "_MAX_PASSES", 2)
    monkeypatch.setattr(np, "allclose", lambda *_: False)
    with pytest.raises(RuntimeError, match="did not settle"):
        tiers.cluster_instruments(frames.candles(*history("A", [1, 2] * 15)))
