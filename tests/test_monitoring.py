"""Monitoring on small exact cases; all bars and trades are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from barwise.functions.columns import hour_start, week_start
from barwise.operators import monitoring as mon
from barwise.plans import market, monitoring, signals
from support import data_dir

WEEK = dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc)


def test_faults_of_landed_bars(spark):
    bar = "series_id string, ts timestamp, open double, high double, low double, close double, volumefrom double, volumeto double, ingest_seq long"
    nan = float("nan")
    rows = [("S", 0, 1, 2, 1, 2, None, 5, 1), ("S", 0, 1, 2, 1, 2, None, 5, 2), ("S", 0, 1, 2, 1, 2, nan, 5, 3),  # exact repeats
            ("S", 1, 1, 2, 1, nan, 1, 1, 5), ("S", 1, 1, 2, 1, 2, 1, 1, 6),  # revised: the first delivery has no close
            ("S", 4, 0, 1, 2, 1, 1, 1, 7)]  # high below low, a price of 0, and two weeks without a bar before it
    df = spark.createDataFrame([(s, WEEK + dt.timedelta(weeks=w), *[None if v is None else float(v) for v in vs], q) for s, w, *vs, q in rows], bar)
    bars = mon.bar_faults(df, week_start("ts"))
    assert [r.faults for r in bars.orderBy("ts").collect()] == [[], ["no_price"], ["not_positive", "bad_range"]]
    assert tuple(mon.fault_counts(bars, 7 * 86400).first()) == ("S", 6, 3, 1, 2, 1, 1, 1, 2)
    assert mon.fault_counts(mon.bar_faults(df, hour_start("ts")), 3600).first().n_gaps == 4 * 7 * 24 + 1 - 3


def test_only_this_weeks_vote_trades(spark):
    series = ["long", "short", "weak", "unvoted", "free", "gone"]
    active = spark.createDataFrame([(s,) for s in series], "series_id string")
    bars = spark.createDataFrame([(s, 0.0 if s == "free" else 100.0) for s in series[:5]], "series_id string, close double")
    votes = spark.createDataFrame([("long", 2, 0.7, 0), ("short", 3, 0.79, 1), ("weak", 3, 0.78, 1), ("free", 3, 0.9, 1)],
                                  "series_id string, consensus_level int, avg_confidence double, majority int")
    found = {r.series_id: r for r in mon.trade_sheet(active, bars, votes, F.lit(WEEK)).collect()}
    assert {s: r.action for s, r in found.items()} == {
        "long": "trade", "short": "trade", "weak": "hold", "unvoted": "no_votes", "free": "no_price", "gone": "no_price"}
    assert (found["long"].direction, found["long"].position_size, found["long"].stop_price) == ("long", 10, pytest.approx(95))
    assert (found["short"].direction, found["short"].position_size, found["short"].stop_price) == ("short", 5, pytest.approx(105))
    assert all(r.position_size == 0 and r.entry_price is None for r in found.values() if r.action != "trade")


def test_loss_streak_spans_held_weeks(spark):
    # right, then four wrong trades with a held week between them, right, one wrong
    live = [3.0, -1.0, -1.0, None, -1.0, -1.0, 2.0, -1.0]
    rows = [("c", "S", "live", WEEK + dt.timedelta(weeks=i), p is not None, None if p is None else p > 0, p or 0.0) for i, p in enumerate(live)]
    rows += [("c", "S", "backtest", WEEK, True, False, -2.0), ("c", "T", "backtest", WEEK, False, None, 0.0)]
    ledgers = spark.createDataFrame(rows, "config_id string, series_id string, side string, ts timestamp, should_trade boolean, correct boolean, pnl_pct double")
    found = {r.series_id: r for r in mon.live_vs_backtest(ledgers).collect()}
    s, t = found["S"], found["T"]
    assert (s.live_trades, s.live_loss_streak, s.live_total_pnl_pct, s.live_max_drawdown_pct, s.verdict) == (7, 4, 0.0, 4.0, "stop")
    assert (s.backtest_max_drawdown_pct, s.live_payoff_ratio, s.backtest_payoff_ratio) == (2.0, 2.5, None)
    assert (t.backtest_trades, t.live_trades, t.live_accuracy, t.live_loss_streak, t.verdict) == (0, 0, None, 0, "no_trades")


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_regime_table_agrees_with_its_parts(spark, tables):
    folder = data_dir(tables)
    found = monitoring.regime_indicators(spark, folder)
    rows = {(r.series_id, r.ts): r for r in found.collect()}
    parts = {
        market.weekly_trend_alignment: ("price_vs_ma_21", "price_vs_ma_50", "price_vs_ma_100", "ma_alignment"),
        market.weekly_regime_scores: ("bull_score", "bear_score"),
        market.weekly_regimes: ("regime", "regime_strength"),
        market.weekly_volume_stats: ("volume_ratio_21",),
    }
    for job, columns in parts.items():
        got = job(spark, folder).collect()
        assert len(got) == len(rows) and all(rows[r.series_id, r.ts][c] == r[c] for r in got for c in columns)
    for series in {s for s, _ in rows}:
        line = fast = slow = signal = None
        closes = []
        for r in sorted((r for (s, _), r in rows.items() if s == series), key=lambda r: r.ts):
            closes.append(r.close)
            if r.close is None:
                assert r.macd is None
                continue
            step = lambda before, x, n: x if before is None else 2 / (n + 1) * x + (1 - 2 / (n + 1)) * before
            fast, slow = step(fast, r.close, 12), step(slow, r.close, 26)
            line = fast - slow
            signal = step(signal, line, 9)
            assert (r.macd, r.macd_signal, r.macd_hist) == pytest.approx((line, signal, line - signal), rel=1e-6, abs=1e-7 * abs(r.close) + 1e-9)
            last = closes[-21:]
            if len(last) == 21 and None not in last and sum(last):
                mean = sum(last) / 21
                assert r.bb_width == pytest.approx(2 * (sum((x - mean) ** 2 for x in last) / 20) ** 0.5 / mean, rel=1e-6, abs=1e-9)
            else:
                assert r.bb_width is None
            if len(closes) > 26 and closes[-27]:
                assert r.momentum_26 == pytest.approx(r.close / closes[-27] - 1)


def test_choice_of_configuration_uses_the_year_before_only(spark):
    folder = data_dir("sf0.001")
    results = {}
    for year in range(2020, 2027):
        for r in signals.vote_ledger(spark, folder, year).collect():
            pnl = r.pnl_pct if r.should_trade and r.pnl_pct is not None and math.isfinite(r.pnl_pct) else 0.0
            total, trades, right = results.setdefault((r.series_id, year), {}).get(r.config_id, (0.0, 0, 0))
            results[r.series_id, year][r.config_id] = (total + pnl, trades + r.should_trade, right + bool(r.correct))
    found = {(r.series_id, r.test_year): r for r in monitoring.config_choice_test(spark, folder).collect()}
    wanted = {(s, y) for s, y in results if sum(t for _, t, _ in results.get((s, y - 1), {}).values())}
    assert set(found) == wanted and wanted
    for (series, year), r in found.items():
        past, now = results[series, year - 1], results[series, year]
        chosen = min(past, key=lambda c: (-round(past[c][0], 6), c))
        total, trades, right = now[chosen]
        assert (r.chosen, r.n_trades) == (chosen, trades) and r.pnl_pct == pytest.approx(total, abs=1e-5)
        assert r.accuracy == (pytest.approx(right / trades) if trades else None)
        assert r.best_pnl_pct == pytest.approx(max(t for t, _, _ in now.values()), abs=1e-5)
        assert r.chosen_rank == 1 + sum(round(t, 6) > round(total, 6) for t, _, _ in now.values())
