"""Published trade figures reproduced from the 17 trades of the looser gate.

The trades (week, up votes out of 3, mean confidence, move in percent) are
the published ledger's; the 34 other weeks carry a confidence below every
gate. Every configuration trades against the vote.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from barwise.operators import evaluation as ev
from barwise.operators.signals import grade_signals, signal_flags, signal_ledger
from barwise.sources.configs import StrategyConfig

TRADES = {
    1: (0, 0.7434, 7.0968), 2: (0, 0.7476, 1.3480), 3: (0, 0.8054, -4.7885), 7: (2, 0.7334, -2.0757),
    8: (2, 0.6836, -14.3798), 11: (0, 0.7897, -4.3119), 12: (0, 0.6935, -4.8725), 19: (2, 0.6808, 2.3973),
    20: (3, 0.7194, -3.0624), 22: (2, 0.7020, -0.1456), 23: (2, 0.7274, -4.3643), 25: (0, 0.7276, 0.7769),
    29: (3, 0.7267, -4.3776), 40: (2, 0.6803, -5.5463), 45: (0, 0.6995, -7.8742), 48: (0, 0.7512, -2.4823),
    49: (0, 0.7711, 0.5423),
}
CONFIGS = [StrategyConfig("c2_conf70_inv", 2, 0.70, True, 0), StrategyConfig("c2_conf68_inv", 2, 0.68, True, 0)]


@pytest.fixture(scope="module")
def moves(spark):
    rows = []
    for week in range(1, 52):
        up, conf, move = TRADES.get(week, (2, 0.55, 1.0))
        cons = Row(up_votes=up, down_votes=3 - up, consensus_level=max(up, 3 - up), avg_confidence=conf,
                   majority=int(up > 3 - up))
        rows.append(Row(series_id="BTC-USD", ts=dt.datetime(2025, 1, 6) + dt.timedelta(weeks=week - 1),
                        week=week, close=100.0, next_close=100.0 * (1 + move / 100), price_change_pct=move,
                        actual_direction=int(move > 0), cons_0=cons, cons_1=None))
    schema = ("series_id string, ts timestamp, week int, close double, next_close double, "
              "price_change_pct double, actual_direction int, "
              "cons_0 struct<up_votes:int,down_votes:int,consensus_level:int,avg_confidence:double,majority:int>, "
              "cons_1 struct<up_votes:int,down_votes:int,consensus_level:int,avg_confidence:double,majority:int>")
    return spark.createDataFrame(rows, schema)


def by_config(df):
    return {r.config_id: r for r in df.collect()}


def test_gate_070_and_068(moves):
    ledger = signal_ledger(moves, CONFIGS)
    stats = by_config(ev.pnl_stats(ledger))
    strict, loose = stats["c2_conf70_inv"], stats["c2_conf68_inv"]
    assert strict.n_trades == 12 and round(strict.total_pnl_pct, 2) == 12.21
    assert round(strict.avg_win_pct, 2) == 2.64 and round(strict.avg_loss_pct, 2) == 3.86
    assert round(strict.payoff_ratio, 2) == 0.68
    assert loose.n_trades == 17 and round(loose.total_pnl_pct, 2) == 16.99
    direction = {(r.config_id, r.direction): r for r in ev.accuracy_by_direction(ledger).collect()}
    long_, short = direction[("c2_conf70_inv", "long")], direction[("c2_conf70_inv", "short")]
    assert (long_.n_correct, long_.n_trades, short.n_correct, short.n_trades) == (4, 7, 5, 5)
    marginal = ev.marginal_trades(ledger).collect()
    weeks = sorted((r.ts - dt.datetime(2025, 1, 6)).days // 7 + 1 for r in marginal)
    assert weeks == [8, 12, 19, 40, 45]
    verdict = ev.loosen_gate_test(ledger).collect()[0]
    assert verdict.verdict == "reject" and round(verdict.accuracy_68, 3) == 0.647


def test_tiers(moves):
    flags = signal_flags(moves)
    tiers = ev.tier_performance(grade_signals(flags))
    got = {r.grade: (r.n_trades, r.n_correct, round(r.pnl_pct, 2)) for r in tiers.collect()}
    assert got == {"A": (3, 3, 6.59), "B": (3, 2, 8.76), "C": (8, 5, 1.28), "total": (14, 10, 16.63)}
    ledger = signal_ledger(moves, CONFIGS)
    verdict = ev.tier_vs_baseline(tiers, ledger).collect()[0]
    assert verdict.verdict == "adopt" and verdict.base_trades == 12


def test_no_trades_gives_zero_counts_and_null_ratios(moves):
    strict = [StrategyConfig("never", 3, 0.99, True, 0)]
    stats = ev.pnl_stats(signal_ledger(moves, strict)).collect()[0]
    assert stats.n_trades == 0 and stats.total_pnl_pct == 0.0
    assert stats.win_rate is None and stats.payoff_ratio is None


def test_drawdown_of_the_published_ledger(moves):
    """The deepest fall of the summed P&L of the 0.70 gate is 7.02 points, as the saved ledger gives."""
    dd = by_config(ev.ledger_drawdown(signal_ledger(moves, CONFIGS)))["c2_conf70_inv"]
    assert dd.n_weeks == 51 and dd.n_trades == 12 and round(dd.total_pnl_pct, 2) == 12.21
    assert round(dd.max_drawdown_pct, 2) == 7.02
