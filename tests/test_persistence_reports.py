"""Regime transitions and ledger drawdowns against plain-Python versions on small built inputs."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from barwise.operators.evaluation import ledger_drawdown
from barwise.operators.regime import regime_transitions

MONDAY = dt.datetime(2024, 1, 1)


def brute_transitions(labels_by_series):
    out = {}
    for sid, labels in labels_by_series.items():
        runs = {}
        start = 0
        for i in range(1, len(labels) + 1):
            if i == len(labels) or labels[i] != labels[start]:
                runs.setdefault(labels[start], []).append(i - start)
                start = i
        pairs = {}
        for a, b in zip(labels, labels[1:]):
            pairs[(a, b)] = pairs.get((a, b), 0) + 1
        for (a, b), n in pairs.items():
            out_of_a = sum(m for (x, _), m in pairs.items() if x == a)
            out[(sid, a, b)] = (n, n / out_of_a, len(runs[a]), sum(runs[a]) / len(runs[a]))
    return out


def test_regime_transitions_match_brute_force(spark):
    rng = random.Random(7)
    labels = {
        "A": [rng.choice(["bull", "bear", "consolidation"]) for _ in range(60)],
        "B": ["bull"] * 5 + ["bear"] + ["bull"] * 3,
        "C": ["consolidation"],  # a single bar: no transition at all
        "D": ["bear", "bear", "bull"],  # the last regime is held only by the last bar
    }
    rows = [(sid, MONDAY + dt.timedelta(weeks=i), lab) for sid, labs in labels.items() for i, lab in enumerate(labs)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "series_id string, ts timestamp, regime string")
    got = {
        (r.series_id, r.from_regime, r.to_regime): (r.n_transitions, r.transition_share, r.n_runs, r.mean_run_length)
        for r in regime_transitions(df).collect()
    }
    expected = brute_transitions(labels)
    assert got.keys() == expected.keys()
    for k, (n, share, runs, mean_len) in expected.items():
        g = got[k]
        assert g[0] == n and g[2] == runs, (k, g, expected[k])
        assert abs(g[1] - share) < 1e-12 and abs(g[3] - mean_len) < 1e-12, (k, g, expected[k])
    assert got[("B", "bull", "bull")] == (6, 6 / 7, 2, 4.0)


LEDGER_SCHEMA = StructType(
    [
        StructField("config_id", StringType()),
        StructField("series_id", StringType()),
        StructField("ts", TimestampType()),
        StructField("should_trade", BooleanType()),
        StructField("pnl_pct", DoubleType()),
    ]
)


def brute_drawdown(pnls):
    cum, peak, best, trough, peak_at_trough = Decimal(0), Decimal(0), Decimal(0), None, None
    for i, p in enumerate(pnls):
        cum += Decimal(repr(p)) if p is not None else Decimal(0)
        peak = max(peak, cum)
        if peak - cum > best:
            best, trough, peak_at_trough = peak - cum, i, peak
    return float(cum), float(best), trough, None if peak_at_trough is None else float(peak_at_trough)


def test_ledger_drawdown_matches_brute_force(spark):
    rng = random.Random(11)
    ledgers = {
        ("c1", "A"): [round(rng.uniform(-5, 5), 4) if rng.random() < 0.7 else 0.0 for _ in range(53)],
        ("c1", "B"): [1.0, 2.0, 0.5, 0.0, 3.0],  # only gains: never falls
        ("c2", "A"): [-1.5, 0.0, 0.0, 2.0, -0.5],  # falls from the starting 0 first
        ("c2", "B"): [2.0, -1.0, 1.0, -1.0, None],  # equal troughs: the first one counts; a null move adds 0
    }
    rows = []
    for (cfg, sid), pnls in ledgers.items():
        for i, p in enumerate(pnls):
            rows.append((cfg, sid, MONDAY + dt.timedelta(weeks=i), p is None or p != 0.0, p))
    rng.shuffle(rows)
    got = {(r.config_id, r.series_id): r for r in ledger_drawdown(spark.createDataFrame(rows, LEDGER_SCHEMA)).collect()}
    assert got.keys() == ledgers.keys()
    for key, pnls in ledgers.items():
        total, max_dd, trough, peak = brute_drawdown(pnls)
        r = got[key]
        assert r.n_weeks == len(pnls)
        assert abs(r.total_pnl_pct - total) < 1e-9 and abs(r.max_drawdown_pct - max_dd) < 1e-9, (key, r)
        if trough is None:
            assert r.trough_ts is None and r.peak_pnl_pct is None
        else:
            assert r.trough_ts == MONDAY + dt.timedelta(weeks=trough), (key, r)
            assert abs(r.peak_pnl_pct - peak) < 1e-9
    assert got[("c2", "B")].max_drawdown_pct == 1.0
    assert got[("c2", "B")].trough_ts == MONDAY + dt.timedelta(weeks=1)
    assert got[("c2", "A")].peak_pnl_pct == 0.0


def test_ledger_frame_gives_the_same_moves_as_the_whole_history(spark):
    """The pruned ledger input must not change a single ledger row."""
    from barwise.operators.signals import bar_moves, ledger_frame

    week = dt.timedelta(weeks=1)
    start = dt.datetime(2025, 1, 6)
    series = {
        "steady": [start - 60 * week + i * week for i in range(120)],  # runs through the year and beyond
        "gap_before": [start - 30 * week, start - 29 * week] + [start + i * week for i in range(10)],
        "starts_in_year": [start + 5 * week + i * week for i in range(8)],
        "stopped_long_ago": [dt.datetime(2015, 1, 5) + i * week for i in range(20)],
        "ends_at_year_end": [dt.datetime(2025, 12, 22), dt.datetime(2025, 12, 29), dt.datetime(2026, 1, 5)],
        "only_next_year": [dt.datetime(2026, 1, 5), dt.datetime(2026, 1, 12)],
    }
    rng = random.Random(5)
    bar_rows, vote_rows = [], []
    for sid, times in series.items():
        for ts in times:
            bar_rows.append((sid, ts, rng.uniform(50, 150)))
            if rng.random() < 0.8:  # some bars have no votes
                up = rng.randint(0, 3)
                vote_rows.append((sid, ts, up, 3 - up, max(up, 3 - up), rng.uniform(0.5, 0.9), int(up >= 2)))
    bars = spark.createDataFrame(bar_rows, "series_id string, ts timestamp, close double")
    consensus = spark.createDataFrame(
        vote_rows,
        "series_id string, ts timestamp, up_votes int, down_votes int, consensus_level int, "
        "avg_confidence double, majority int",
    )
    whole = bar_moves(bars, consensus, 2025)
    pruned = bar_moves(ledger_frame(bars, 2025), consensus, 2025)
    assert whole.count() > 0
    assert whole.exceptAll(pruned).count() == 0 and pruned.exceptAll(whole).count() == 0
    prior = ledger_frame(bars, 2025).filter("ts < '2025-01-01'").collect()
    assert sorted(r.series_id for r in prior) == ["gap_before", "steady"]


def test_equity_curve_week_by_week(spark):
    from barwise.operators.evaluation import equity_curve

    pnls = [-1.5, 2.0, None, -1.0, 3.0]  # a fall from the start, a null move and a new peak
    rows = [("c", "S", MONDAY + dt.timedelta(weeks=i), p is not None, p) for i, p in enumerate(pnls)]
    got = equity_curve(spark.createDataFrame(rows, LEDGER_SCHEMA)).orderBy("ts").collect()
    assert [r.cum_pnl_pct for r in got] == [-1.5, 0.5, 0.5, -0.5, 2.5]
    assert [r.peak_pnl_pct for r in got] == [0.0, 0.5, 0.5, 0.5, 2.5]
    assert [r.drawdown_pct for r in got] == [1.5, 0.0, 0.0, 1.0, 0.0]
