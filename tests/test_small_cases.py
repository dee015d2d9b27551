"""Exact results on small series built here, including warm-up, ties and gate edges."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from barwise.functions.ema import EmaSpec, with_ema
from barwise.operators import indicators as ind
from barwise.operators.regime import regime_classify
from barwise.operators.signals import consensus_vote, vote_consensus

MONDAY = dt.datetime(2024, 1, 1)


def bars(spark, highs, lows, closes, series="S1"):
    rows = [
        Row(series_id=series, ts=MONDAY + dt.timedelta(weeks=i), open=c, high=h, low=lo, close=c,
            volumefrom=1.0, volumeto=1.0)
        for i, (h, lo, c) in enumerate(zip(highs, lows, closes))
    ]
    return spark.createDataFrame(rows)


def column(df, name):
    return [r[name] for r in df.orderBy("ts").select(name).collect()]


def approx(values, expected):
    assert len(values) == len(expected)
    for v, e in zip(values, expected):
        if e is None:
            assert v is None
        else:
            assert v is not None and math.isclose(v, e, rel_tol=1e-6, abs_tol=1e-9), (values, expected)


HIGH = [11, 13, 12, 15, 14, 15]
LOW = [9, 10, 10, 13, 14, 12]
CLOSE = [10, 12, 11, 14, 14, 13]


@pytest.fixture
def small(spark):
    return bars(spark, [float(x) for x in HIGH], [float(x) for x in LOW], [float(x) for x in CLOSE])


def test_sma_and_sd(small):
    df = ind.bollinger(ind.sma(small, full=(3,), partial=()), periods=(3,), k=1.0)
    approx(column(df, "sma_3"), [None, None, 11, 12.333333, 13, 13.666667])
    upper = column(df, "bb_3_upper")
    sd = [None if u is None else u - m for u, m in zip(upper, column(df, "sma_3"))]
    approx(sd, [None, None, 1, 1.527525, 1.732051, 0.577350])


def test_ema_three_conventions(small):
    df = ind.ema(small, span=3)
    approx(column(df, "ema_adjusted"), [10, 11.333333, 11.142857, 12.666667, 13.354839, 13.174603])
    approx(column(df, "ema_recursive"), [10, 11, 11, 12.5, 13.25, 13.125])
    approx(column(df, "ema_seeded"), [None, None, 11, 12.5, 13.25, 13.125])


def test_rsi_atr_williams(small):
    df = ind.williams_r(ind.atr(ind.rsi(small, periods=(3,)), periods=(3,)), periods=(3,))
    approx(column(df, "rsi_3"), [None, None, 66.666667, 83.333333, 75, 75])
    approx(column(df, "atr_3"), [None, None, 2.333333, 3, 2, 2.333333])
    approx(column(df, "williams_r_3"), [None, None, -50, -20, -20, -66.666667])


def test_rsi_rising_and_flat(spark):
    rising = bars(spark, [1.0] * 6, [1.0] * 6, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0])
    approx(column(ind.rsi(rising, periods=(3,)), "rsi_3")[2:], [100.0] * 4)
    flat = bars(spark, [1.0] * 6, [1.0] * 6, [5.0] * 6)
    assert column(ind.rsi(flat, periods=(3,)), "rsi_3")[2:] == [None] * 4
    approx(column(ind.rsi(flat, periods=(3,), flat="zero"), "rsi_3")[2:], [0.0] * 4)
    bands = ind.bollinger(flat, periods=(3,))
    assert column(bands, "bb_3_position")[2:] == [None] * 4


def _reference_ema(xs, span, mode):
    a = 2.0 / (span + 1)
    out, num, den, e, seen, total = [], 0.0, 0.0, None, 0, 0.0
    for x in xs:
        if x is None:
            out.append(None)
            continue
        seen += 1
        total += x
        if mode == "adjusted":
            num, den = x + (1 - a) * num, 1 + (1 - a) * den
            out.append(num / den)
        elif mode == "recursive":
            e = x if e is None else a * x + (1 - a) * e
            out.append(e)
        else:
            if seen < span:
                out.append(None)
            elif seen == span:
                e = total / span
                out.append(e)
            else:
                e = a * x + (1 - a) * e
                out.append(e)
    return out


@pytest.mark.parametrize("span", [3, 12, 39])
def test_ema_long_series_across_blocks(spark, span):
    rnd = random.Random(span)
    price, xs = 100.0, []
    for i in range(3000):
        price *= math.exp(rnd.gauss(0, 0.05))
        xs.append(None if i % 97 == 5 else price)
    rows = [Row(series_id="L", ts=MONDAY + dt.timedelta(weeks=i), close=x) for i, x in enumerate(xs)]
    df = with_ema(spark.createDataFrame(rows, "series_id string, ts timestamp, close double"),
                  [EmaSpec("close", span, m, m) for m in ("adjusted", "recursive", "seeded")])
    got = df.orderBy("ts").collect()
    for mode in ("adjusted", "recursive", "seeded"):
        want = _reference_ema(xs, span, mode)
        for r, w in zip(got, want):
            if w is None:
                assert r[mode] is None
            else:
                assert math.isclose(r[mode], w, rel_tol=1e-11), (mode, r[mode], w)


def test_series_do_not_affect_each_other(spark):
    a = bars(spark, [float(x) for x in HIGH], [float(x) for x in LOW], [float(x) for x in CLOSE], "A")
    b = bars(spark, [50.0] * 6, [40.0] * 6, [45.0, 41.0, 49.0, 42.0, 48.0, 43.0], "B")
    both = ind.macd(a.unionByName(b), sets=((3, 5, 2),)).filter(F.col("series_id") == "A")
    alone = ind.macd(a, sets=((3, 5, 2),))
    assert column(both, "macd_3_5_2_hist") == column(alone, "macd_3_5_2_hist")


def test_results_ignore_partitioning(spark, small):
    shuffled = small.repartition(7)
    approx(column(ind.rsi(shuffled, periods=(3,)), "rsi_3"), [None, None, 66.666667, 83.333333, 75, 75])


def test_regime_boundaries_compare_doubles(spark):
    df = spark.createDataFrame([Row(bull_score=0.55, bear_score=0.35), Row(bull_score=0.45, bear_score=0.25)])
    labels = [r.regime for r in regime_classify(df).collect()]
    assert labels == ["bull", "consolidation"]


def test_consensus_gate_edges(spark):
    from barwise.sources.configs import StrategyConfig

    ts = MONDAY
    votes = spark.createDataFrame(
        [Row(series_id="S", ts=ts, model=m, p_up=p) for m, p in (("a", 0.625), ("b", 0.625), ("c", 0.0))]
    )
    cons = vote_consensus(votes)
    row = cons.collect()[0]
    assert (row.up_votes, row.down_votes, row.consensus_level, row.majority) == (2, 1, 2, 1)
    assert row.avg_confidence == 0.75
    configs = [StrategyConfig("g75", 2, 0.75, False, 0), StrategyConfig("q3", 3, 0.5, False, 0),
               StrategyConfig("auto", 3, 0.5, False, 0, "auto")]
    out = {r.config_id: r for r in consensus_vote(cons, configs).collect()}
    assert out["g75"].should_trade and out["g75"].prediction == 1
    assert not out["q3"].should_trade and out["q3"].prediction is None
    assert out["auto"].should_trade and out["auto"].prediction == 1


def test_week_boundary_and_first_open(spark):
    from barwise.operators.bars import resample_ohlcv

    sunday = dt.datetime(2024, 1, 7, 23, 0)
    rows = [
        Row(series_id="S", ts=sunday, open=1.0, high=2.0, low=0.5, close=1.5, volumefrom=None, volumeto=None),
        Row(series_id="S", ts=sunday + dt.timedelta(hours=1), open=None, high=3.0, low=1.0, close=2.0,
            volumefrom=1.0, volumeto=2.0),
        Row(series_id="S", ts=sunday + dt.timedelta(hours=2), open=2.5, high=2.6, low=2.4, close=None,
            volumefrom=1.0, volumeto=2.0),
    ]
    schema = "series_id string, ts timestamp, open double, high double, low double, close double, " \
             "volumefrom double, volumeto double"
    weeks = resample_ohlcv(spark.createDataFrame(rows, schema)).orderBy("ts").collect()
    assert [w.ts for w in weeks] == [dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 8)]
    assert weeks[0].volumeto == 0.0 and weeks[0].n_bars == 1
    assert (weeks[1].open, weeks[1].close, weeks[1].high, weeks[1].n_bars) == (2.5, 2.0, 3.0, 2)


def test_equal_closes_have_no_macd(spark):
    from barwise.operators.regime import regime_scores, trailing_regime_scores

    rows = [(f"{price}", MONDAY + dt.timedelta(weeks=i), price, price, price, price, 1.0, 1.0)
            for price in (0.1, 1234.56) for i in range(120)]
    bars = spark.createDataFrame(rows, "series_id string, ts timestamp, open double, high double, low double, close double, "
                                 "volumefrom double, volumeto double")
    assert ind.macd(bars).where("macd_12_26_9 <> 0 or macd_12_26_9_hist <> 0").count() == 0
    for scored, first in ((regime_scores(bars), 14), (trailing_regime_scores(bars), 51)):
        for price in ("0.1", "1234.56"):
            scores = [(r.bull_score, r.bear_score) for r in scored.where(f"series_id = '{price}'").orderBy("ts").collect()]
            assert set(scores[first:]) == {(0.0, 0.15)}


def test_few_votes_need_fewer_in_agreement(spark):
    from barwise.operators.evaluation import quorum_rule_study
    from barwise.operators.signals import ledger_by_quorum
    from barwise.sources.configs import StrategyConfig

    vote = "struct<up_votes:int,down_votes:int,consensus_level:int,avg_confidence:double,majority:int>"
    votes = [(2, 1, 2, 0.75, 1), (3, 0, 3, 0.75, 1), (1, 0, 1, 0.9, 1), (3, 2, 3, 0.8, 0), (4, 1, 4, 0.8, 1)]
    moves = spark.createDataFrame(
        [("S", MONDAY + dt.timedelta(weeks=i), i + 1, 100.0, 102.0, 2.0, 1, v, v) for i, v in enumerate(votes)],
        f"series_id string, ts timestamp, week int, close double, next_close double, price_change_pct double, actual_direction int, "
        f"cons_0 {vote}, cons_1 {vote}")
    configs = [StrategyConfig("c", level, 0.72, False, 0, quorum) for level, quorum in ((3, "stated"), (3, "auto"))]
    row = quorum_rule_study(ledger_by_quorum(moves, configs)).first()
    assert (row.stated_trades, row.applied_trades, row.added_trades, row.dropped_trades) == (3, 4, 1, 0)
    assert (row.stated_accuracy, row.applied_accuracy) == (2 / 3, 3 / 4)
    assert (row.stated_pnl_pct, row.applied_pnl_pct) == (2.0, 4.0)
