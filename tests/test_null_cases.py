"""Bars without a delivery number or with single missing prices keep all that they have."""

from __future__ import annotations

import datetime as dt

from barwise.operators.bars import merge_dedup_bars
from barwise.operators.evaluation import COHORTS
from barwise.operators.indicators import candle_geometry, williams_r

BAR = "series_id string, ts timestamp, open double, high double, low double, close double, volumefrom double, volumeto double, ingest_seq long"


def _bar(day, open_=1.0, high=3.0, low=0.5, close=2.0, seq=None):
    return ("A", dt.datetime(2024, 1, 1) + dt.timedelta(days=day), open_, high, low, close, 1.0, 1.0, seq)


def test_bars_without_delivery_number_survive_every_rerun(spark):
    bars = spark.createDataFrame([_bar(0), _bar(1, close=5.0), _bar(1, close=7.0, seq=4)], BAR)
    once = merge_dedup_bars(bars)
    for result in (once, merge_dedup_bars(once.unionByName(bars.where("ingest_seq is null and close = 2.0")))):
        assert sorted(r.close for r in result.collect()) == [2.0, 7.0]


def test_williams_needs_only_the_current_close(spark):
    bars = spark.createDataFrame([_bar(0, close=None), _bar(1), _bar(2, close=None)], BAR)
    rows = williams_r(bars, periods=(2,)).orderBy("ts").collect()
    assert [r.williams_r_2 for r in rows] == [None, -40.0, None]


def test_candle_parts_need_only_their_own_prices(spark):
    row = candle_geometry(spark.createDataFrame([_bar(0, high=None)], BAR)).first()
    assert (row.candle_body, row.upper_shadow, row.lower_shadow) == (1.0, None, 0.5)


def test_upper_cohort_is_open_ended():
    assert {name: hi for name, _, hi in COHORTS}["level_2plus"] is None
