"""Rule-scored market regimes: bull, bear or consolidation.

Scores are sums of integer points turned into fractions at the end, so that
thresholds compare the same doubles everywhere. A rule whose input is null
never fires (``when(...).otherwise(0)``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import SERIES, TS, div, exact_mean, full_window, series_window, trailing
from barwise.operators import indicators as ind

# Points of the full regime detector: (input, bull test, bear test, points).
# Bull and bear tests mirror each other around zero or a neutral level.
PRICE_VS_MA_POINTS = ((21, 0.05, 10), (50, 0.10, 15), (100, 0.15, 15))
ALIGNMENT_POINTS = 15
RSI_POINTS = ((60.0, 40.0, 10), (70.0, 30.0, 5))
MACD_POINTS = 10
MOMENTUM_12_LEVEL, MOMENTUM_12_POINTS = 0.2, 10
HIGH_VOL_MOMENTUM_POINTS = 5
LOW_VOL_PENALTY = 5
VOLUME_SPIKE_LEVEL, VOLUME_SPIKE_POINTS = 1.5, 10
REGIME_GAP, REGIME_FLOOR = 0.2, 0.4
TRAILING_ROWS, TRAILING_MIN_HISTORY = 101, 50


def _pts(cond, points: int):
    return F.when(cond, F.lit(points)).otherwise(F.lit(0))


def simple_regime_score(df: DataFrame) -> DataFrame:
    """``bull = 0.5 [close > sma_20] + 0.3 [sma_20 > sma_50] + 0.2 [rsi_14 > 50]``."""
    df = df.withColumns(
        {f"sma_{n}": full_window(exact_mean("close", trailing(n)), ["close"], n) for n in (20, 50)}
    )
    df = ind.rsi(df, periods=(14,), prefix="__sr_rsi")
    tenths = (
        _pts(F.col("close") > F.col("sma_20"), 5)
        + _pts(F.col("sma_20") > F.col("sma_50"), 3)
        + _pts(F.col("__sr_rsi_14") > 50, 2)
    )
    df = df.withColumn("__sr_tenths", tenths)
    return df.withColumns(
        {
            "bull_score": F.col("__sr_tenths") / F.lit(10.0),
            "bear_score": (F.lit(10) - F.col("__sr_tenths")) / F.lit(10.0),
            "regime_diff": (F.lit(2) * F.col("__sr_tenths") - F.lit(10)) / F.lit(10.0),
        }
    ).drop("sma_20", "sma_50", "__sr_rsi_14", "__sr_tenths")


def regime_inputs(df: DataFrame, macd_hist: bool = True) -> DataFrame:
    """Every input of the full detector except, optionally, the MACD histogram."""
    df = ind.trend_alignment(df)
    df = ind.rsi(df, periods=(14,), flat="zero", prefix="regime_rsi")
    df = ind.momentum_roc(df, periods=(4, 12), roc=False)
    df = ind.rolling_quantile_flags(df)
    df = ind.volume_stats(df, ratios=(), dispersion=20, partial=21).drop("volume_std_20")
    df = ind.one_bar_return(df, "regime_ret")
    if macd_hist:
        df = ind.macd(df, sets=((12, 26, 9),), mode="recursive",
                      names={(12, 26, 9): ("__rg_line", "__rg_signal", "macd_hist")})
        df = df.drop("__rg_line", "__rg_signal")
    return df


def _points(bull: bool):
    sign = 1.0 if bull else -1.0

    def beyond(c, level):
        return F.col(c) > level if bull else F.col(c) < -level

    terms = [_pts(beyond(f"price_vs_ma_{n}", lvl), p) for n, lvl, p in PRICE_VS_MA_POINTS]
    terms.append(_pts(F.col("ma_alignment") >= 0.5 if bull else F.col("ma_alignment") <= -0.5, ALIGNMENT_POINTS))
    for hi, lo, p in RSI_POINTS:
        terms.append(_pts(F.col("regime_rsi_14") > hi if bull else F.col("regime_rsi_14") < lo, p))
    terms.append(_pts(F.col("macd_hist") * sign > 0, MACD_POINTS))
    terms.append(_pts(beyond("momentum_12", MOMENTUM_12_LEVEL), MOMENTUM_12_POINTS))
    terms.append(_pts(F.col("high_vol") & (F.col("momentum_4") * sign > 0), HIGH_VOL_MOMENTUM_POINTS))
    terms.append(-_pts(F.col("low_vol"), LOW_VOL_PENALTY))
    terms.append(
        _pts((F.col("volume_ratio_21") > VOLUME_SPIKE_LEVEL) & (F.col("regime_ret") * sign > 0), VOLUME_SPIKE_POINTS)
    )
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total


def _score(points):
    return F.least(F.greatest(points, F.lit(0)), F.lit(100)) / F.lit(100.0)


REGIME_INPUT_COLUMNS = (
    "price_vs_ma_21", "price_vs_ma_50", "price_vs_ma_100", "ma_alignment", "regime_rsi_14",
    "momentum_4", "momentum_12", "high_vol", "low_vol", "volume_ratio_21", "regime_ret", "macd_hist",
)


def score_from_inputs(df: DataFrame) -> DataFrame:
    return df.withColumns({"bull_score": _score(_points(True)), "bear_score": _score(_points(False))})


def regime_scores(df: DataFrame) -> DataFrame:
    """Bull and bear scores from trend, momentum, volatility and volume rules."""
    return score_from_inputs(regime_inputs(df)).drop(*REGIME_INPUT_COLUMNS)


def regime_classify(df: DataFrame) -> DataFrame:
    """Label each bar from its scores; needs ``bull_score`` and ``bear_score``."""
    bull, bear = F.col("bull_score"), F.col("bear_score")
    is_bull = ((bull - bear) > REGIME_GAP) & (bull > REGIME_FLOOR)
    is_bear = ((bear - bull) > REGIME_GAP) & (bear > REGIME_FLOOR)
    return df.withColumns(
        {
            "regime": F.when(is_bull, "bull").when(is_bear, "bear").otherwise("consolidation"),
            "regime_strength": F.when(is_bull, bull).when(is_bear, bear).otherwise(1 - F.abs(bull - bear)),
        }
    )


def _restarted_macd_hist(fast: int = 12, slow: int = 26, signal: int = 9, rows: int = TRAILING_ROWS):
    """MACD histogram of recursive EMAs that restart ``rows - 1`` bars back.

    The non-null closes of the frame, measured from the first, are folded in
    order with a struct accumulator, so each bar costs ``rows`` steps and no
    more, and equal closes give exactly 0.
    """
    af, asl, ag = (2.0 / (n + 1.0) for n in (fast, slow, signal))
    fold = f"""aggregate(transform(__tr_closes, x -> x - __tr_closes[0]),
        named_struct('n', 0, 'f', 0D, 's', 0D, 'g', 0D),
        (acc, x) -> CASE WHEN acc.n = 0
            THEN named_struct('n', 1, 'f', x, 's', x, 'g', 0D)
            ELSE named_struct('n', acc.n + 1,
                 'f', {af!r}D * x + {1 - af!r}D * acc.f,
                 's', {asl!r}D * x + {1 - asl!r}D * acc.s,
                 'g', {ag!r}D * (({af!r}D * x + {1 - af!r}D * acc.f) - ({asl!r}D * x + {1 - asl!r}D * acc.s))
                      + {1 - ag!r}D * acc.g)
            END,
        acc -> (acc.f - acc.s) - acc.g)"""
    return F.expr(fold)


def trailing_regime_scores(df: DataFrame, rows: int = TRAILING_ROWS, min_history: int = TRAILING_MIN_HISTORY) -> DataFrame:
    """Scores each bar as if the series began ``rows - 1`` bars before it.

    Every rule input except the MACD histogram already fits inside ``rows``
    bars, so only the histogram is recomputed per bar, from EMAs that restart
    at the cut. Bars with fewer than ``min_history`` earlier bars score 0.5 /
    0.5.
    """
    df = regime_inputs(df, macd_hist=False)
    w = series_window()
    df = df.withColumns(
        {
            "__tr_closes": F.collect_list("close").over(trailing(rows)),
            "__tr_n": F.row_number().over(w),
        }
    )
    df = df.withColumn("macd_hist", F.when(F.col("close").isNotNull(), _restarted_macd_hist(rows=rows)))
    df = score_from_inputs(df)
    early = F.col("__tr_n") <= min_history
    df = df.withColumns(
        {
            "bull_score": F.when(early, F.lit(0.5)).otherwise(F.col("bull_score")),
            "bear_score": F.when(early, F.lit(0.5)).otherwise(F.col("bear_score")),
        }
    )
    df = df.withColumn("regime_diff", F.col("bull_score") - F.col("bear_score"))
    return df.drop("__tr_closes", "__tr_n", *REGIME_INPUT_COLUMNS)


def regime_table(bars: DataFrame) -> DataFrame:
    """Bars with scores, label, strength and the forward return of each bar."""
    return ind.forward_labels(regime_classify(regime_scores(bars)))


def regime_indicators(bars: DataFrame) -> DataFrame:
    """Every bar with the trend, momentum, volatility and volume indicators behind its scores and label."""
    df = regime_inputs(ind.momentum_roc(bars, periods=(26,), roc=False), macd_hist=False)
    df = ind.macd(df, sets=((12, 26, 9),), mode="recursive", names={(12, 26, 9): ("macd", "macd_signal", "macd_hist")})
    df = ind.rolling_volatility(df, periods=(21,), annual_period=21)
    df = df.withColumns({f"ma_{n}": exact_mean("close", trailing(n)) for n in (21, 50, 100)})
    df = df.withColumns({
        "volume_ma_21": F.avg("volumeto").over(trailing(21)),
        "bb_width": div(2 * full_window(F.stddev_samp("close").over(trailing(21)), ["close"], 21), F.col("ma_21")),
    })
    return regime_classify(score_from_inputs(df)).select(
        SERIES, TS, "close", *[f"{c}_{n}" for c in ("ma", "price_vs_ma") for n in (21, 50, 100)], "ma_alignment",
        F.col("regime_rsi_14").alias("rsi_14"), "macd", "macd_signal", "macd_hist", F.col("regime_ret").alias("return_1"),
        F.col("annual_volatility_21").alias("volatility"), "bb_width", "volume_ma_21", "volume_ratio_21",
        "momentum_4", "momentum_12", "momentum_26", "bull_score", "bear_score", "regime", "regime_strength")


def regime_distribution(regimes: DataFrame) -> DataFrame:
    """Per series and regime: bars, share of the series' bars and mean strength."""
    from pyspark.sql import Window

    g = regimes.groupBy(SERIES, "regime").agg(
        F.count(F.lit(1)).alias("n_bars"), F.avg("regime_strength").alias("avg_strength")
    )
    total = F.sum("n_bars").over(Window.partitionBy(SERIES))
    return g.select(SERIES, "regime", "n_bars", (F.col("n_bars") / total).alias("share"), "avg_strength")


def regime_forward_returns(regimes: DataFrame) -> DataFrame:
    """Per series and regime: mean next-bar return in percent and share of up bars.

    The last bar has no forward return; it stays in the denominator of the up
    share.
    """
    return regimes.groupBy(SERIES, "regime").agg(
        (F.lit(100.0) * F.avg("forward_return")).alias("avg_forward_return_pct"),
        (F.count(F.when(F.col("next_close") > F.col("close"), 1)) / F.count(F.lit(1))).alias("up_probability"),
    )


def current_regime(regimes: DataFrame) -> DataFrame:
    """The regime at each series' latest bar."""
    last = regimes.groupBy(SERIES).agg(
        F.max_by(F.struct(TS, "close", "regime", "regime_strength"), TS).alias("__last")
    )
    return last.select(SERIES, "__last.*")



def regime_transitions(regimes: DataFrame) -> DataFrame:
    """Per series: how often each regime follows each other one, and how long its runs last.

    Each pair of consecutive bars of a series is one transition; a bar that
    keeps the regime of the bar before it is a transition to the same regime.
    ``transition_share`` is the share of the from-regime's transitions that go
    to the to-regime (the estimated transition probability). ``n_runs`` and
    ``mean_run_length`` describe the maximal runs of consecutive bars in the
    from-regime; the series' last run is still open and counts with the length
    seen so far. A regime held only by the last bar has no outgoing transition
    and so no row.

    Runs are measured in the same ordered pass over each series that finds the
    next regime, so the only shuffles after it carry per-series aggregates.
    """
    from pyspark.sql import Window

    w = series_window()
    regime, nxt = F.col("regime"), F.col("__next")
    df = regimes.select(
        SERIES,
        TS,
        "regime",
        F.lead("regime").over(w).alias("__next"),
        F.row_number().over(w).alias("__rn"),
        (~F.lag("regime").over(w).eqNullSafe(regime)).alias("__new_run"),
    )
    run_start = F.max(F.when(F.col("__new_run"), F.col("__rn"))).over(
        w.rowsBetween(Window.unboundedPreceding, 0)
    )
    run_end = nxt.isNull() | (nxt != regime)
    df = df.withColumn("__run_len", F.when(run_end, F.col("__rn") - run_start + 1))
    pairs = df.groupBy(SERIES, "regime", "__next").agg(
        F.count(F.lit(1)).alias("__n"),
        F.count("__run_len").alias("__runs"),
        F.sum("__run_len").alias("__run_bars"),
    )
    per_from = Window.partitionBy(SERIES, "regime")
    n_transitions = F.when(nxt.isNotNull(), F.col("__n"))
    out = pairs.select(
        SERIES,
        F.col("regime").alias("from_regime"),
        F.col("__next").alias("to_regime"),
        n_transitions.alias("n_transitions"),
        (n_transitions / F.sum(n_transitions).over(per_from)).alias("transition_share"),
        F.sum("__runs").over(per_from).alias("n_runs"),
        (F.sum("__run_bars").over(per_from) / F.sum("__runs").over(per_from)).alias("mean_run_length"),
    )
    return out.filter(F.col("to_regime").isNotNull())
