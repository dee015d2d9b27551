"""Indicator, feature-set and regime jobs over the weekly bars of a table folder.

Each job reads ``weekly_bars`` from ``tables_dir``, keeps the earliest
delivery of each ``(series_id, ts)`` with NaN as null, and returns one
DataFrame. Column lists match the documented output of each job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.columns import SERIES, TS
from barwise.operators import bars as bar_ops
from barwise.operators import indicators as ind
from barwise.operators import regime as rg
from barwise.operators.features import (
    DIRECTION_FEATURES,
    FORECAST_FEATURES,
    direction_features,
    forecast_features,
)
from barwise.sources.tables import read_table, run_folder


def clean_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly bars of the folder: the earliest delivery of each (series_id, ts), NaN prices and volumes as null."""
    return bar_ops.clean_bars(read_table(spark, tables_dir, "weekly_bars"))


def _keyed(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(SERIES, TS, *cols)


def weekly_price_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weekly bar: close/open, high/low, close/previous close, volume/previous volume and high/close."""
    return _keyed(ind.price_ratios(clean_weekly(spark, tables_dir)), *DIRECTION_FEATURES[:5])


def weekly_momentum_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Momentum and rate of change of the weekly close over 5, 10 and 20 bars."""
    cols = [f"{k}_{n}" for n in ind.MOMENTUM_PERIODS for k in ("momentum", "roc")]
    return _keyed(ind.momentum_roc(clean_weekly(spark, tables_dir)), *cols)


def weekly_sma(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving averages of the weekly close: sma_n over full windows only, ma_n over whatever the window holds."""
    return _keyed(ind.sma(clean_weekly(spark, tables_dir)), "sma_8", "sma_20", "sma_50", "ma_21", "ma_50", "ma_100")


def weekly_ema(spark: SparkSession, tables_dir: str, span: int = 12) -> DataFrame:
    """EMAs of the weekly close in the weight-adjusted, plain recursive and mean-seeded conventions."""
    return _keyed(ind.ema(clean_weekly(spark, tables_dir), span=span), "ema_adjusted", "ema_recursive", "ema_seeded")


def weekly_macd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MACD line, signal and histogram of the weekly close for each parameter set of the direction features."""
    cols = [c for c in DIRECTION_FEATURES if c.startswith("macd_")]
    return _keyed(ind.macd(clean_weekly(spark, tables_dir)), *cols)


def weekly_rsi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Relative strength index of the weekly close over 7, 14, 21 and 28 bars, with simple-mean gains and losses."""
    return _keyed(ind.rsi(clean_weekly(spark, tables_dir)), *[f"rsi_{n}" for n in ind.RSI_PERIODS])


def weekly_bollinger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bollinger bands of the weekly close over 13, 21 and 34 bars, with band width and position in the band."""
    cols = [c for c in DIRECTION_FEATURES if c.startswith("bb_")]
    return _keyed(ind.bollinger(clean_weekly(spark, tables_dir)), *cols)


def weekly_williams_r(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Williams %R of the weekly bars over 14, 21 and 28 bars."""
    return _keyed(ind.williams_r(clean_weekly(spark, tables_dir)), *[f"williams_r_{n}" for n in ind.WILLIAMS_PERIODS])


def weekly_atr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average true range of the weekly bars over 7, 14 and 21 bars (simple mean of true ranges)."""
    return _keyed(ind.atr(clean_weekly(spark, tables_dir)), *[f"atr_{n}" for n in ind.ATR_PERIODS])


def weekly_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rolling sample standard deviation of one-bar returns over 7, 14 and 21 bars, and its annualised 21-bar form."""
    cols = [f"volatility_{n}" for n in ind.VOLATILITY_PERIODS] + ["annual_volatility_21"]
    return _keyed(ind.rolling_volatility(clean_weekly(spark, tables_dir)), *cols)


def weekly_volume_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume against its 5- and 10-bar means, its 20-bar dispersion and its ratio to a 21-bar mean."""
    cols = ["volume_ma_ratio_5", "volume_ma_ratio_10", "volume_std_20", "volume_ratio_21"]
    return _keyed(ind.volume_stats(clean_weekly(spark, tables_dir)), *cols)


def weekly_volatility_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """High- and low-volatility weeks judged against the trailing 52-bar distribution of volatility."""
    return _keyed(ind.rolling_quantile_flags(clean_weekly(spark, tables_dir)), "high_vol", "low_vol")


def weekly_trend_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of the close from its 21-, 50- and 100-bar averages and whether the averages line up."""
    cols = ["price_vs_ma_21", "price_vs_ma_50", "price_vs_ma_100", "ma_alignment"]
    return _keyed(ind.trend_alignment(clean_weekly(spark, tables_dir)), *cols)


def weekly_forward_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next bar's close, the forward return and the up (1) or not-up (0) label of every weekly bar."""
    return _keyed(ind.forward_labels(clean_weekly(spark, tables_dir)), "next_close", "forward_return", "direction")


def weekly_sequence_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every bar with eight earlier bars: those bars' values, oldest first, and the bar's close as target."""
    df = ind.sequence_windows(clean_weekly(spark, tables_dir))
    return _keyed(df, "window", F.col("close").alias("target_close"))


def weekly_fibonacci_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fibonacci retracement levels between each weekly bar's high and low."""
    cols = [f"fib_{name}" for name, _ in ind.FIBONACCI_RATIOS]
    return _keyed(ind.fibonacci_levels(clean_weekly(spark, tables_dir)), *cols)


def weekly_candle_geometry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candle body and upper and lower shadows of each weekly bar."""
    return _keyed(ind.candle_geometry(clean_weekly(spark, tables_dir)), "candle_body", "upper_shadow", "lower_shadow")


def weekly_drop_non_finite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly bars whose prices and volumes are all present and finite."""
    df = bar_ops.drop_non_finite(clean_weekly(spark, tables_dir))
    return _keyed(df, "open", "high", "low", "close", "volumefrom", "volumeto")


def weekly_direction_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 51 direction features of every weekly bar, complete rows only."""
    return _keyed(direction_features(clean_weekly(spark, tables_dir)), *DIRECTION_FEATURES)


def weekly_backfilled_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 51 direction features with gaps filled from later values of the series (then 0), every row kept."""
    return _keyed(direction_features(clean_weekly(spark, tables_dir), fill="bfill"), *DIRECTION_FEATURES)


def weekly_forecast_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 close-forecasting features of every weekly bar, complete rows only."""
    return _keyed(forecast_features(clean_weekly(spark, tables_dir)), *FORECAST_FEATURES)


def weekly_series_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: first and last weekly bar, number of bars and Mondays without a bar."""
    return bar_ops.series_coverage(clean_weekly(spark, tables_dir))


def weekly_recent_bars(spark: SparkSession, tables_dir: str, n_bars: int = 52, n_regimes: int = 10) -> DataFrame:
    """Chart data: the last ``n_bars`` bars and last ``n_regimes`` regimes per series, oldest first."""
    from pyspark.sql import Window

    df = rg.regime_classify(rg.regime_scores(clean_weekly(spark, tables_dir)))
    newest = Window.partitionBy(SERIES).orderBy(F.col(TS).desc())
    df = df.withColumn("__rank", F.row_number().over(newest)).filter(F.col("__rank") <= n_bars)
    return df.groupBy(SERIES).agg(
        F.sort_array(F.collect_list(F.struct(TS, "close", "high", "low"))).alias("bars"),
        F.sort_array(
            F.collect_list(F.when(F.col("__rank") <= n_regimes, F.struct(TS, "regime", "regime_strength")))
        ).alias("last_regimes"),
    )


def weekly_simple_regime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bull and bear points of the three-rule quick regime score and their difference, per weekly bar."""
    return _keyed(rg.simple_regime_score(clean_weekly(spark, tables_dir)), "bull_score", "bear_score", "regime_diff")


def weekly_regime_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bull and bear scores of every weekly bar from the trend, momentum, volatility and volume rules."""
    return _keyed(rg.regime_scores(clean_weekly(spark, tables_dir)), "bull_score", "bear_score")


def weekly_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regime label (bull, bear or consolidation) and strength of every weekly bar."""
    return _keyed(rg.regime_classify(rg.regime_scores(clean_weekly(spark, tables_dir))), "regime", "regime_strength")


def weekly_trailing_regimes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regime scores of each bar recomputed from its own trailing 101 bars only, as a live detector sees them."""
    df = rg.trailing_regime_scores(clean_weekly(spark, tables_dir))
    return _keyed(df, "bull_score", "bear_score", "regime_diff")


def weekly_regime_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and regime: number of bars, share of the series' bars and mean strength."""
    return rg.regime_distribution(rg.regime_table(clean_weekly(spark, tables_dir)))


def weekly_regime_forward_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series and regime: mean next-week return in percent and the share of up weeks."""
    return rg.regime_forward_returns(rg.regime_table(clean_weekly(spark, tables_dir)))


def weekly_current_regime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regime and strength at each series' latest weekly bar."""
    return rg.current_regime(rg.regime_table(clean_weekly(spark, tables_dir)))


def weekly_regime_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How persistent the regime labels are: transition counts, shares and run lengths."""
    return rg.regime_transitions(rg.regime_classify(rg.regime_scores(clean_weekly(spark, tables_dir))))


def dashboard_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: data range, bar count, latest close and regime."""
    bars = clean_weekly(spark, tables_dir)
    coverage = bar_ops.series_coverage(bars).select(SERIES, "start_ts", "end_ts", "total_weeks")
    current = rg.current_regime(rg.regime_table(bars)).drop(TS)
    return coverage.join(current, SERIES, "left").select(
        SERIES, "start_ts", "end_ts", "total_weeks", "close", "regime", "regime_strength"
    )


REGIME_TABLE_COLUMNS = ("close", "bull_score", "bear_score", "regime", "regime_strength", "forward_return")


def regime_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score every bar, write the regime table, then report from the written table.

    The distribution, forward returns and current regime are written beside
    the table; all three read the written table instead of recomputing it.
    """
    out = output_dir or run_folder(spark, "regime_report")
    table = _keyed(rg.regime_table(clean_weekly(spark, tables_dir)), *REGIME_TABLE_COLUMNS, "next_close")
    table.write.mode("overwrite").parquet(f"{out}/regimes")
    stored = spark.read.parquet(f"{out}/regimes")
    rg.regime_distribution(stored).write.mode("overwrite").parquet(f"{out}/distribution")
    rg.regime_forward_returns(stored).write.mode("overwrite").parquet(f"{out}/forward_returns")
    rg.current_regime(stored).write.mode("overwrite").parquet(f"{out}/current")
    return stored.select(SERIES, TS, *REGIME_TABLE_COLUMNS)
