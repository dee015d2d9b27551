"""Feature sets for the direction classifiers and the close forecaster.

Both sets are built in a few layered ``withColumns`` stages over one
``series_id`` partitioning; ``.explain()`` shows one exchange for the whole
set. Non-finite values count as missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import SERIES, TS, finite_or_null, full_window, trailing
from barwise.functions.ema import EmaSpec, with_ema
from barwise.operators import indicators as ind
from barwise.operators.regime import simple_regime_score


def _macd_names():
    out = []
    for f, s, g in ind.MACD_SETS:
        base = f"macd_{f}_{s}_{g}"
        out += [base, f"{base}_signal", f"{base}_hist"]
    return out


DIRECTION_FEATURES = (
    ["close_open_ratio", "high_low_ratio", "close_prev_close_ratio", "volume_prev_volume_ratio", "high_close_ratio"]
    + [f"rsi_{n}" for n in ind.RSI_PERIODS]
    + _macd_names()
    + [f"bb_{n}_{part}" for n in ind.BOLLINGER_PERIODS for part in ("upper", "lower", "width", "position")]
    + [f"williams_r_{n}" for n in ind.WILLIAMS_PERIODS]
    + [f"{kind}_{n}" for n in ind.MOMENTUM_PERIODS for kind in ("momentum", "roc")]
    + [f"{kind}_{n}" for n in ind.VOLATILITY_PERIODS for kind in ("volatility", "atr")]
    + ["volume_ma_ratio_5", "volume_ma_ratio_10", "volume_std_20"]
    + ["bull_score", "bear_score", "regime_diff"]
)

FORECAST_FEATURES = [
    "sma_8", "ema_8", "bbu", "bbm", "bbl", "macd", "macds",
    "fib_236", "fib_382", "fib_500", "fib_618", "fib_786",
    "candle_body", "upper_shadow", "lower_shadow",
]


def direction_feature_columns(bars: DataFrame) -> DataFrame:
    """Bars plus the 51 direction features, non-finite values as null, no row dropped."""
    df = ind.price_ratios(bars)
    df = ind.rsi(df)
    df = ind.macd(df)
    df = ind.bollinger(df)
    df = ind.williams_r(df)
    df = ind.momentum_roc(df)
    df = ind.rolling_volatility(df, annual_period=None)
    df = ind.atr(df)
    df = ind.volume_stats(df, partial=21).drop("volume_ratio_21")
    df = simple_regime_score(df)
    return df.withColumns({c: finite_or_null(c) for c in DIRECTION_FEATURES})


def direction_features(bars: DataFrame, fill: str = "drop") -> DataFrame:
    """The 51 direction features per bar.

    ``fill="drop"`` keeps only complete rows. ``fill="bfill"`` keeps every row
    and fills each gap from the next later value of the series, else 0; that
    copies later values into warm-up rows, so it is only for reproducing older
    results.
    """
    df = direction_feature_columns(bars)
    if fill == "drop":
        df = df.na.drop(subset=list(DIRECTION_FEATURES))
    elif fill == "bfill":
        df = ind.backfill_nulls(df, list(DIRECTION_FEATURES))
    else:
        raise ValueError(f"unknown fill {fill!r}")
    return df


def forecast_feature_columns(bars: DataFrame) -> DataFrame:
    """Bars plus the 15 forecast features, non-finite values as null."""
    df = bars.withColumns(
        {
            "sma_8": full_window(F.avg("close").over(trailing(8)), ["close"], 8),
            "__fc_sd_8": full_window(F.stddev_pop("close").over(trailing(8)), ["close"], 8),
        }
    )
    df = with_ema(
        df,
        [
            EmaSpec("close", 8, "seeded", "ema_8"),
            EmaSpec("close", 6, "seeded", "__fc_ema_6"),
            EmaSpec("close", 13, "seeded", "__fc_ema_13"),
        ],
    )
    df = df.withColumns(
        {
            "bbm": F.col("sma_8"),
            "bbu": F.col("sma_8") + F.lit(2.0) * F.col("__fc_sd_8"),
            "bbl": F.col("sma_8") - F.lit(2.0) * F.col("__fc_sd_8"),
            "macd": F.col("__fc_ema_6") - F.col("__fc_ema_13"),
        }
    )
    df = with_ema(df, [EmaSpec("macd", 5, "seeded", "macds")])
    df = ind.candle_geometry(ind.fibonacci_levels(df))
    df = df.drop("__fc_sd_8", "__fc_ema_6", "__fc_ema_13")
    return df.withColumns({c: finite_or_null(c) for c in FORECAST_FEATURES})


def forecast_features(bars: DataFrame) -> DataFrame:
    """The 15 forecast features; rows with any missing or non-finite value are dropped."""
    return forecast_feature_columns(bars).na.drop(subset=FORECAST_FEATURES)


def select_keyed(df: DataFrame, columns) -> DataFrame:
    return df.select(SERIES, TS, *columns)
