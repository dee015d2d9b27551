"""Technical indicators over bars, one ``withColumns`` layer per dependency level.

All windows use ``partitionBy(series_id).orderBy(ts)``, so a whole indicator
set costs one shuffle and one sort; stacked window layers reuse both. Frames
count rows. ``full_window`` applies the rolling-window rule that an n-row
value needs n complete rows. Divisions use ``try_divide`` (null on zero).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import (
    div,
    exact_mean,
    full_window,
    is_first_row,
    running,
    series_window,
    trailing,
)
from barwise.functions.ema import EmaSpec, with_ema

# Parameter sets of the direction feature set.
RSI_PERIODS = (7, 14, 21, 28)
MACD_SETS = ((12, 26, 9), (5, 13, 5), (19, 39, 9))
BOLLINGER_PERIODS = (13, 21, 34)
WILLIAMS_PERIODS = (14, 21, 28)
MOMENTUM_PERIODS = (5, 10, 20)
VOLATILITY_PERIODS = (7, 14, 21)
ATR_PERIODS = (7, 14, 21)
FIBONACCI_RATIOS = ((236, 0.236), (382, 0.382), (500, 0.5), (618, 0.618), (786, 0.786))
TRADING_DAYS_PER_YEAR = 252


def prev_close(df: DataFrame) -> DataFrame:
    return df.withColumn("prev_close", F.lag("close").over(series_window()))


def price_ratios(df: DataFrame) -> DataFrame:
    w = series_window()
    return df.withColumns(
        {
            "close_open_ratio": div("close", "open"),
            "high_low_ratio": div("high", "low"),
            "close_prev_close_ratio": div(F.col("close"), F.lag("close").over(w)),
            "volume_prev_volume_ratio": div(F.col("volumeto"), F.lag("volumeto").over(w)),
            "high_close_ratio": div("high", "close"),
        }
    )


def momentum_roc(df: DataFrame, periods=MOMENTUM_PERIODS, roc: bool = True) -> DataFrame:
    """``momentum_n = close / close[n back] - 1``; ``roc_n = (close - c_n) / c_n``."""
    w = series_window()
    cols = {}
    for n in periods:
        past = F.lag("close", n).over(w)
        cols[f"momentum_{n}"] = div(F.col("close"), past) - 1
        if roc:
            cols[f"roc_{n}"] = div(F.col("close") - past, past)
    return df.withColumns(cols)


def sma(df: DataFrame, full=(8, 20, 50), partial=(21, 50, 100), source: str = "close") -> DataFrame:
    """``sma_n`` needs n non-null values; ``ma_n`` averages whatever is present."""
    cols = {f"sma_{n}": full_window(F.avg(source).over(trailing(n)), [source], n) for n in full}
    cols.update({f"ma_{n}": F.avg(source).over(trailing(n)) for n in partial})
    return df.withColumns(cols)


def ema(df: DataFrame, span: int = 12, source: str = "close", prefix: str = "ema") -> DataFrame:
    """The three EMA conventions as ``{prefix}_adjusted``, ``_recursive`` and ``_seeded``."""
    return with_ema(df, [EmaSpec(source, span, m, f"{prefix}_{m}") for m in ("adjusted", "recursive", "seeded")])


def macd(df: DataFrame, sets=MACD_SETS, mode: str = "adjusted", names=None) -> DataFrame:
    """MACD line, signal and histogram per ``(fast, slow, signal)`` set.

    ``names`` maps a set to ``(line, signal, hist)`` column names; by default
    ``macd_F_S_G``, ``macd_F_S_G_signal`` and ``macd_F_S_G_hist``.
    """
    names = names or {s: (f"macd_{s[0]}_{s[1]}_{s[2]}", f"macd_{s[0]}_{s[1]}_{s[2]}_signal",
                          f"macd_{s[0]}_{s[1]}_{s[2]}_hist") for s in sets}
    spans = sorted({n for f, s, _ in sets for n in (f, s)})
    # A line is the difference of two averages, so closes can be measured from the first one: equal closes give exactly 0.
    df = df.withColumn("__macd_close", F.col("close") - F.first("close", ignorenulls=True).over(running()))
    df = with_ema(df, [EmaSpec("__macd_close", n, mode, f"__macd_ema_{n}") for n in spans])
    df = df.withColumns({names[s][0]: F.col(f"__macd_ema_{s[0]}") - F.col(f"__macd_ema_{s[1]}") for s in sets})
    # Lines of weight-normalised or recursive EMAs exist wherever the close does.
    shared = "close" if mode in ("adjusted", "recursive") else None
    df = with_ema(df, [EmaSpec(names[s][0], s[2], mode, names[s][1], shared) for s in sets])
    df = df.withColumns({names[s][2]: F.col(names[s][0]) - F.col(names[s][1]) for s in sets})
    return df.drop("__macd_close", *[f"__macd_ema_{n}" for n in spans])


def rsi(df: DataFrame, periods=RSI_PERIODS, flat: str = "null", prefix: str = "rsi") -> DataFrame:
    """Relative strength index with simple rolling means of gains and losses.

    The first bar's change counts as 0, so the first value is on bar n. When
    gains and losses are both zero the value is null (``flat="null"``) or 0
    (``flat="zero"``).
    """
    delta = F.when(is_first_row(), F.lit(0.0)).otherwise(F.col("close") - F.lag("close").over(series_window()))
    df = df.withColumn("__rsi_delta", delta)
    gain = F.greatest(F.col("__rsi_delta"), F.lit(0.0))
    loss = F.greatest(-F.col("__rsi_delta"), F.lit(0.0))
    parts = {}
    for n in periods:
        parts[f"__rsi_gain_{n}"] = full_window(F.avg(gain).over(trailing(n)), ["__rsi_delta"], n)
        parts[f"__rsi_loss_{n}"] = full_window(F.avg(loss).over(trailing(n)), ["__rsi_delta"], n)
    df = df.withColumns(parts)
    out = {}
    for n in periods:
        g, lo = F.col(f"__rsi_gain_{n}"), F.col(f"__rsi_loss_{n}")
        value = F.lit(100.0) * div(g, g + lo)
        if flat == "zero":
            value = F.when((g == 0) & (lo == 0), F.lit(0.0)).otherwise(value)
        out[f"{prefix}_{n}"] = value
    return df.withColumns(out).drop("__rsi_delta", *parts)


def bollinger(df: DataFrame, periods=BOLLINGER_PERIODS, k: float = 2.0, ddof: int = 1) -> DataFrame:
    """Mean +/- k standard deviations of the last n closes, with width and position."""
    sd_fn = F.stddev_samp if ddof == 1 else F.stddev_pop
    parts = {}
    for n in periods:
        parts[f"__bb_m_{n}"] = full_window(F.avg("close").over(trailing(n)), ["close"], n)
        parts[f"__bb_sd_{n}"] = full_window(sd_fn("close").over(trailing(n)), ["close"], n)
    df = df.withColumns(parts)
    bands = {}
    for n in periods:
        m, sd = F.col(f"__bb_m_{n}"), F.col(f"__bb_sd_{n}")
        bands[f"bb_{n}_upper"] = m + F.lit(k) * sd
        bands[f"bb_{n}_lower"] = m - F.lit(k) * sd
    df = df.withColumns(bands)
    out = {}
    for n in periods:
        up, lo = F.col(f"bb_{n}_upper"), F.col(f"bb_{n}_lower")
        out[f"bb_{n}_width"] = div(up - lo, F.col(f"__bb_m_{n}"))
        out[f"bb_{n}_position"] = F.when(F.col(f"__bb_sd_{n}") != 0, div(F.col("close") - lo, up - lo))
    return df.withColumns(out).drop(*parts)


def williams_r(df: DataFrame, periods=WILLIAMS_PERIODS) -> DataFrame:
    """``-100 * (HH - close) / (HH - LL)`` over the last n highs and lows."""
    cols = {}
    for n in periods:
        w = trailing(n)
        hh = F.max("high").over(w)
        ll = F.min("low").over(w)
        value = F.lit(-100.0) * div(hh - F.col("close"), hh - ll)
        cols[f"williams_r_{n}"] = full_window(value, ["high", "low"], n)
    return df.withColumns(cols)


def true_range(df: DataFrame) -> DataFrame:
    pc = F.lag("close").over(series_window())
    return df.withColumn(
        "true_range",
        F.greatest(F.col("high") - F.col("low"), F.abs(F.col("high") - pc), F.abs(F.col("low") - pc)),
    )


def atr(df: DataFrame, periods=ATR_PERIODS) -> DataFrame:
    """Simple mean of the true range over n bars."""
    df = true_range(df)
    return df.withColumns(
        {f"atr_{n}": full_window(F.avg("true_range").over(trailing(n)), ["true_range"], n) for n in periods}
    ).drop("true_range")


def one_bar_return(df: DataFrame, name: str = "ret") -> DataFrame:
    return df.withColumn(name, div(F.col("close"), F.lag("close").over(series_window())) - 1)


def rolling_volatility(df: DataFrame, periods=VOLATILITY_PERIODS, annual_period: int | None = 21) -> DataFrame:
    """Sample standard deviation of one-bar returns; the first value is on bar n+1."""
    df = one_bar_return(df, "__vol_ret")
    cols = {
        f"volatility_{n}": full_window(F.stddev_samp("__vol_ret").over(trailing(n)), ["__vol_ret"], n)
        for n in periods
    }
    df = df.withColumns(cols)
    if annual_period is not None:
        df = df.withColumn(
            f"annual_volatility_{annual_period}",
            F.col(f"volatility_{annual_period}") * F.lit(math.sqrt(TRADING_DAYS_PER_YEAR)),
        )
    return df.drop("__vol_ret")


def volume_stats(df: DataFrame, ratios=(5, 10), dispersion: int = 20, partial: int = 21) -> DataFrame:
    """Volume (``volumeto``) against its recent means, and its dispersion."""
    v = F.col("volumeto")
    cols = {
        f"volume_ma_ratio_{n}": div(v, full_window(F.avg(v).over(trailing(n)), ["volumeto"], n))
        for n in ratios
    }
    w = trailing(dispersion)
    cols[f"volume_std_{dispersion}"] = div(
        full_window(F.stddev_samp(v).over(w), ["volumeto"], dispersion),
        full_window(F.avg(v).over(w), ["volumeto"], dispersion),
    )
    mean = F.avg(v).over(trailing(partial))
    cols[f"volume_ratio_{partial}"] = F.when(
        v.isNotNull(), div(v, F.when(mean == 0, F.lit(1.0)).otherwise(mean))
    )
    return df.withColumns(cols)


def rolling_quantile_flags(df: DataFrame, lookback: int = 52, low_q: float = 0.3, vol_period: int = 21) -> DataFrame:
    """High and low volatility against the trailing ``lookback`` volatilities.

    ``high_vol``: volatility above the trailing median; ``low_vol``: below the
    trailing ``low_q`` quantile (linear interpolation). Both false until
    ``lookback`` complete values exist.
    """
    df = one_bar_return(df, "__q_ret")
    vol = full_window(F.stddev_samp("__q_ret").over(trailing(vol_period)), ["__q_ret"], vol_period)
    df = df.withColumn("__q_vol", vol * F.lit(math.sqrt(TRADING_DAYS_PER_YEAR)))
    w = trailing(lookback)
    q = F.percentile("__q_vol", [low_q, 0.5]).over(w)
    df = df.withColumn("__q_q", full_window(q, ["__q_vol"], lookback))
    v = F.col("__q_vol")
    return df.withColumns(
        {
            "high_vol": F.coalesce(v > F.col("__q_q")[1], F.lit(False)),
            "low_vol": F.coalesce(v < F.col("__q_q")[0], F.lit(False)),
        }
    ).drop("__q_ret", "__q_vol", "__q_q")


def trend_alignment(df: DataFrame, periods=(21, 50, 100)) -> DataFrame:
    """Distance of close from three partial-window means and the order of the means."""
    s, m, l = periods
    df = df.withColumns({f"__ta_ma_{n}": exact_mean("close", trailing(n)) for n in periods})
    cols = {f"price_vs_ma_{n}": div(F.col("close"), F.col(f"__ta_ma_{n}")) - 1 for n in periods}
    cols["ma_alignment"] = F.lit(0.5) * F.signum(F.col(f"__ta_ma_{s}") - F.col(f"__ta_ma_{m}")) + F.lit(
        0.5
    ) * F.signum(F.col(f"__ta_ma_{m}") - F.col(f"__ta_ma_{l}"))
    return df.withColumns(cols).drop(*[f"__ta_ma_{n}" for n in periods])


def forward_labels(df: DataFrame) -> DataFrame:
    """Next bar's close, the forward return and the up (1) / not up (0) label."""
    nxt = F.lead("close").over(series_window())
    df = df.withColumn("next_close", nxt)
    return df.withColumns(
        {
            "forward_return": div(F.col("next_close"), F.col("close")) - 1,
            "direction": F.when(
                F.col("next_close").isNotNull() & F.col("close").isNotNull(),
                (F.col("next_close") > F.col("close")).cast("int"),
            ),
        }
    )


def fibonacci_levels(df: DataFrame) -> DataFrame:
    """Retracement levels ``high - r * (high - low)`` inside each bar."""
    h, lo = F.col("high"), F.col("low")
    ok = h.isNotNull() & lo.isNotNull() & (h != lo)
    return df.withColumns({f"fib_{name}": F.when(ok, h - F.lit(r) * (h - lo)) for name, r in FIBONACCI_RATIOS})


def candle_geometry(df: DataFrame) -> DataFrame:
    o, h, lo, c = (F.col(x) for x in ("open", "high", "low", "close"))
    both = o.isNotNull() & c.isNotNull()  # greatest and least skip nulls
    return df.withColumns(
        {
            "candle_body": F.abs(c - o),
            "upper_shadow": F.when(both, h - F.greatest(o, c)),
            "lower_shadow": F.when(both, F.least(o, c) - lo),
        }
    )


def sequence_windows(df: DataFrame, steps: int = 8, fields=("open", "high", "low", "close", "volumeto")) -> DataFrame:
    """For each bar with ``steps`` earlier bars: those bars' fields, oldest first."""
    w = series_window()
    vec = F.array(*[F.col(f).cast("double") for f in fields])
    window = F.array(*[F.lag(vec, k).over(w) for k in range(steps, 0, -1)])
    return (
        df.withColumns({"window": window, "__seq_n": F.count(F.lit(1)).over(running())})
        .filter(F.col("__seq_n") > steps)
        .drop("__seq_n")
    )


def backfill_nulls(df: DataFrame, columns: list[str], default: float = 0.0) -> DataFrame:
    """Fill each null from the nearest later non-null value of its series, else ``default``.

    A running frame in descending time order keeps this linear; an unbounded
    following frame would rescan the rest of the series on every row.
    """
    from pyspark.sql import Window

    from barwise.functions.columns import SERIES, TS

    back = Window.partitionBy(SERIES).orderBy(F.col(TS).desc()).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns(
        {c: F.coalesce(F.last(c, ignorenulls=True).over(back), F.lit(default)) for c in columns}
    )
