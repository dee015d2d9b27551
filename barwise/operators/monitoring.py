"""Watching what is live: faults of landed bars, this week's trades, live results against the backtest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import BAR_COLUMNS, PRICE_COLUMNS, SERIES, TS, nan_to_null

SIDES = ("backtest", "live")
LEAST_ACCURACY, MOST_LOSSES = 0.65, 5
# (consensus level, position size, whether the confidence is high enough)
SHEET_GATES = ((2, 10, lambda c: c >= 0.70), (3, 5, lambda c: c > 0.78))
STOP_LOSS = 0.05


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conditions])


def bar_faults(raw: DataFrame, period: Column) -> DataFrame:
    """One row per ``(series_id, ts)``: rows landed, whether they revise each other, and the first delivery's faults.

    ``period`` is the week or hour that a bar belongs to. Faults are
    ``no_price``, ``not_positive`` and ``bad_range``; a bar can have several.
    """
    values = F.struct(*[nan_to_null(c).alias(c) for c in BAR_COLUMNS])
    bars = raw.groupBy(SERIES, TS).agg(
        F.count(F.lit(1)).alias("n_rows"),
        (~F.min(values).eqNullSafe(F.max(values))).alias("revised"),
        F.min_by(values, "ingest_seq").alias("__bar"),
    ).select(SERIES, TS, period.alias("period"), "n_rows", "revised", "__bar.*")
    o, h, l, c = (F.col(p) for p in PRICE_COLUMNS)
    faults = {
        "no_price": _any([F.col(p).isNull() for p in PRICE_COLUMNS]),
        "not_positive": _any([F.col(p) <= 0 for p in PRICE_COLUMNS]),
        "bad_range": _any([h < l, h < o, h < c, l > o, l > c]),
    }
    return bars.withColumn("faults", F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in faults.items()])))


def fault_counts(bars: DataFrame, period_seconds: int) -> DataFrame:
    """Per series: rows, bars, revisions, periods without a bar between the first and the last, and bars with each fault."""
    span = (F.unix_seconds(F.max("period")) - F.unix_seconds(F.min("period"))) / period_seconds + 1
    has = {name: F.array_contains("faults", name) for name in ("no_price", "not_positive", "bad_range")}
    return bars.groupBy(SERIES).agg(
        F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_bars"), F.count_if("revised").alias("n_revised"),
        (span.cast("long") - F.count_distinct("period")).alias("n_gaps"),
        *[F.count_if(c).alias(f"n_{name}") for name, c in has.items()], F.count_if(F.size("faults") > 0).alias("n_bad"))


def trade_sheet(active: DataFrame, bars: DataFrame, consensus: DataFrame, week: Column) -> DataFrame:
    """For each series of ``active``: trade against this week's vote, hold, or why neither can be decided.

    ``bars`` and ``consensus`` hold this week's rows only, so an older bar or
    vote never causes a trade. The stop lies 5% from the entry.
    """
    df = active.select(SERIES).join(bars.select(SERIES, "close"), SERIES, "left").join(
        consensus.select(SERIES, "consensus_level", "avg_confidence", "majority"), SERIES, "left")
    level, confidence = F.col("consensus_level"), F.col("avg_confidence")
    size = F.coalesce(*[F.when((level == at) & enough(confidence), size) for at, size, enough in SHEET_GATES])
    priced = F.coalesce(F.col("close") > 0, F.lit(False))
    action = F.when(~priced, "no_price").when(level.isNull(), "no_votes").when(size.isNotNull(), "trade").otherwise("hold")
    df = df.withColumns({"action": action, "size": size})
    trade, long = F.col("action") == "trade", F.col("majority") == 0
    return df.select(
        SERIES, week.alias(TS), "action",
        F.when(trade, F.when(long, "long").otherwise("short")).alias("direction"),
        F.when(trade, F.col("size")).otherwise(0).cast("int").alias("position_size"),
        F.when(trade, F.col("close")).alias("entry_price"),
        F.when(trade, F.col("close") * F.when(long, 1 - STOP_LOSS).otherwise(1 + STOP_LOSS)).alias("stop_price"),
        "consensus_level", "avg_confidence")


def live_vs_backtest(ledgers: DataFrame) -> DataFrame:
    """Compare two ledgers (``side``: backtest or live) per configuration and series, and say when to stop trading.

    The loss streak is the longest run of wrong live trades; held weeks neither
    end nor lengthen it. The drawdown is how far the summed P&L falls below its
    highest value, which is at least 0.
    """
    keys = ["config_id", SERIES]
    order = Window.partitionBy("side", *keys).orderBy(TS).rowsBetween(Window.unboundedPreceding, 0)
    traded = ledgers.where("should_trade")
    traded = traded.withColumns({
        "__sum": F.sum(F.coalesce("pnl_pct", F.lit(0.0))).over(order),
        "__run": F.count(F.when(F.col("correct"), 1)).over(order),  # wrong trades in a row share the count of right ones
    })
    traded = traded.withColumns({
        "__fall": F.greatest(F.max("__sum").over(order), F.lit(0.0)) - F.col("__sum"),
        "__streak": F.count(F.when(~F.col("correct"), 1)).over(Window.partitionBy("side", *keys, "__run")),
    })

    def of(side: str) -> list[Column]:
        own, pnl = F.col("side") == side, F.when(F.col("side") == side, F.col("pnl_pct"))
        trades = F.count_if(own)
        win, loss = F.avg(F.when(pnl > 0, pnl)), F.avg(F.when(pnl < 0, -pnl))
        values = {"trades": trades, "accuracy": F.try_divide(F.count_if(own & F.col("correct")), trades),
                  "total_pnl_pct": F.coalesce(F.sum(pnl), F.lit(0.0)), "avg_win_pct": win, "avg_loss_pct": loss,
                  "payoff_ratio": F.try_divide(win, loss), "max_drawdown_pct": F.coalesce(F.max(F.when(own, F.col("__fall"))), F.lit(0.0))}
        return [v.alias(f"{side}_{name}") for name, v in values.items()]

    streak = F.coalesce(F.max(F.when(F.col("side") == "live", F.col("__streak"))), F.lit(0))
    stats = traded.groupBy(*keys).agg(*of("backtest"), *of("live"), streak.alias("live_loss_streak"))
    df = ledgers.select(*keys).distinct().join(stats, keys, "left")
    zero = [f"{side}_{c}" for side in SIDES for c in ("trades", "total_pnl_pct", "max_drawdown_pct")] + ["live_loss_streak"]
    stop = (F.col("live_accuracy") < LEAST_ACCURACY) | (F.col("live_loss_streak") >= MOST_LOSSES)
    return df.na.fill(0, subset=zero).withColumn(
        "verdict", F.when(F.col("live_trades") == 0, "no_trades").when(stop, "stop").otherwise("continue"))
