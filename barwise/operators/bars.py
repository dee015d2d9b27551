"""Bar maintenance: deduplication, resampling, coverage and upserts.

Landed bars can hold the same ``(series_id, ts)`` several times: exact repeats
and later revisions. The earliest delivery (lowest ``ingest_seq``) is the
bar. Deduplication is a grouped ``min_by`` so that Spark combines copies on
the map side before the shuffle; a hot series or a pile of copies never lands
in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import (
    BAR_COLUMNS,
    SERIES,
    TS,
    finite_or_null,
    hour_start,
    nan_to_null,
    week_start,
)

# Bars taken from reply pages have no delivery number.
LAST_DELIVERY = 2**63 - 1


def first_delivery(raw: DataFrame, keys: list[str], order: str | Column, columns: list[str]) -> DataFrame:
    """One row per key: the values of the row with the smallest ``order``; rows without one come last."""
    o = F.coalesce(F.col(order), F.lit(LAST_DELIVERY)) if isinstance(order, str) else order
    return raw.groupBy(*keys).agg(*[F.min_by(c, o).alias(c) for c in columns])


def merge_dedup_bars(raw: DataFrame) -> DataFrame:
    """One row per ``(series_id, ts)``: the lowest ``ingest_seq`` row, values untouched."""
    cols = [c for c in raw.columns if c not in (SERIES, TS)]
    return first_delivery(raw, [SERIES, TS], "ingest_seq", cols)


def clean_bars(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Deduplicated bars with NaN prices and volumes turned into null."""
    cols = list(BAR_COLUMNS) + ["ingest_seq"] + [c for c in keep if c in raw.columns]
    deduped = first_delivery(raw, [SERIES, TS], "ingest_seq", cols)
    return deduped.withColumns({c: nan_to_null(c) for c in BAR_COLUMNS})


def drop_non_finite(bars: DataFrame) -> DataFrame:
    """Bars whose six prices and volumes are all present and finite."""
    cond = None
    for c in BAR_COLUMNS:
        part = finite_or_null(c).isNotNull()
        cond = part if cond is None else cond & part
    return bars.filter(cond)


def resample_ohlcv(bars: DataFrame, bucket: Column | None = None, count_column: str | None = "n_bars") -> DataFrame:
    """Roll bars up to buckets (Monday-based UTC weeks by default), labelled by bucket start.

    Open is the earliest non-null open of the bucket and close the latest
    non-null close; high and low ignore nulls; volumes are summed, 0 when all
    are null. Buckets without bars give no row; partial buckets are kept.
    """
    label = week_start(TS) if bucket is None else bucket
    aggs = [
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col(TS))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col(TS))).alias("close"),
        F.coalesce(F.sum("volumefrom"), F.lit(0.0)).alias("volumefrom"),
        F.coalesce(F.sum("volumeto"), F.lit(0.0)).alias("volumeto"),
    ]
    if count_column:
        aggs.append(F.count(F.lit(1)).alias(count_column))
    return bars.withColumn("__bucket", label).groupBy(SERIES, "__bucket").agg(*aggs).withColumnRenamed(
        "__bucket", TS
    )


def build_weekly_bars(raw_hourly: DataFrame) -> DataFrame:
    """Weekly OHLCV bars from landed hourly bars (deduplicated first)."""
    return resample_ohlcv(clean_bars(raw_hourly)).select(
        SERIES, TS, "open", "high", "low", "close", "volumefrom", "volumeto", "n_bars"
    )


def clean_ticks(raw_ticks: DataFrame) -> DataFrame:
    """One row per trade with a usable price; redeliveries are exact copies."""
    return raw_ticks.filter(F.col("price").isNotNull() & ~F.isnan("price"))


def tick_ohlcv_bars(raw_ticks: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Hourly OHLCV bars from trades.

    Open and close are the prices of the first and last trade by ``(ts,
    trade_id)``; volumefrom counts trades and volumeto sums prices. Trades are
    deduplicated inside their ``(series, hour)`` group, which combines copies on
    the map side, then a second aggregation folds each hour.
    """
    label = hour_start(TS) if bucket is None else bucket
    trades = (
        clean_ticks(raw_ticks)
        .withColumn("__bucket", label)
        .groupBy(SERIES, "__bucket", "trade_id")
        .agg(F.first("price").alias("price"), F.first(TS).alias(TS))
    )
    order = F.struct(F.col(TS), F.col("trade_id"))
    return (
        trades.groupBy(SERIES, "__bucket")
        .agg(
            F.min_by("price", order).alias("open"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
            F.max_by("price", order).alias("close"),
            F.count(F.lit(1)).cast("double").alias("volumefrom"),
            F.sum("price").alias("volumeto"),
        )
        .withColumnRenamed("__bucket", TS)
        .select(SERIES, TS, "open", "high", "low", "close", "volumefrom", "volumeto")
    )


def series_coverage(bars: DataFrame) -> DataFrame:
    """Per series: first and last bar, number of bars and Mondays without a bar."""
    week_us = 7 * 86400 * 1_000_000
    monday = week_start(TS) == F.col(TS)
    g = bars.groupBy(SERIES).agg(
        F.min(TS).alias("start_ts"),
        F.max(TS).alias("end_ts"),
        F.count(F.lit(1)).alias("total_weeks"),
        F.count(F.when(monday, 1)).alias("__mondays_with_bar"),
    )
    first_monday = F.unix_micros(week_start("start_ts")) + F.when(
        week_start("start_ts") == F.col("start_ts"), 0
    ).otherwise(week_us)
    last_monday = F.unix_micros(week_start("end_ts"))
    mondays = F.greatest(F.floor((last_monday - first_monday) / week_us) + 1, F.lit(0))
    return g.select(
        SERIES,
        "start_ts",
        "end_ts",
        "total_weeks",
        (mondays - F.col("__mondays_with_bar")).cast("bigint").alias("gap_weeks"),
    )


def append_new_bars(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming bars whose ``(series_id, ts)`` is not stored yet; stored rows always win."""
    keys = stored.select(SERIES, TS).distinct()
    return incoming.join(keys, [SERIES, TS], "left_anti")


def backfill_ranges(stored: DataFrame, as_of: Column, page_hours: int = 2000) -> DataFrame:
    """Page end times still to fetch per series, from the last stored hour to ``as_of``.

    Ends are ``last + k * page_hours`` while before ``as_of``, then ``as_of``
    itself. Each page covers the ``page_hours`` hours ending at its end, and
    starts no earlier than the last stored hour.
    """
    page_us = page_hours * 3600 * 1_000_000
    last = stored.groupBy(SERIES).agg(F.max(TS).alias("__last"))
    span = F.unix_micros(as_of) - F.unix_micros("__last")
    n_pages = F.ceil(span / F.lit(page_us)).cast("int")
    pages = last.filter(F.col("__last") < as_of).select(
        SERIES, "__last", F.explode(F.sequence(F.lit(1), n_pages)).alias("page_no")
    )
    end_us = F.least(F.unix_micros("__last") + F.col("page_no") * F.lit(page_us), F.unix_micros(as_of))
    return pages.select(
        SERIES,
        F.col("page_no").cast("int").alias("page_no"),
        F.timestamp_micros(F.greatest(end_us - F.lit(page_us), F.unix_micros("__last"))).alias("page_start"),
        F.timestamp_micros(end_us).alias("page_end"),
    )
