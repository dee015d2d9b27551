"""Streaming bar jobs: hourly intake with weekly bars, trade intake with hourly bars.

A micro-batch brings each delivery once (see ``intake``). Its rows are
kept by calendar part, the week or day that they belong to, and the bars of the
parts that the batch touched are built again from all kept rows of those parts.
Both writes replace whole partitions, so a batch that is repeated after a
failure leaves the same files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.columns import SERIES, TS, week_start
from barwise.operators.bars import build_weekly_bars, first_delivery, tick_ohlcv_bars
from barwise.streaming.intake import each_delivery_once, overwrite_partitions, run_available

LATENESS = "72 hours"
REPAIR = -1  # stands for the batch of rows that came too late for the stream
FILES_PER_PART = 4


@dataclass(frozen=True)
class BarStream:
    """Rows of which the first of each key counts, and the bars built from them.

    ``build`` takes rows with repeated keys. All deliveries of a key are alike in ``alike``; Spark aggregates text by
    sorting, so such columns are grouped by instead.
    """

    keys: tuple[str, ...]
    order: str
    part: Callable[[str], Column]
    build: Callable[[DataFrame], DataFrame]
    bar_seconds: int
    alike: tuple[str, ...] = ()

    def first(self, rows: DataFrame) -> DataFrame:
        same = [*self.keys, *self.alike]
        return first_delivery(rows, same, F.col(self.order), [c for c in rows.columns if c not in same])


HOURS = BarStream((SERIES, TS), "ingest_seq", lambda ts: F.to_date(week_start(ts)), build_weekly_bars, 7 * 86400)
TRADES = BarStream(("trade_id", TS), "received_at", F.to_date, tick_ohlcv_bars, 3600, (SERIES, "side"))


def _by_part(rows: DataFrame, kind: BarStream) -> DataFrame:
    """Adds each row's ``part`` and brings a part's rows to a few tasks, so it gets a few files and not one from every task."""
    return rows.withColumn("part", kind.part(TS)).repartition("part", F.pmod(F.xxhash64(TS, SERIES), F.lit(FILES_PER_PART)))


def _keep(spark: SparkSession, rows: DataFrame, root: str, kind: BarStream, batch: int) -> None:
    """Store a batch's rows and build the bars of their parts again.

    The session of a micro-batch plans without adaptive execution, so stored rows are read by ``spark``, the caller's.
    """
    rows = _by_part(rows, kind).withColumn("batch", F.lit(batch)).persist()
    try:
        parts = [r["part"] for r in rows.select("part").distinct().collect()]  # weeks or days: bounded by the calendar
        if not parts:
            return
        if batch == REPAIR:
            rows.write.mode("append").partitionBy("part", "batch").parquet(f"{root}/rows")
        else:
            overwrite_partitions(rows, f"{root}/rows", ["part", "batch"])
    finally:
        rows.unpersist()
    touched = spark.read.parquet(f"{root}/rows").where(F.col("part").isin(parts)).drop("part", "batch")
    overwrite_partitions(_by_part(kind.build(touched), kind), f"{root}/bars", ["part"])


def bar_stream_job(stream: DataFrame, root: str, checkpoint: str, kind: BarStream, lateness: str = LATENESS) -> None:
    """Keep each delivery of the stream once under ``root``, and the bars built from the first of each key current."""
    rows = each_delivery_once(stream, list(kind.keys), kind.order, lateness)
    run_available(rows, lambda batch, number: _keep(stream.sparkSession, batch, root, kind, number), checkpoint)


def repair(landed: DataFrame, root: str, kind: BarStream) -> None:
    """Take in landed rows whose key the stream dropped as too late; running it again adds nothing."""
    kept = landed.sparkSession.read.parquet(f"{root}/rows").select(*kind.keys)
    _keep(landed.sparkSession, kind.first(landed.join(kept, list(kind.keys), "left_anti")), root, kind, REPAIR)


def kept_rows(spark: SparkSession, root: str, kind: BarStream) -> DataFrame:
    """Each key once, as first delivered."""
    return kind.first(spark.read.parquet(f"{root}/rows").drop("part", "batch"))


def closed_bars(spark: SparkSession, root: str, kind: BarStream) -> DataFrame:
    """Bars that end at or before the latest event time seen."""
    latest = spark.read.parquet(f"{root}/rows").agg(F.max(F.unix_micros(TS))).first()[0]
    bars = spark.read.parquet(f"{root}/bars").drop("part")
    return bars.where(F.unix_micros(TS) + kind.bar_seconds * 1_000_000 <= F.lit(latest))
