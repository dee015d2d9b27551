"""Live graded signals kept current from streams of votes and weekly bars.

Both inputs arrive as one stream of tagged rows. Every micro-batch appends
its votes and bars to their stores (its own ``batch=N`` partition, so a
replay rewrites the same files), then recomputes the live signals of the
series it touched from their latest bar only and writes them as a new
version of those series. A marker row per touched series makes a series
whose signals disappeared read as empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.columns import SERIES, TS
from barwise.operators.bars import clean_bars
from barwise.operators.signals import latest_signals, latest_votes, vote_consensus
from barwise.streaming.intake import overwrite_partitions, run_available

VOTE_COLUMNS = ("series_id", "ts", "model", "p_up", "run_id", "scored_at")
BAR_COLUMNS = ("series_id", "ts", "open", "high", "low", "close", "volumefrom", "volumeto", "ingest_seq")
# Stated, since one of the stores is still empty when only votes or only bars have come.
VOTE_STORE = "series_id string, ts timestamp, model string, p_up double, run_id string, scored_at timestamp, batch long"
BAR_STORE = ("series_id string, ts timestamp, open double, high double, low double, close double, volumefrom double, "
             "volumeto double, ingest_seq long, batch long")
SIGNAL_COLUMNS = ("series_id", "ts", "close", "grade", "direction", "consensus_level", "avg_confidence",
                  "position_size")


def tagged(votes: DataFrame, bars: DataFrame) -> DataFrame:
    """One stream of both inputs, tagged by ``kind``."""
    v = votes.select(*VOTE_COLUMNS).withColumn("kind", F.lit("vote"))
    b = bars.select(*BAR_COLUMNS).withColumn("kind", F.lit("bar"))
    return v.unionByName(b, allowMissingColumns=True)


def _refresh(spark: SparkSession, root: str, series: DataFrame) -> DataFrame:
    """Live signals of the given series, from their latest bar and that bar's votes."""
    bars = spark.read.schema(BAR_STORE).parquet(f"{root}/bars").join(series, SERIES, "left_semi")
    last_ts = bars.groupBy(SERIES).agg(F.max(TS).alias(TS))
    last_bars = clean_bars(bars.join(last_ts, [SERIES, TS], "left_semi").drop("batch"))
    votes = spark.read.schema(VOTE_STORE).parquet(f"{root}/votes").join(last_ts, [SERIES, TS], "left_semi").drop("batch")
    return latest_signals(last_bars, vote_consensus(latest_votes(votes)))


def signal_stream_job(stream: DataFrame, root: str, checkpoint: str) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            for kind, cols in (("vote", VOTE_COLUMNS), ("bar", BAR_COLUMNS)):
                rows = batch.filter(F.col("kind") == kind).select(*cols).withColumn("batch", F.lit(batch_id))
                overwrite_partitions(rows, f"{root}/{kind}s", ["batch"])
            touched = batch.select(SERIES).distinct()
            fresh = _refresh(spark, root, touched).select(*SIGNAL_COLUMNS)
            markers = touched.select(SERIES, *[F.lit(None).alias(c) for c in SIGNAL_COLUMNS[1:]])
            out = fresh.unionByName(markers.select(*[F.col(c).cast(fresh.schema[c].dataType) for c in SIGNAL_COLUMNS]))
            overwrite_partitions(out.withColumn("batch", F.lit(batch_id)), f"{root}/signals", ["batch"])
        finally:
            batch.unpersist()

    run_available(stream, handle, checkpoint)


def live_signals(spark: SparkSession, root: str) -> DataFrame:
    """Each series' signals from its newest version.

    The newest batch per series is a grouped max, combined map-side, and is
    joined back; the versions, which grow with every micro-batch, are never
    gathered per series.
    """
    versions = spark.read.parquet(f"{root}/signals")
    newest = versions.groupBy(SERIES).agg(F.max("batch").alias("__newest")).withColumnRenamed(SERIES, "__series")
    match = F.col(SERIES).eqNullSafe(F.col("__series")) & (F.col("batch") == F.col("__newest"))
    current = versions.join(newest, match)
    return current.filter(F.col("grade").isNotNull()).select(*SIGNAL_COLUMNS)
