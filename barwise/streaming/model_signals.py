"""Live scoring of a stream of weekly bars with stored models; nothing is fitted here.

A micro-batch scores the series that it brought bars of, each from its whole
history, since a late bar can change the features of the last one. When a new
version of the models has been published, the next batch scores every series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.functions.columns import SERIES, TS
from barwise.operators.bars import clean_bars
from barwise.plans.retraining import grade_newest_bars
from barwise.sources.model_store import ModelStore
from barwise.sources.writers import path_exists
from barwise.streaming.intake import first_deliveries, overwrite_partitions, run_available


def model_signal_job(stream: DataFrame, root: str, checkpoint: str, store: ModelStore) -> None:
    """Keep the graded signal of each series' newest bar current under ``root``."""

    def handle(batch: DataFrame, number: int) -> None:
        spark = stream.sparkSession  # a micro-batch's own session plans without adaptive execution
        overwrite_partitions(batch.withColumn("batch", F.lit(number)), f"{root}/bars", ["batch"])
        if not path_exists(spark, f"{root}/bars/batch={number}"):
            return  # it brought no bars
        bars = spark.read.parquet(f"{root}/bars")
        version, before = store.current(), None
        if path_exists(spark, f"{root}/signals"):
            earlier = spark.read.parquet(f"{root}/signals").where(F.col("batch") < number)
            before = earlier.agg(F.max_by("version", "batch")).first()[0]
        if version == before:
            bars = bars.join(bars.where(F.col("batch") == number).select(SERIES).distinct(), SERIES, "left_semi")
        signals = grade_newest_bars(clean_bars(bars), store, version)
        overwrite_partitions(signals.withColumns({"version": F.lit(version), "batch": F.lit(number)}), f"{root}/signals", ["batch"])

    run_available(first_deliveries(stream, [SERIES, TS], "ingest_seq"), handle, checkpoint)


def current_signals(spark: SparkSession, root: str) -> DataFrame:
    """Each series' signal from the last batch that scored it."""
    signals = spark.read.parquet(f"{root}/signals")
    newest = signals.groupBy(SERIES).agg(F.max("batch").alias("batch"))
    return signals.join(newest, [SERIES, "batch"]).drop("batch", "version")
