"""First deliveries of a stream, and micro-batches written so that a replay changes nothing.

Rows arrive in delivery order, and the first delivery of a key counts. What has
come is Spark's own keyed state. With a lateness bound, Spark's watermark removes
older rows from the state and drops rows that come later still; a plain batch job
takes those in from the landed files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from barwise.functions.columns import TS
from barwise.operators.bars import first_delivery


def first_deliveries(stream: DataFrame, keys: list[str], order: str | Column) -> DataFrame:
    """The first delivery of each key, sent again unchanged when copies or revisions of it arrive."""
    return first_delivery(stream, keys, order, [c for c in stream.columns if c not in keys])


def each_delivery_once(stream: DataFrame, keys: list[str], order: str, lateness: str) -> DataFrame:
    """Rows without their copies, which have the same ``keys``, ``ts`` among them, and ``order``.

    Revisions are sent too, so the reader takes the first row of a key. The state holds no other columns.
    """
    return stream.withWatermark(TS, lateness).dropDuplicates([*keys, order])


def overwrite_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    """Replace exactly the partitions that ``df`` has rows of."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop; progress and state live in ``checkpoint``."""
    query = stream.writeStream.foreachBatch(handler).outputMode("update").option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start()
    query.awaitTermination()
