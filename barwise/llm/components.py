"""Connected components of a graph held as links between 64-bit nodes."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node, component`` of every node in ``links`` (``a, b``); the component is its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones, on
    the smallest it knows, which shortens long chains by about half. Rounds are
    written below ``folder``, so lost executors read them again.
    """
    spark = links.sparkSession
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before, turn = None, 0
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        hung = links.join(least, "a")
        links = hung.select(F.col("b").alias("a"), F.col("root").alias("b")).union(
            hung.select("a", F.col("root").alias("b"))).where("a <> b").distinct()
        links.write.parquet(f"{folder}/round-{turn}")
        links = spark.read.parquet(f"{folder}/round-{turn}")
        now = tuple(links.agg(F.count("a"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.shiftright(F.xxhash64("a", "b"), 24))).first())
        if now == before:
            break
        before, turn = now, turn + 1
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same nodes into the same groups as the links ``a[i], b[i]``, one at most for each node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while True:
        least = np.minimum(root[x], root[y])
        lower = root.copy()
        for end in (x, y, root[x], root[y]):
            np.minimum.at(lower, end, least)
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    hung = root != np.arange(len(nodes))
    return nodes[hung], nodes[root[hung]]
