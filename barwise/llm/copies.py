"""Find exact copies of texts with counting quotient filters.

Every partition builds a filter of its texts' 64-bit fingerprints: the high
bits (the quotient) choose a run, which keeps the low bits (the remainders)
sorted, each with its count. Filters merge run by run without loss: remainders
are sorted together and equal ones add their counts. Fingerprints counted more
than once may be copies, and only their texts are then compared byte by byte.
A heap of copies is one remainder with a high count, in every filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import unused
from barwise.sources.tables import run_folder

RUN = "run long, remainders binary, counts binary"


def _runs(quotients: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Sorted fingerprints as one row for each run; remainders and counts are packed."""
    cuts = np.flatnonzero(np.diff(quotients)) + 1
    edges = [0, *cuts.tolist(), len(quotients)] if len(quotients) else [0]
    spans = list(zip(edges[:-1], edges[1:]))
    return pa.RecordBatch.from_arrays(
        [pa.array([int(quotients[a]) for a, _ in spans], pa.int64()),
         pa.array([fingerprints[a:b].tobytes() for a, b in spans], pa.binary()),
         pa.array([counts[a:b].tobytes() for a, b in spans], pa.binary())], ["run", "remainders", "counts"])


def _merged(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted, each once, with its counts added up."""
    distinct, which = np.unique(fingerprints, return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, which, counts)
    return distinct, total


def quotient_filter(quotient_bits: int):
    """Build the filter of one partition from batches of ``fingerprint``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            new = batch.column("fingerprint").to_numpy().view(np.uint64)
            kept, counts = _merged(np.concatenate([kept, new]), np.concatenate([counts, np.ones(len(new), np.int64)]))
        if len(kept):
            low = np.uint64(64 - quotient_bits)
            yield _runs((kept >> low).astype(np.int64), kept & ((np.uint64(1) << low) - np.uint64(1)), counts)

    return build


def _repeated(quotient_bits: int):
    def merge(key: tuple, group: pa.Table) -> pa.Table:
        remainders = np.concatenate([np.frombuffer(x.as_py(), np.uint64) for x in group.column("remainders")])
        counts = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in group.column("counts")])
        distinct, total = _merged(remainders, counts)
        quotient = np.uint64(key[0].as_py()) << np.uint64(64 - quotient_bits)
        return pa.table({"fingerprint": (distinct[total > 1] | quotient).view(np.int64)})

    return merge


def repeated_fingerprints(fingerprints: DataFrame, quotient_bits: int) -> DataFrame:
    """Fingerprints that occur in more than one row, each once."""
    return (fingerprints.select("fingerprint").mapInArrow(quotient_filter(quotient_bits), RUN)
            .groupBy("run").applyInArrow(_repeated(quotient_bits), "fingerprint long"))


def mark_copies(docs: DataFrame, row: str | None = None) -> DataFrame:
    """For each row of ``doc_id, text``: its group of equal texts and which row stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256, row``; ``row`` is the
    column that numbers the rows, or a number of their own. A null text counts
    as empty; texts are equal when all their bytes are. The row with the largest
    id stays; of repeated rows with that id one stays, and a null id stays only
    where a group has no other.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "copies")
    number = F.col(row) if row else F.monotonically_increasing_id()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), number.alias("row")).withColumn(
        "fingerprint", F.xxhash64("text"))
    texts.select("doc_id", "row", "fingerprint", F.sha2("text", 256).alias("text_sha256")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    bits = max(6, (rows.count() >> 18).bit_length())  # runs of some hundred thousand fingerprints
    repeated_fingerprints(rows, bits).write.parquet(f"{folder}/repeated")
    same = (texts.join(spark.read.parquet(f"{folder}/repeated"), "fingerprint", "left_semi")
            .groupBy("text").count().where("count > 1")
            .select(F.sha2("text", 256).alias("text_sha256"), F.col("count").alias("group_size")))
    same.write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    # grouped before the join, so a heap of copies shrinks to one row in every partition
    heads = rows.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("head")).join(groups, "text_sha256")
    heads.write.parquet(f"{folder}/heads")
    head = F.col("head")
    return rows.join(spark.read.parquet(f"{folder}/heads"), "text_sha256", "left").select(
        "doc_id",
        F.when(head.isNull(), F.col("doc_id")).otherwise(head["doc_id"]).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(head["row"] == F.col("row"), F.lit(True)).alias("kept"),
        "text_sha256",
        "row",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay when each text is kept once; all columns stay."""
    spark, columns = docs.sparkSession, docs.columns
    folder = run_folder(spark, "copies")
    number = unused("_row", columns)
    docs.withColumn(number, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{folder}/numbered")
    numbered = spark.read.parquet(f"{folder}/numbered")
    dropped = mark_copies(numbered, number).where("not kept").select(F.col("row").alias(number))
    return numbered.join(dropped, number, "left_anti").select(columns)
