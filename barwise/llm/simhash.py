"""Link texts whose SimHash fingerprints nearly agree, by multi-index hashing.

A fingerprint of 64 bits is cut into segments. If two fingerprints differ in few
bits, they differ in very few within at least one segment, so each one enumerates
the small Hamming ball around its own value of every segment and looks those
values up in a table of the segment's values. Whoever is found is compared over
all 64 bits.

Equal fingerprints are one entry from the start. Entries under one value are
compared in blocks, and each pair of blocks returns the links that hold its
fingerprints together, never more than one for each: a family of thousands of
copies costs no list of all its pairs, and no task holds more than two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from barwise.llm.components import connected_components, forest
from barwise.sources.tables import run_folder

BITS = 64
BLOCK = 1024  # fingerprints of one table value that are compared at a time
_PIECE = 1 << 16  # shingles of one text that are counted at a time


def fingerprint(text: bytes, size: int = 4) -> int:
    """The majority of each bit over the hashes of all ``size``-word shingles (A-Z in lower case), repeats included.

    Words are split at ASCII white space. Fewer words are one shingle; without
    words the fingerprint is 0.
    """
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(joined)]])
    starts, ends = (starts[: 1 - size or None], ends[size - 1 :]) if len(starts) >= size else (starts[:1], ends[-1:])
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(starts), _PIECE):
        spans = zip(starts[at : at + _PIECE].tolist(), ends[at : at + _PIECE].tolist())
        hashed = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
        ones += np.unpackbits(hashed.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<u8")[0])


def _fingerprints(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_buffer().to_pybytes(), size) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    return sign


def segment_balls(most_bits: int, segments: int) -> list[tuple[int, int, list[int]]]:
    """Lowest bit, width and ball of each segment; the ball holds what to flip in a value to reach every neighbour.

    With ``most_bits = segments * r + extra``, two fingerprints that near differ in
    at most ``r`` bits in one of the first ``extra + 1`` segments, or in fewer than
    ``r`` in one of the others.
    """
    edges = [-(-BITS * s // segments) for s in range(segments + 1)]
    radius, extra = divmod(most_bits, segments)
    balls = []
    for s, (low, high) in enumerate(zip(edges[:-1], edges[1:])):
        flips = [sum(1 << bit for bit in some) for n in range(1, radius + (s <= extra)) for some in combinations(range(high - low), n)]
        if radius or s <= extra:
            balls.append((low, high - low, [flip - (flip >> 63 << 64) for flip in flips]))  # as signed numbers
    return balls


def _close(most_bits: int):
    """Links within pairs of blocks ``these, those``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, many = [], [], 0
            for these, those in zip(batch.column("these"), batch.column("those")):
                x, y = (np.asarray(side.values).view(np.uint64) for side in (these, those))
                i, j = np.nonzero(np.bitwise_count(x[:, None] ^ y) <= most_bits)
                apart = x[i] != y[j]
                if apart.any():
                    a, b, many = [*a, x[i[apart]]], [*b, y[j[apart]]], many + len(i)
                if many > BLOCK**2:
                    a, b = ([side] for side in forest(np.concatenate(a), np.concatenate(b)))
                    many = len(a[0])
            if a:
                a, b = forest(np.concatenate(a), np.concatenate(b))
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return compare


def _blocks(entries: DataFrame, name: str) -> DataFrame:
    """Fingerprints under each table value, in arrays of about ``BLOCK``."""
    value = ["segment", "value"]
    crowded = entries.groupBy(value).count().where(F.col("count") > BLOCK).select(*value, F.ceil(F.col("count") / BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1)))
    return entries.join(crowded, value, "left").groupBy(*value, part.alias(f"{name}_part")).agg(F.collect_list("fingerprint").alias(name))


def close_fingerprints(fingerprints: DataFrame, folder: str, most_bits: int = 4, segments: int = 3) -> DataFrame:
    """Links ``a, b`` that connect every two of the distinct ``fingerprint`` values that differ in at most ``most_bits``.

    They join the same fingerprints into groups as all such pairs would, but are
    far fewer. Fewer segments mean larger balls and fewer chance meetings, which
    pays off beyond some hundred million fingerprints. Steps are kept below ``folder``.
    """
    spark = fingerprints.sparkSession
    table = around = None
    for low, width, flips in segment_balls(most_bits, segments):
        value = F.shiftrightunsigned(F.shiftleft("fingerprint", BITS - low - width), BITS - width)
        own = fingerprints.select(F.lit(low).alias("segment"), value.alias("value"), "fingerprint")
        table = own if table is None else table.union(own)
        if flips:
            # of two neighbouring values the lower one looks up the other
            ball = own.select("segment", "value", "fingerprint", F.explode(F.lit(flips)).alias("flip")).select(
                "segment", F.col("value").bitwiseXOR(F.col("flip")).alias("near"), "fingerprint", "value").where("near > value")
            ball = ball.select("segment", F.col("near").alias("value"), "fingerprint")
            around = ball if around is None else around.union(ball)
    value = ["segment", "value"]
    _blocks(table, "those").write.parquet(f"{folder}/table")
    table = spark.read.parquet(f"{folder}/table")
    same = table.withColumnsRenamed({"those": "these", "those_part": "these_part"}).join(table, value).where(
        "these_part < those_part or (these_part = those_part and size(these) > 1)")
    pairs = same.select("these", "those")
    if around is not None:
        met = around.join(table.select(value).distinct(), value, "left_semi")
        pairs = pairs.union(_blocks(met, "these").join(table, value).select("these", "those"))
    return pairs.mapInArrow(_close(most_bits), "a long, b long")


def link_fingerprints(docs: DataFrame, size: int = 4, most_bits: int = 4, segments: int = 3) -> DataFrame:
    """The fingerprint and group of each row of ``doc_id, text``.

    Two texts are linked if their fingerprints differ in at most ``most_bits``.
    Returns ``doc_id, fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id reachable over links, itself included. A null text counts as
    empty; texts without words have fingerprint 0 and are linked like any other.
    Rows may repeat an id; null ids name a group only where it has no other.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "simhash")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _fingerprints(size), f"doc_id {id_type}, fingerprint long").write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    groups = connected_components(close_fingerprints(distinct.select("fingerprint"), folder, most_bits, segments), f"{folder}/groups")
    linked = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint")
    named = linked.join(linked.groupBy("component").agg(F.min("least").alias("component_id")), "component")
    names = distinct.join(named.select("fingerprint", "component_id"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "least").alias("component_id"))
    return rows.join(names, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
