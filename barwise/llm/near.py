"""Link near-duplicate texts with an inverted join over MinHash signatures.

A text's set of word shingles gets a signature of 32 minima and is posted under
each (coordinate, value) pair; two similar texts collide in most of them. The
join is kept small in ways that lose no link:

* Texts with equal sets are one node from the start, so heaps of copies cost nothing.
* Two signatures with m equal values share one among any 33 - m of their own, so
  each node is posted only under that many, the rarest: values that stem from
  widely shared passages are skipped.
* Each node first tries the most typical nodes of its posting lists. Only pairs that
  this leaves in different groups are looked for then, each in the first list that
  both are in.
* A pair above the match threshold must also pass a test of its odd sketches: one
  bit for each of 1,024 hash buckets, set if an odd number of shingles fall there.
  Two sketches never differ in more bits than their sets differ in shingles, so a
  pair that differs in too many cannot be similar.

What is left is confirmed on the full shingle sets, which are built again for those
texts alone. A bitmap of fixed size tells most of them apart, so texts are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.components import connected_components
from barwise.llm.text import first_of_each, mixed, pieces, shingles, unused
from barwise.sources.tables import run_folder

COORDINATES = 32
CENTRES = 3  # typical nodes that each node tries
FILTER_BITS = 26  # the bitmap of wanted texts has 2**26 bits, however many they are
_FACTORS = np.random.default_rng(3).integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_MINIMA = [f"m{k}" for k in range(COORDINATES // 8)]  # one byte of each
_ODD = [f"o{k}" for k in range(16)]  # 64 bits of the sketch in each


def _distinct(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different shingles, how many lie before each text, and a hash of each set (0: empty)."""
    values, edges = shingles(data, offsets, size)
    distinct = first_of_each(values, edges)
    values, edges = values[distinct], np.concatenate([[0], np.cumsum(distinct)])[edges]
    node, full = np.zeros(len(edges) - 1, np.uint64), np.flatnonzero(np.diff(edges))
    if len(full):
        node[full] = mixed(np.add.reduceat(mixed(values), edges[full]) + np.diff(edges)[full].astype(np.uint64))
    return values, edges, node.view(np.int64)


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in pieces(batch.column("text")):
                n = len(offsets) - 1
                values, edges, node = _distinct(data, offsets, size)
                many = np.diff(edges)
                full = np.flatnonzero(many)
                at = edges[full]
                minima, odd = np.zeros((n, COORDINATES), np.uint64), np.zeros((n, len(_ODD)), np.uint64)
                if len(full):
                    spread = mixed(values)
                    for k, factor in enumerate(_FACTORS):
                        minima[full, k] = np.minimum.reduceat(values * factor, at)
                    part, bit = spread >> np.uint64(60), np.uint64(1) << (spread >> np.uint64(54) & np.uint64(63))
                    for k in range(len(_ODD)):
                        odd[full, k] = np.bitwise_xor.reduceat(np.where(part == k, bit, np.uint64(0)), at)
                postings = mixed(minima + np.arange(COORDINATES, dtype=np.uint64)).view(np.int64)
                packed = (minima >> np.uint64(40)).astype(np.uint8).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(c).slice(row, n) for c in ("row", "doc_id", "text_hash")], pa.array(many), pa.array(node),
                     *[pa.array(packed[:, k]) for k in range(len(_MINIMA))], *[pa.array(odd[:, k].view(np.int64)) for k in range(len(_ODD))],
                     pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * COORDINATES), pa.array(postings.ravel()))],
                    ["row", "doc_id", "text_hash", "n_shingles", "node", *_MINIMA, *_ODD, "postings"])

    return sign


def _places(text_hash: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bitmap's word and bit of each text."""
    low = text_hash.view(np.uint64) & np.uint64((1 << FILTER_BITS) - 1)
    return (low >> np.uint64(6)).astype(np.int64), np.uint64(1) << (low & np.uint64(63))


def _sets(size: int, wanted: np.ndarray):
    """Node and packed shingles of each text that the bitmap lets through; few others are among them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word, bit = _places(np.asarray(batch.column("text_hash")))
            for _, data, offsets in pieces(batch.column("text").filter(pa.array((wanted[word] & bit) > 0))):
                values, edges, node = _distinct(data, offsets, size)
                packed, at = values.tobytes(), (8 * edges).tolist()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node), pa.array([packed[a:b] for a, b in zip(at[:-1], at[1:])], pa.binary())], ["node", "shingles"])

    return pack


def _may_be_similar(a: str, b: str, similarity: float, matches: int) -> Column:
    """Whether two nodes collide often enough and their sketches allow the similarity."""
    unequal = apart = F.lit(0)
    for s in _MINIMA:
        x = F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}"))
        for shift in (4, 2, 1):  # the lowest bit of each byte tells whether the byte has any
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        unequal = unequal + F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))
    for s in _ODD:
        apart = apart + F.bit_count(F.col(f"{a}.{s}").bitwiseXOR(F.col(f"{b}.{s}")))
    most = (F.col(f"{a}.n") + F.col(f"{b}.n")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    return (F.abs(F.col(f"{a}.n") - F.col(f"{b}.n")) <= most) & (apart <= most) & (unequal <= COORDINATES - matches)


def _confirmed(similarity: float):
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate([x, y])
                both.sort()
                shared = int((both[1:] == both[:-1]).sum())
                keep.append(100 * shared >= round(100 * similarity) * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def link_near_copies(docs: DataFrame, size: int = 5, similarity: float = 0.8, row: str | None = None) -> DataFrame:
    """The group of near copies of each row of ``doc_id, text``.

    Two texts are linked if their sets of ``size``-word shingles (lower case) have
    at least ``similarity`` of their union in common. Returns ``row, doc_id,
    n_shingles, component_id, kept``: the component id is the smallest id
    reachable over links, and that document is the one kept. A null text, or one
    without words, has 0 shingles and stands alone. Rows that repeat an id share
    its fate. ``row`` names a column that numbers the rows; without one they get
    numbers of their own.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "near")

    def stored(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    number = F.col(row) if row else F.monotonically_increasing_id()
    texts = docs.select(number.alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_hash", F.xxhash64("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    signed = stored(texts.mapInArrow(
        _signatures(size), f"row long, doc_id {id_type}, text_hash long, n_shingles long, node long, "
        + ", ".join(f"{s} long" for s in [*_MINIMA, *_ODD]) + ", postings array<long>"), "signed")
    # one row for each different set; its signature follows from the set
    nodes = stored(signed.where("n_shingles > 0").groupBy("node").agg(
        F.min("row").alias("row"), F.min("doc_id").alias("least"), F.min("text_hash").alias("text_hash"), F.min("n_shingles").alias("n"),
        *[F.min(s).alias(s) for s in [*_MINIMA, *_ODD]]), "nodes")
    signatures = nodes.drop("row", "least", "text_hash")

    # fewer than one in 10,000 pairs at the similarity sought has fewer collisions than this
    matches = int(COORDINATES * similarity - 4.6 * (COORDINATES * similarity * (1 - similarity)) ** 0.5)
    places = signed.join(nodes.select("row"), "row", "left_semi").select("node", F.explode("postings").alias("posting"))
    shared = places.groupBy("posting").agg(F.count("node").alias("length")).where("length > 1")
    # values of one text alone find nothing, but they come first among a node's rarest
    common = places.join(shared, "posting").groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("length", "posting"))).alias("all"))
    rarest = F.slice("all", 1, F.greatest(F.lit(0), F.size("all") - (matches - 1)))
    typical = F.aggregate("all", F.lit(0).cast("long"), lambda total, p: total + p["length"])
    postings = stored(common.select("node", typical.alias("typical"), F.explode(rarest).alias("p"))
                      .select("node", "typical", "p.posting"), "postings")

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        """Those whose full sets are similar."""
        pairs = stored(pairs, f"{name}-pairs")
        either = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
        low = F.col("text_hash").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
        words = nodes.join(either, "node", "left_semi").groupBy(F.shiftright(low, 6).alias("word")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(text_hash & 63 as int))")).alias("bits")).toArrow()
        wanted = np.zeros(1 << FILTER_BITS - 6, np.uint64)
        wanted[np.asarray(words.column("word"))] = np.asarray(words.column("bits")).view(np.uint64)
        sets = stored(texts.select("text", "text_hash").mapInArrow(_sets(size, wanted), "node long, shingles binary").dropDuplicates(["node"]), f"{name}-sets")
        return stored(
            pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b")), "b")
            .select("a", "b", "of_a", "of_b").mapInArrow(_confirmed(similarity), "a long, b long"), f"{name}-links")

    centres = postings.groupBy("posting").agg(F.max(F.struct("typical", "node")).alias("centre"))
    spokes = postings.join(centres, "posting").where("node <> centre.node").select(F.col("node").alias("a"), "centre").distinct()
    spokes = spokes.join(signatures.alias("x"), F.col("a") == F.col("x.node")).join(
        signatures.alias("y"), F.col("centre.node") == F.col("y.node")).where(_may_be_similar("x", "y", similarity, matches))
    best = F.slice(F.sort_array(F.collect_set("centre"), asc=False), 1, CENTRES)
    hung = confirmed(spokes.groupBy("a").agg(F.explode(best).alias("centre")).select("a", F.col("centre.node").alias("b")), "hung")

    # then whatever still lies in different groups, over the lists that hold more than one
    hooks = stored(connected_components(hung, f"{folder}/hung-groups"), "hooks")
    placed = postings.join(hooks, "node", "left").select("node", "posting", F.coalesce("component", "node").alias("hook"))
    open_lists = placed.groupBy("posting").agg(F.min("hook").alias("lo"), F.max("hook").alias("hi")).where("lo <> hi")
    placed = stored(placed.join(open_lists.select("posting"), "posting"), "placed")
    lists = placed.groupBy("node").agg(F.first("hook").alias("hook"), F.collect_list("posting").alias("lists")).join(signatures, "node")
    placed = lists.select("*", F.explode("lists").alias("posting"))
    first = F.array_min(F.array_intersect("x.lists", "y.lists"))
    across = placed.alias("x").join(placed.alias("y"), (F.col("x.posting") == F.col("y.posting")) & (F.col("x.hook") < F.col("y.hook"))
                                    & _may_be_similar("x", "y", similarity, matches) & (first == F.col("x.posting")))
    across = across.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    groups = connected_components(hung.union(confirmed(across, "across")), f"{folder}/groups")

    known = nodes.select("node", "least").join(groups, "node")
    named = known.groupBy("component").agg(F.min("least").alias("component_id"))
    linked = stored(known.join(named, "component").select("node", "component_id"), "linked")
    names = nodes.select("node", "least").join(linked, "node", "left").select("node", F.coalesce("component_id", "least").alias("component_id"))
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return signed.select("row", "doc_id", "n_shingles", "node").join(names, "node", "left").select(
        "row", "doc_id", "n_shingles", component_id.alias("component_id"),
        F.coalesce(component_id == F.col("doc_id"), F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame, size: int = 5, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that stay when one document of each group of near copies does; all columns stay."""
    spark, columns, folder = docs.sparkSession, docs.columns, run_folder(docs.sparkSession, "near")
    number = unused("_row", columns)
    docs.withColumn(number, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(f"{folder}/numbered")
    numbered = spark.read.parquet(f"{folder}/numbered")
    marked = link_near_copies(numbered, size, similarity, number)
    marked = marked.where("n_shingles > 0")
    # rows may repeat an id: of those, the first stays
    first = marked.groupBy("component_id").agg(F.min(F.when(F.col("kept"), F.col("row"))).alias("first"))
    dropped = marked.join(first, marked["component_id"].eqNullSafe(first["component_id"])).where("row <> first")
    return numbered.join(dropped.select(F.col("row").alias(number)), number, "left_anti").select(columns)
