"""Rank documents for queries by the words they share, grouped by which words those are.

Each document is reduced to its counts of the words that any query holds. For a
query, every document then gets a mask with one bit for each query word in it.
Documents with one mask share one bound: the sum of what its words can score at
most. Masks are taken by falling bound, and only until the bound falls below the
worst score that still ranks, so most documents are never scored.

Words are compared by 64-bit hashes. Queries are taken in blocks, so what is sent
to the tasks stays small however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.text import LOWER, hashes, pieces, slices
from barwise.sources.tables import run_folder

BLOCK = 200_000  # words of queries, one for each query that has it, that are searched for at a time
_SHARED = 63  # the mask's last bit stands for all further words of a long query
#: Words are runs of ASCII letters and digits and of everything beyond ASCII.
_IN_WORD = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z in lower case), and how many lie before each text."""
    low = LOWER[data]
    starts, ends, before = slices(_IN_WORD[low], offsets)
    return hashes(low, starts, ends).view(np.int64), before


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in pieces(batch.column("text")):
            words, before = _words(data, offsets)
            owner = np.repeat(np.arange(row, row + len(offsets) - 1), np.diff(before))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(owner)), pa.array(words)], ["item_id", "word"])


def _counted(vocabulary: np.ndarray):
    """Length of each document, and how often it has which words of the sorted vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in pieces(batch.column("text")):
                n = len(offsets) - 1
                words, before = _words(data, offsets)
                at = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = vocabulary[at] == words
                owner = np.repeat(np.arange(n), np.diff(before))
                found, times = np.unique(owner[known] * len(vocabulary) + at[known], return_counts=True)
                edges = pa.array(np.searchsorted(found, np.arange(n + 1) * len(vocabulary)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, n), pa.array(np.diff(before)),
                     pa.ListArray.from_arrays(edges, pa.array(found % len(vocabulary), pa.int32())),
                     pa.ListArray.from_arrays(edges, pa.array(times, pa.int32()))], ["doc_id", "n", "words", "times"])

    return count


@dataclass
class Queries:
    """A block of queries over one vocabulary, and what the whole corpus says of its words."""

    ids: pa.Array
    words: list[np.ndarray]  # places in the vocabulary, for each query
    weights: np.ndarray  # of each word of the vocabulary
    documents: int
    length: int  # words of all documents
    most: int

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each query, documents that may rank among the ``most`` best: every one that does is there."""
        top = [np.zeros(self.most, np.int64) for _ in self.words]  # best scores met in this partition
        for batch in batches:
            batch = batch.filter(pc.greater(pc.list_value_length(batch.column("words")), 0))
            if not batch.num_rows:
                continue
            edges = np.asarray(batch.column("words").offsets).astype(np.int64)
            words = np.asarray(batch.column("words").values)[edges[0] : edges[-1]]
            times = np.asarray(batch.column("times").values)[edges[0] : edges[-1]].astype(np.int64)
            edges = edges - edges[0]
            norm = 50 + 50 * np.asarray(batch.column("n")).astype(np.int64) * self.documents // self.length
            gain = 1_000_000_000 * times // (1000 * times + 20 * np.repeat(norm, np.diff(edges)))
            most = np.zeros(len(self.weights), np.int64)
            np.maximum.at(most, words, gain)
            by_id = np.asarray(pc.rank(batch.column("doc_id"), null_placement="at_end", tiebreaker="first")).astype(np.int64)
            for query, own in enumerate(self.words):
                docs, scores = self._rank(own, words, edges, gain, most, top[query][0])
                order = np.lexsort((by_id[docs], -scores))[: self.most]
                docs, scores = docs[order], scores[order]
                top[query] = np.sort(np.concatenate([top[query], scores]))[-self.most :]
                if len(docs):
                    yield pa.RecordBatch.from_arrays(
                        [self.ids.take(pa.array(np.full(len(docs), query))), batch.column("doc_id").take(pa.array(docs)), pa.array(scores)],
                        ["item_id", "doc_id", "score"])

    def _rank(self, own: np.ndarray, words: np.ndarray, edges: np.ndarray, gain: np.ndarray, most: np.ndarray,
              least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that score at least ``least`` and more than 0, without many that do not rank."""
        own = own[np.argsort(-self.weights[own] * most[own], kind="stable")]
        bit, weight = np.zeros(len(self.weights), np.uint64), np.zeros(len(self.weights), np.int64)
        bit[own] = np.uint64(1) << np.minimum(np.arange(len(own)), _SHARED).astype(np.uint64)
        weight[own] = self.weights[own]
        masks, group = np.unique(np.bitwise_or.reduceat(bit[words], edges[:-1]), return_inverse=True)
        value = np.bincount(np.minimum(np.arange(len(own)), _SHARED), weight[own] * most[own], 64)
        bounds = np.unpackbits(masks.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little") @ value
        falling = np.argsort(-bounds, kind="stable")
        place = np.empty(len(masks), np.int64)
        place[falling] = np.arange(len(masks))
        docs, bounds = np.argsort(place[group], kind="stable"), bounds[falling]
        ends = np.cumsum(np.bincount(place[group], minlength=len(masks)))  # documents up to each mask
        found, scores, at, step = [], np.empty(0, np.int64), 0, 2 * self.most
        while at < len(masks) and bounds[at] > 0 and bounds[at] >= least:
            to = min(int(np.searchsorted(ends, (ends[at - 1] if at else 0) + step)) + 1, len(masks))
            some = docs[ends[at - 1] if at else 0 : ends[to - 1]]
            many = edges[some + 1] - edges[some]
            places = np.arange(many.sum()) + np.repeat(edges[some] - np.cumsum(many) + many, many)
            scores = np.concatenate([scores, np.add.reduceat(weight[words[places]] * gain[places], np.cumsum(many) - many)])
            found.append(some)
            if len(scores) >= self.most:
                least = max(least, int(np.partition(scores, -self.most)[-self.most]))
            at, step = to, 2 * step
        docs = np.concatenate(found) if found else np.empty(0, np.int64)
        ranks = (scores > 0) & (scores >= least)
        return docs[ranks], scores[ranks]


def rank_documents(docs: DataFrame, queries: DataFrame, most: int = 50) -> DataFrame:
    """The ``most`` best documents (``doc_id, text``) for each query (``item_id, text``).

    Returns ``item_id, rank, doc_id, score``. A word that few documents hold weighs
    more, and counts more the oftener it occurs in a short document. Only scores
    above 0 rank; equal ones by ascending id. Null texts and texts without words
    find nothing and are found by nothing. Queries that repeat an id are one query
    with the words of all of them.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "search")
    item_type, doc_type = (frame.schema[c].dataType.simpleString() for frame, c in ((queries, "item_id"), (docs, "doc_id")))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries.select("item_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        _query_words, f"item_id {item_type}, word long").distinct().write.parquet(f"{folder}/queries")
    asked = spark.read.parquet(f"{folder}/queries")
    blocks, found = -(-asked.count() // BLOCK), []
    for block in range(blocks):
        some = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id").toArrow()
        if not some.num_rows:
            continue
        vocabulary, places = np.unique(np.asarray(some.column("word")), return_inverse=True)
        texts.mapInArrow(_counted(vocabulary), f"doc_id {doc_type}, n long, words array<int>, times array<int>").write.parquet(
            f"{folder}/counted-{block}")
        counted = spark.read.parquet(f"{folder}/counted-{block}")
        documents, length = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = counted.select(F.explode("words").alias("word")).groupBy("word").count().toArrow()
        holders = np.zeros(len(vocabulary))
        holders[np.asarray(held.column("word"))] = np.asarray(held.column("count"))
        ids = some.column("item_id").combine_chunks()
        codes = np.asarray(ids.dictionary_encode(null_encoding="encode").indices)
        edges = np.flatnonzero(np.diff(codes, prepend=-1))
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64)
        search = Queries(ids.take(pa.array(edges)), np.split(places, edges[1:]), weights, documents, max(length, 1), most)
        best = counted.mapInArrow(search.best, f"item_id {item_type}, doc_id {doc_type}, score long")
        order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
            "item_id", "rank", "doc_id", "score").write.parquet(f"{folder}/best-{block}")
        found.append(f"{folder}/best-{block}")
    schema = f"item_id {item_type}, rank int, doc_id {doc_type}, score long"
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)
