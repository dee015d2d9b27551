"""Score texts with a log-bilinear language model over frequent words and word classes.

The most frequent words are classes of their own, with vectors of their own; all
others fall into classes by how they end. The model gives the probability of the
next class from the two before it: the score of a class is the product of its
vector with the sum of the context's vectors, plus a bias. It is trained with
noise-contrastive estimation on the counts of all class triples in the training
texts; there are at most 512**3, however long the corpus. One batch of matrix
products then gives the exact normaliser of every possible context, so token
probabilities sum to one. Within its class a word has its share of the class's
tokens in the training texts.

Word counts are exact and cover all texts. Each piece of the corpus asks for the
totals of its distinct words only: packed lists go to the range of hashes that
they belong to, are added up there and come back, so no table of all words is
ever in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import LOWER, SPACE, hashes, mixed, pieces, slices
from barwise.sources.tables import run_folder

ENDINGS = 256  # classes of words by their ending; those of frequent words follow
CLASSES = 512
END = np.uint64(0)  # stands for the end of a text; class 0 is its own
PIECE = 4 << 20
READ = 1 << 20  # bytes that are hashed at a time
GROUP = 1 << 19  # triples that one task trains on at a time, about
STEP = 1 << 16  # tokens whose vectors are gathered at a time


@dataclass
class ClassModel:
    """Vectors of the class before last, the last class and the next one."""

    far: np.ndarray
    near: np.ndarray
    next: np.ndarray
    bias: np.ndarray
    normaliser: np.ndarray  # log of the sum over classes, for each pair of context classes

    def log_probability(self, far: np.ndarray, near: np.ndarray, word: np.ndarray) -> np.ndarray:
        found = np.empty(len(word), self.bias.dtype)
        for at in range(0, len(word), STEP):
            f, n, w = (x[at : at + STEP] for x in (far, near, word))
            found[at : at + STEP] = np.einsum("ij,ij->i", self.far[f] + self.near[n], self.next[w]) + self.bias[w] - self.normaliser[f, n]
        return found


def _read(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every token, ends of texts included, and the token count before each text."""
    low = LOWER[data]
    starts, ends, before = slices(~SPACE[low], offsets)
    tail = low[ends - 1].astype(np.uint64) * np.uint64(256) + np.where(ends - starts > 1, low[np.maximum(ends - 2, 0)], 0).astype(np.uint64)
    kinds = (mixed(tail + np.uint64(1)) % np.uint64(ENDINGS - 1)).astype(np.int16) + 1
    words = np.insert(np.maximum(hashes(low, starts, ends), np.uint64(1)), before[1:], END)
    return words, np.insert(kinds, before[1:], 0), before + np.arange(len(before))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    piece = TaskContext.get().partitionId() << 32
    for batch in batches:
        for row, _, offsets in pieces(batch.column("text"), PIECE):
            n = len(offsets) - 1
            held_out = batch.column("held_out").slice(row, n)
            read = [_read(*part) for _, *part in pieces(batch.column("text").slice(row, n), READ)]
            words, kinds = (np.concatenate([r[k] for r in read]) for k in (0, 1))
            before = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(r[2]) for r in read]))])
            distinct, first, index = np.unique(words, return_index=True, return_inverse=True)
            trained = np.repeat(~held_out.to_numpy(zero_copy_only=False), np.diff(before))
            counts = np.bincount(index[trained], minlength=len(distinct))
            ids = batch.column("doc_id").slice(row, n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([piece], pa.int64()), pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), ids),
                 pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), held_out),
                 *[pa.array([x.tobytes()], pa.binary()) for x in (
                     before.astype(np.int64), index.astype(np.int32), distinct, counts.astype(np.int64), kinds[first])]],
                ["piece", "ids", "held_out", "before", "tokens", "words", "counts", "kinds"])
            piece += 1


def _asked(bits: int):
    """A piece's words cut into ranges of their hashes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, words, counts, kinds in zip(*[batch.column(c).to_pylist() for c in ("piece", "words", "counts", "kinds")]):
                words, counts, kinds = np.frombuffer(words, np.uint64), np.frombuffer(counts, np.int64), np.frombuffer(kinds, np.int16)
                part = (words >> np.uint64(64 - bits)).astype(np.int64)
                edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
                spans = list(zip(edges[:-1], edges[1:]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(part[a]) for a, _ in spans], pa.int64()), pa.array([piece] * len(spans), pa.int64()),
                     *[pa.array([x[a:b].tobytes() for a, b in spans], pa.binary()) for x in (words, counts.astype(np.int32), kinds)]],
                    ["part", "piece", "words", "counts", "kinds"])

    return cut


def _totals(group: pa.Table) -> pa.Table:
    """Training counts of one range of words, for each piece that asked; and, as piece -1, by ending and of its top words."""
    lists = [np.frombuffer(x.as_py(), np.uint64) for x in group.column("words")]
    words, index = np.unique(np.concatenate(lists), return_inverse=True)
    counts = np.concatenate([np.frombuffer(x.as_py(), np.int32) for x in group.column("counts")])
    kinds = np.zeros(len(words), np.int64)
    kinds[index] = np.concatenate([np.frombuffer(x.as_py(), np.int16) for x in group.column("kinds")])
    total = np.bincount(index, counts, len(words)).astype(np.int64)
    answers = np.split(total[index], np.cumsum([len(x) for x in lists])[:-1])
    by_class = np.concatenate([np.bincount(kinds, total, ENDINGS), np.bincount(kinds, total > 0, ENDINGS)]).astype(np.int64)
    top = np.lexsort((words, -np.where(words == END, 0, total)))[: CLASSES - ENDINGS]
    top = top[(words[top] != END) & (total[top] > 0)]
    frequent = [{"word": int(w), "n": int(n), "kind": int(k)} for w, n, k in zip(words[top].view(np.int64), total[top], kinds[top])]
    part = group.column("part")[0].as_py()
    return pa.table({
        "part": pa.array([part] * (len(lists) + 1), pa.int64()),
        "piece": pa.array([*group.column("piece").to_pylist(), -1], pa.int64()),
        "totals": pa.array([*[a.tobytes() for a in answers], None], pa.binary()),
        "by_class": pa.array([*[None] * len(lists), by_class.tolist()], pa.list_(pa.int64())),
        "frequent": pa.array([*[None] * len(lists), frequent], pa.list_(pa.struct({"word": pa.int64(), "n": pa.int64(), "kind": pa.int64()}))),
    })


def _own_classes(frequent: np.ndarray):
    """Gives the words of the sorted list classes of their own; the pieces' lists of words are no longer needed then."""

    def rename(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            renamed = []
            for words, kinds in zip(batch.column("words"), batch.column("kinds")):
                words, kinds = np.frombuffer(words.as_buffer(), np.uint64), np.frombuffer(kinds.as_buffer(), np.int16).copy()
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, words), len(frequent) - 1)
                    own = frequent[at] == words
                    kinds[own] = ENDINGS + at[own]
                renamed.append(kinds.tobytes())
            names = [n for n in batch.schema.names if n not in ("words", "kinds")]
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], pa.array(renamed, pa.binary())], [*names, "kinds"])

    return rename


def word_shares(count: np.ndarray, kinds: np.ndarray, tokens: np.ndarray, types: np.ndarray) -> np.ndarray:
    """Each word's share of its class; in a class of many, unseen words have one more count together."""
    return np.where(kinds < ENDINGS, (count + 1) / (tokens + types + 1)[kinds], 1.0)


def _summed(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    triples, index = np.unique(np.concatenate([t for t, _ in found]), return_inverse=True)
    n = np.bincount(index, np.concatenate([n for _, n in found]), len(triples)).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(triples), pa.array(n)], ["triple", "n"])


def _triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each class follows each two others in the training texts; a triple may come several times."""
    found = []
    for batch in batches:
        for at in range(batch.num_rows):
            before, tokens, kinds = (np.frombuffer(batch.column(c)[at].as_buffer(), t) for c, t in (
                ("before", np.int64), ("tokens", np.int32), ("kinds", np.int16)))
            held_out = batch.column("held_out")[at].values.to_numpy(zero_copy_only=False).astype(bool)
            far, near, word = (x[np.repeat(~held_out, np.diff(before))].astype(np.int32) for x in _history(kinds[tokens]))
            found.append(np.unique((far * CLASSES + near) * CLASSES + word, return_counts=True))
            if sum(len(t) for t, _ in found) > 1 << 20:
                yield _summed(found)
                found = []
    if found:
        yield _summed(found)


def _history(kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes before last, last and next of every token; before a text stands its predecessor's end."""
    near = np.concatenate([[0], kinds[:-1]]).astype(kinds.dtype)
    far = np.concatenate([[0], near[:-1]]).astype(kinds.dtype)
    far[near == 0] = 0
    return far, near, kinds


@dataclass
class Vectors:
    """What training changes: the vectors of the three places, the biases and the sums of squared steps."""

    places: list[np.ndarray]
    bias: np.ndarray
    squares: list[np.ndarray]

    def arrays(self) -> list[np.ndarray]:
        return [*self.places, self.bias, *self.squares]


def _by_class(classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of the rows of each class."""
    order = np.argsort(classes, kind="stable")
    found, first = np.unique(classes[order], return_index=True)
    total = np.zeros((CLASSES, rows.shape[1]))
    total[found] = np.add.reduceat(rows[order], first)
    return total


def one_pass(start: Vectors, triples: np.ndarray, weights: np.ndarray, shares: np.ndarray, noise: int, rate: float,
             rng: np.random.Generator) -> Vectors:
    """Noise-contrastive estimation: tell each next class from ``noise`` classes drawn by their ``shares``.

    Every triple is met once and counts by its weight.
    """
    vectors, bias, squares = [v.copy() for v in start.places], start.bias.copy(), [s.copy() for s in start.squares]
    log_noise = np.log(noise * shares)
    weights = weights / weights.mean()
    order = rng.permutation(len(triples))
    for at in range(0, len(order), 1024):
        some = order[at : at + 1024]
        f, n, w = triples[some] // CLASSES**2, triples[some] // CLASSES % CLASSES, triples[some] % CLASSES
        weight = weights[some]
        drawn = rng.choice(CLASSES, noise, p=shares)
        context = vectors[0][f] + vectors[1][n]
        true = weight * (1 / (1 + np.exp(-((context * vectors[2][w]).sum(1) + bias[w] - log_noise[w]))) - 1)
        false = weight[:, None] / (1 + np.exp(-(context @ vectors[2][drawn].T + bias[drawn] - log_noise[drawn])))
        back = true[:, None] * vectors[2][w] + false @ vectors[2][drawn]
        steps = [_by_class(f, back), _by_class(n, back), _by_class(w, true[:, None] * context) + _by_class(drawn, false.T @ context)]
        for v, s, g in zip(vectors, squares, steps):
            s += (g**2).mean(1, keepdims=True)
            v -= rate * g / np.sqrt(s)
        bias -= 0.1 * rate * (np.bincount(w, true, CLASSES) + np.bincount(drawn, false.sum(0), CLASSES)) / len(some) / np.sqrt(shares)
    return Vectors(vectors, bias, squares)


def with_normaliser(trained: Vectors) -> ClassModel:
    vectors, bias = trained.places, trained.bias
    normaliser = np.empty((CLASSES, CLASSES))
    for f in range(CLASSES):
        scores = (vectors[0][f] + vectors[1]) @ vectors[2].T + bias
        top = scores.max(1, keepdims=True)
        normaliser[f] = (top + np.log(np.exp(scores - top).sum(1, keepdims=True)))[:, 0]
    return ClassModel(*[v.astype(np.float32) for v in vectors], bias.astype(np.float32), normaliser.astype(np.float32))


def train(triples: DataFrame, tokens: np.ndarray, folder: str, width: int = 16, noise: int = 64, passes: int = 4,
          rate: float = 0.1, seed: int = 11) -> ClassModel:
    """Fit the class vectors on every row of ``triple, n``; ``tokens`` counts the training tokens by class.

    Triples are dealt into groups, frequent ones in equal parts over many. In
    each pass every group goes on from the same vectors, and the means over the
    groups start the next pass.
    """
    spark = triples.sparkSession
    rng = np.random.default_rng(seed)
    shares = (tokens + 1) / (tokens + 1).sum()
    vectors = Vectors([rng.normal(0, 0.1, (CLASSES, width)) for _ in range(3)], np.log(shares),
                      [np.full((CLASSES, 1), 1e-4) for _ in range(3)])
    most = max(1, int(tokens.sum()) >> 20)  # so parts add about a million rows at most
    parts = triples.withColumn("parts", F.ceil(F.col("n") / most)).select(
        "triple", (F.col("n") / F.col("parts")).alias("weight"), F.explode(F.sequence(F.lit(1).cast("long"), "parts")).alias("part"))
    groups = min(64, 1 + (triples.count() + (1 << 20)) // GROUP)

    def pack(group: pa.Table) -> pa.Table:
        codes, weights = group.column("triple").to_numpy(), group.column("weight").to_numpy()
        order = np.argsort(codes, kind="stable")
        return pa.table({"group": group.column("group")[:1], "triples": pa.array([codes[order].tobytes()], pa.binary()),
                         "weights": pa.array([weights[order].tobytes()], pa.binary())})

    parts.select(F.pmod(F.xxhash64("triple", "part"), F.lit(groups)).alias("group"), "triple", "weight") \
        .repartition(groups, "group").groupBy("group").applyInArrow(pack, "group long, triples binary, weights binary") \
        .write.parquet(f"{folder}/triples")
    for turn in range(passes):
        shared = spark.sparkContext.broadcast(vectors)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    after = one_pass(shared.value, np.frombuffer(row["triples"], np.int32).astype(np.int64), np.frombuffer(row["weights"]),
                                     shares, noise, rate, np.random.default_rng([seed, turn, row["group"]]))
                    yield pa.RecordBatch.from_arrays([pa.array([row["group"]]), pa.array([np.concatenate(
                        [x.ravel() for x in after.arrays()]).tobytes()], pa.binary())], ["group", "vectors"])

        found = spark.read.parquet(f"{folder}/triples").mapInArrow(learn, "group long, vectors binary").collect()
        if found:
            mean = np.mean([np.frombuffer(r["vectors"]) for r in sorted(found)], axis=0)
            sizes = np.cumsum([x.size for x in vectors.arrays()])[:-1]
            new = [x.reshape(old.shape) for x, old in zip(np.split(mean, sizes), vectors.arrays())]
            vectors = Vectors(new[:3], new[3], new[4:])
        shared.unpersist()
    return with_normaliser(vectors)


def score_texts(docs: DataFrame, seed: int = 11) -> DataFrame:
    """Log-probabilities (base 10) of every row of ``doc_id, text, held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are words in lower case and one end for each text. ``base_score`` is the
    smoothed unigram model of the rows that are not held out, ``score`` the
    log-bilinear one; unseen words share one more count in both. Word counts and
    class vectors come from all rows that are not held out. A null or empty text
    has its end alone. Repeated rows count and score each.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "language-model")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "held_out").mapInArrow(
        _pack, f"piece long, ids array<{id_type}>, held_out array<boolean>, before binary, tokens binary, words binary, "
        "counts binary, kinds binary").write.parquet(f"{folder}/pieces")
    packed = spark.read.parquet(f"{folder}/pieces")
    bits = max(6, (packed.count() // 4).bit_length())
    packed.select("piece", "words", "counts", "kinds").mapInArrow(
        _asked(bits), "part long, piece long, words binary, counts binary, kinds binary") \
        .groupBy("part").applyInArrow(_totals, "part long, piece long, totals binary, by_class array<long>, "
                                          "frequent array<struct<word:long,n:long,kind:long>>") \
        .write.parquet(f"{folder}/totals")
    totals = spark.read.parquet(f"{folder}/totals")
    by_class = np.zeros(2 * ENDINGS, np.int64)
    for r in totals.where("piece = -1").select(F.posexplode("by_class")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        by_class[r["pos"]] = r["n"]
    top = totals.where("piece = -1").select(F.inline("frequent")).orderBy(F.desc("n"), "word").limit(CLASSES - ENDINGS).collect()
    top.sort(key=lambda r: r["word"] % 2**64)
    tokens, types = np.zeros((2, CLASSES), np.int64)
    tokens[:ENDINGS], types[:ENDINGS] = by_class[:ENDINGS], by_class[ENDINGS:]
    for own, r in enumerate(top, ENDINGS):  # they leave the class of their ending
        tokens[own], types[own] = r["n"], 1
        tokens[r["kind"]] -= r["n"]
        types[r["kind"]] -= 1
    rename = _own_classes(np.array([r["word"] for r in top], np.int64).view(np.uint64))

    # both steps in one worker: each task would hold two otherwise
    packed.select("held_out", "before", "tokens", "words", "kinds").mapInArrow(lambda batches: _triples(rename(batches)), "triple int, n long") \
        .groupBy("triple").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    model = train(spark.read.parquet(f"{folder}/counts"), tokens.astype(float), folder, seed=seed)
    shared = spark.sparkContext.broadcast((model, tokens, types))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, in_class, types = shared.value
        n, v = int(in_class.sum()), int(types.sum())
        for batch in batches:
            for at in range(batch.num_rows):
                row = {c: batch.column(c)[at] for c in ("before", "tokens", "kinds", "answers")}
                before, index, kinds = (np.frombuffer(row[c].as_buffer(), t) for c, t in (("before", np.int64), ("tokens", np.int32), ("kinds", np.int16)))
                count = np.concatenate([np.frombuffer(x["totals"].as_buffer(), np.int64) for x in row["answers"]])
                base = np.log10((count + 1) / (n + v + 1))
                share = np.log10(word_shares(count, kinds, in_class, types))
                steps = model.log_probability(*_history(kinds[index])) / np.log(10) + share[index]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[at].values, batch.column("held_out")[at].values, pa.array(np.diff(before)),
                     pa.array(np.add.reduceat((count > 0)[index].astype(np.int64), before[:-1])),
                     pa.array(np.full(len(before) - 1, n, np.int64)), pa.array(np.add.reduceat(base[index], before[:-1])),
                     pa.array(np.add.reduceat(steps, before[:-1], dtype=np.float64))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    answers = totals.where("piece >= 0").groupBy("piece").agg(F.array_sort(F.collect_list(F.struct("part", "totals"))).alias("answers"))
    renamed = packed.select("piece", "ids", "held_out", "before", "tokens", "words", "kinds").mapInArrow(
        rename, f"piece long, ids array<{id_type}>, held_out array<boolean>, before binary, tokens binary, kinds binary")
    return renamed.join(answers, "piece").mapInArrow(
        score, f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
