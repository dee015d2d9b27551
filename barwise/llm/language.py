"""Predict the language of texts from averaged embeddings of their subwords.

A text's byte trigrams and 4-grams (in lower case) are hashed to rows of an
embedding table; their average goes through a linear softmax. The model is
trained by stochastic gradient descent in numpy on a bounded sample of labelled
rows. Averaging and the softmax's matrix are both linear, so a trained model
shrinks to one small table of scores for each subword and language, and a text
of any length is read whole with a few array operations.

The softmax only tells languages from each other, so whether a text is in the
language named is judged apart: by how common its subwords are in that language,
against texts of similar length that were kept apart from training.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import LOWER, SPACE, pieces, unused

BUCKETS = 1 << 15
LEAST_EXAMPLES = 50
#: Letters, parts of non-ASCII characters and white space.
PLAIN = SPACE | (np.arange(256) >= 128) | np.isin(np.arange(256) | 32, np.arange(97, 123))
_TABLES = np.random.default_rng(2).integers(0, 2**32, (7, 256), dtype=np.uint32)


@dataclass
class LanguageModel:
    """``scores[b, l]``: what subword bucket b says for language l."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float
    common: np.ndarray  # log of each subword bucket's share in each language
    least: np.ndarray  # by binary digits of the subwords judged: texts less common on average are rejected


def _subwords(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram and of the 4-gram that starts at each byte."""
    low = LOWER[np.concatenate([data, np.full(3, 32, np.uint8)])]
    n = len(data)
    parts = [_TABLES[k][low[k % 4 if k < 3 else k - 3 :][:n]] for k in range(7)]
    three, four = parts[0] ^ parts[1] ^ parts[2], parts[3] ^ parts[4] ^ parts[5] ^ parts[6]
    return three >> np.uint32(17), four >> np.uint32(17)


def _judged(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flags the subwords of letters and blanks within one text; numbers, keys and signs are of no language."""
    plain = np.concatenate([PLAIN[data], np.zeros(3, bool)])
    n = len(data)
    flags = plain[:n] & plain[1 : n + 1] & plain[2 : n + 2] & plain[3:]
    for k in (1, 2, 3):
        flags[offsets[offsets >= k] - k] = False
    return flags


def _digits(n: np.ndarray) -> np.ndarray:
    return np.frexp(n)[1]


def _subword_counts(languages: list[str]):
    """How often the texts of one task have each subword bucket, by language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(languages) * BUCKETS, np.int64)
        for batch in batches:
            of = np.array([languages.index(x) for x in batch.column("lang").to_pylist()], np.int64)
            for row, data, offsets in pieces(batch.column("text")):
                flags = _judged(data, offsets)
                first = np.repeat(of[row : row + len(offsets) - 1] * BUCKETS, np.diff(offsets))[flags]
                for part in _subwords(data):
                    total += np.bincount(first + part[flags], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["place", "n"])

    return count


def _beginnings(model: LanguageModel):
    """How common the subwords of rightly named texts are, for each whole text and its beginnings of 2, 4, 8... subwords."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                data = np.frombuffer(text.encode(), np.uint8)
                three, four = _subwords(data)
                places = np.flatnonzero(_judged(data, np.array([0, len(data)])))
                if not len(places):
                    continue
                sizes = np.unique([*2 ** np.arange(int(_digits(len(places)))), len(places)])
                ends = places[sizes - 1]
                means = np.cumsum(model.scores[three] + model.scores[four], 0, np.float64)[ends] / (2 * (ends[:, None] + 1))
                k = model.languages.index(lang)
                right = (means + model.bias).argmax(1) == k
                fit = np.cumsum((model.common[three, k] + model.common[four, k])[places], dtype=np.float64)[sizes - 1] / (2 * sizes)
                yield pa.RecordBatch.from_arrays([pa.array(_digits(sizes)[right], pa.int32()), pa.array(fit[right])], ["digits", "fit"])

    return judge


def _limits(digits: np.ndarray, fits: np.ndarray, false_rejects: float) -> np.ndarray:
    """The least fit for each length: the lowest that it or a neighbouring length needs.

    Lengths that fewer than half of the texts reach take the limit of shorter
    ones, since a few long texts don't show how far clean ones can stray.
    """
    needed, many = np.full(64, -np.inf), np.bincount(digits, minlength=64)
    for k in range(1, 64):
        needed[k] = needed[k - 1]
        if many[k] >= max(LEAST_EXAMPLES, many.max() / 2):
            some = np.sort(fits[digits == k])
            low = some[int(false_rejects * len(some))]
            needed[k] = low - (np.median(some) - low) / 4  # rarer texts than the examples exist
    return np.minimum(needed, np.minimum(np.append(needed[1:], np.inf), np.append(np.inf, needed[:-1])))


def _sampled(per_text: int, seed: int):
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, data, offsets in pieces(batch.column("text")):
                three, four = _subwords(data)
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                    rng = np.random.default_rng([seed, int(b - a), int(three[a]) if b > a else 0])
                    length = min(int(b - a), int(2 ** rng.uniform(3, np.log2(per_text))))
                    start = int(a) + int(rng.integers(0, b - a - length + 1))
                    rows.append(np.stack([three[start : start + length], four[start : start + length]]).ravel().astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("apart"), pa.array(rows, pa.list_(pa.int32()))], ["lang", "apart", "subwords"])

    return sample


def train(labelled: DataFrame, per_language: int = 1500, per_text: int = 512, width: int = 16, epochs: int = 12,
          rate: float = 0.5, false_rejects: float = 0.001, seed: int = 7) -> LanguageModel:
    """Fit a model on ``text, lang``, from at most about ``per_language`` texts of each language.

    From each sampled text it takes one random run of up to ``per_text`` bytes, so it
    learns to judge short texts too. A tenth of the texts is kept apart, and as many
    of them are drawn at most. They set the sharpness of the scores and, read whole, how
    common a text's subwords must be in the language named: no more than
    ``false_rejects`` of the rightly named ones of similar length may fall below.
    """
    labelled = labelled.where("lang is not null and text rlike '\\\\p{L}'")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0, np.zeros((BUCKETS, 0), np.float32), np.full(64, -np.inf))
    languages = sorted(sizes)
    apart = F.pmod(F.xxhash64("text", F.lit(seed + 1)), F.lit(10)) == 0
    chance = F.create_map(*[x for k, n in sizes.items() for x in (F.lit(k), F.lit(per_language / n))])[F.col("lang")]
    drawn = F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1_000_000)) < F.when(apart, 10 * chance).otherwise(chance / 0.9) * 1_000_000
    # copies are drawn together, so only one of them counts
    texts = labelled.where(drawn).select("text", "lang", apart.alias("apart")).distinct().cache()
    rows = texts.mapInArrow(_sampled(per_text, seed), "lang string, apart boolean, subwords array<int>").collect()
    rows = sorted(((languages.index(r["lang"]), np.array(r["subwords"], np.int64), r["apart"]) for r in rows if r["subwords"]),
                  key=lambda r: (r[0], len(r[1]), r[1].tobytes(), r[2]))
    rng = np.random.default_rng(seed)
    rng.shuffle(rows)
    apart, rows = [r[:2] for r in rows if r[2]], [r[:2] for r in rows if not r[2]]
    table = rng.normal(0, 0.1, (BUCKETS, width)).astype(np.float32)
    matrix, bias = np.zeros((width, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for at in range(0, len(rows), 32):
            some = rows[at : at + 32]
            ids, lengths = np.concatenate([x for _, x in some]), np.array([len(x) for _, x in some])
            means = np.add.reduceat(table[ids], np.cumsum(lengths) - lengths) / lengths[:, None]
            wrong = _softmax(means @ matrix + bias)
            wrong[np.arange(len(some)), [k for k, _ in some]] -= 1
            back = (wrong @ matrix.T) / lengths[:, None]
            matrix -= step * means.T @ wrong
            bias -= step * wrong.mean(0)
            np.subtract.at(table, ids, (10 * step * np.repeat(back, lengths, 0)).astype(np.float32))
    scores = table @ matrix
    counted = texts.where("not apart").select("text", "lang").mapInArrow(_subword_counts(languages), "place long, n long") \
        .groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    common = np.full(len(languages) * BUCKETS, 0.5)
    common[counted.column("place").to_numpy()] += counted.column("n").to_numpy()
    common = common.reshape(-1, BUCKETS).T
    common = np.log(common / common.sum(0)).astype(np.float32)
    model = LanguageModel(languages, scores, bias, 1.0, common, np.full(64, -np.inf))
    if apart:
        logits = np.array([scores[x].mean(0) + bias for _, x in apart])
        truth = np.array([k for k, _ in apart])
        loss = {s: -np.log(_softmax(s * logits)[np.arange(len(apart)), truth] + 1e-12).mean() for s in 2.0 ** np.arange(-4, 4.5, 0.5)}
        model.sharpness = min(loss, key=loss.get)
        fits = texts.where("apart").select("text", "lang").mapInArrow(_beginnings(model), "digits int, fit double").toArrow()
        model.least = _limits(fits.column("digits").to_numpy(), fits.column("fit").to_numpy(), false_rejects)
    texts.unpersist()
    return model


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(1, keepdims=True))
    return x / x.sum(1, keepdims=True)


def has_letter(text: str) -> Column:
    return F.coalesce(F.rlike(text, F.lit(r"\p{L}")), F.lit(False))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to every row, from its whole ``text`` alone.

    A null text, one without a letter, or any text if the model knows no
    language gets ``und`` with score 0 and is rejected. Otherwise the score is
    the calibrated probability of the language named, and the text is rejected if its
    subwords are too rare in that language. Repeated texts get equal
    results; all other columns pass through.
    """
    fields = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score", "rejected")]
    read = unused("_read", docs.columns)
    docs = docs.select(*[f.name for f in fields]).withColumns(
        {read: F.when(has_letter("text") & F.lit(bool(model.languages)), F.col("text")).otherwise("")})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        columns = [np.ascontiguousarray(m.scores[:, k]) for k in range(len(m.languages))]
        for batch in batches:
            best, sure, strange = np.full(batch.num_rows, -1), np.zeros(batch.num_rows), np.zeros(batch.num_rows, bool)
            for row, data, offsets in pieces(batch.column(read)):
                full = np.flatnonzero(np.diff(offsets))
                if not len(full):
                    continue
                three, four = _subwords(data)
                sums = [np.add.reduceat(c[three] + c[four], offsets[full], dtype=np.float64) for c in columns]
                means = np.stack(sums, 1) / (2 * np.diff(offsets)[full, None])
                p = _softmax(m.sharpness * (means + m.bias))
                best[row + full], sure[row + full] = p.argmax(1), p.max(1)
                flags = _judged(data, offsets)
                named = np.repeat(p.argmax(1), np.diff(offsets)[full])
                fit = np.where(flags, m.common[three, named] + m.common[four, named], 0)
                judged = np.add.reduceat(flags, offsets[full], dtype=np.int64)
                strange[row + full] = np.add.reduceat(fit, offsets[full], dtype=np.float64) < 2 * judged * np.where(
                    judged > 0, m.least[_digits(judged)], 0)
            names = pa.array([*m.languages, "und"]).take(pa.array(np.where(best < 0, len(m.languages), best)))
            rejected = (best < 0) | strange
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(f.name) for f in fields], names, pa.array(sure), pa.array(rejected)],
                [*[f.name for f in fields], "lang_pred", "score", "rejected"])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in fields],
                        "lang_pred string", "score double", "rejected boolean"])
    return docs.mapInArrow(label, schema)


def held_out(parts: int, part: int) -> Column:
    """Whether a document is in one part of ``parts`` by the CRC-32 of its id as text (null: empty)."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts == part
