"""Judge texts by a decision list learned from labelled statistics.

Sequential covering grows one rule at a time: a conjunction of thresholds that
picks out poor texts, grown on two thirds of the labelled rows and pruned on the
rest. Rows it covers are set aside and the next rule is grown on what is left.
The list comes out as an ordered conditional expression that anyone can read and
Spark can run on all rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barwise.llm.text import SPACE, counts, first_of_each, hashes, pieces, shingles, slices, within

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_digits",
              "n_distinct_words"]
_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_CAPITAL = (np.arange(256) >= 65) & (np.arange(256) <= 90)
_DIGIT = (np.arange(256) >= 48) & (np.arange(256) <= 57)

#: What rules may ask, as SQL over the statistics.
FEATURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


def _measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    solid = ~SPACE[data]
    starts, ends, before = slices(solid, offsets)
    words = hashes(data, starts, ends)
    triples, edges = shingles(data, offsets, 3, lower=False)
    real = np.repeat(np.diff(before) >= 3, np.diff(edges))  # a shorter text has no window
    order = np.argsort(group := within(triples, edges), kind="stable")
    same = group[order][1:] == group[order][:-1]
    repeated = np.zeros(len(triples), bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    repeated &= real
    covered = np.zeros(len(words) + 3, bool)
    at = np.flatnonzero(repeated)
    at = at + (np.repeat(before[:-1] - edges[:-1], np.diff(edges)))[at]
    for k in range(3):
        covered[at + k] = True
    lines, line_ends, lines_before = slices(data != 10, offsets)
    filled = np.concatenate([[0], np.cumsum(solid)])
    filled = filled[line_ends] > filled[lines]
    lines, line_ends = lines[filled], line_ends[filled]
    lines_before = np.concatenate([[0], np.cumsum(filled)])[lines_before]
    fresh = first_of_each(hashes(data, lines, line_ends), lines_before)
    return {
        "n_words": np.diff(before),
        "word_chars": counts(solid & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": counts(_SYMBOL[data], offsets),
        "n_lines": np.diff(lines_before),
        "n_dup_lines": counts(~fresh, lines_before),
        "n_repeat_words": counts(covered[: len(words)], before),
        "n_capitals": counts(_CAPITAL[data], offsets),
        "n_digits": counts(_DIGIT[data], offsets),
        "n_distinct_words": counts(first_of_each(words, before), before),
    }


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of ``STATISTICS`` for every row, from its whole ``text``.

    Words are split at ASCII white space, lines at line feeds. ``n_repeat_words``
    counts words in three-word windows found twice or more in the text. A null or
    empty text has zeros throughout; repeated rows each get their own.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in pieces(batch.column("text")):
                found = _measure(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(offsets) - 1), *[pa.array(found[s].astype(np.int64)) for s in STATISTICS]],
                    ["doc_id", *STATISTICS])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        measure, f"doc_id {id_type}, " + ", ".join(f"{s} long" for s in STATISTICS))


@dataclass(frozen=True)
class Rule:
    """A conjunction of ``(feature, above, threshold)``: at least, or else at most, the threshold."""

    tests: tuple[tuple[str, bool, float], ...]

    def sql(self) -> str:
        return " and ".join(f"{FEATURES[f]} {'>=' if above else '<='} {t!r}D" for f, above, t in self.tests)

    def covers(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return np.all([rows[f] >= t if above else rows[f] <= t for f, above, t in self.tests], axis=0)


def _grow(rows: dict[str, np.ndarray], poor: np.ndarray, most_tests: int) -> Rule:
    tests, inside = (), np.ones(len(poor), bool)
    while len(tests) < most_tests and (inside & ~poor).any():
        p, n = (inside & poor).sum(), (inside & ~poor).sum()
        best = (0.0, None)
        for feature, values in rows.items():
            for t in np.unique(np.quantile(values[inside], np.linspace(0.01, 0.99, 50), method="nearest")):
                for above in (True, False):
                    held = inside & (values >= t if above else values <= t)
                    p2, n2 = (held & poor).sum(), (held & ~poor).sum()
                    if p2:
                        gain = p2 * (np.log2(p2 / (p2 + n2)) - np.log2(p / (p + n)))
                        best = max(best, (float(gain), (feature, above, float(t))), key=lambda b: b[0])
        if best[1] is None:
            break
        tests += (best[1],)
        inside = Rule(tests).covers(rows)
    return Rule(tests)


def learn_rules(rows: dict[str, np.ndarray], poor: np.ndarray, precision: float = 0.9, least: int = 5, most_rules: int = 12,
                most_tests: int = 4, seed: int = 5) -> list[Rule]:
    """An ordered list of rules for poor rows.

    A rule is kept if, of the rows it covers, at least ``precision`` are poor, both
    where it was grown and where it was pruned, and it covers ``least`` of them.
    """
    rules: list[Rule] = []
    growing = np.random.default_rng(seed).random(len(poor)) < 2 / 3
    left = np.ones(len(poor), bool)
    while len(rules) < most_rules and (left & growing & poor).sum() >= least:
        grow, prune = left & growing, left & ~growing
        rule = _grow({f: v[grow] for f, v in rows.items()}, poor[grow], most_tests)
        apart = {f: v[prune] for f, v in rows.items()}

        def worth(r: Rule) -> float:
            held = r.covers(apart)
            return ((held & poor[prune]).sum() - (held & ~poor[prune]).sum()) / max(held.sum(), 1)

        if not rule.tests:
            break
        rule = max((Rule(rule.tests[:k]) for k in range(len(rule.tests), 0, -1)), key=worth)
        held = rule.covers(rows) & left
        if held.sum() < least or any((held & part & poor).sum() < precision * (held & part).sum() for part in (grow, prune)):
            break
        rules.append(rule)
        left &= ~held
    return rules


def fit_rules(statistics: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> list[Rule]:
    """Learn from rows of ``statistics`` whose id has a ``quality`` (0 is poor) in ``labels``.

    At most about ``most_rows`` labelled rows are used, chosen by a hash of their id.
    """
    labels = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chance = min(1.0, most_rows / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < chance * 1_000_000)
    sample = statistics.join(chosen, "doc_id").select(
        "quality", "doc_id", *[F.expr(sql).cast("double").alias(f) for f, sql in FEATURES.items()]).toPandas()
    sample = sample.sort_values(["doc_id", *FEATURES]).reset_index(drop=True)
    if sample.empty:
        return []
    return learn_rules({f: sample[f].to_numpy() for f in FEATURES}, sample["quality"].to_numpy() == 0)


def first_rule(rules: list[Rule]) -> Column:
    """The number (from 1) of the first rule that covers a row, or null."""
    if not rules:
        return F.lit(None).cast("int")
    found = F.when(F.expr(rules[0].sql()), F.lit(1))
    for k, rule in enumerate(rules[1:], 2):
        found = found.when(F.expr(rule.sql()), F.lit(k))
    return found
