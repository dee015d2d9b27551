"""Fingerprint groups, ranked search and whitening against brute force; all texts and vectors are made up for the tests."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from barwise.llm import components, search, simhash, whitening

ODD = [None, "", " \n ", "one", "One", "a b", "###", "\x1c x\x85y", "ΑΣ İstanbul", "é " * 5000]


def _prose(draw, words, n):
    return " ".join(draw.choices(words, k=n))


def _vocabulary(seed, n=400):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(n)]


def _groups(ids, values, most_bits):
    """Smallest id reachable over pairs that differ in few bits."""
    root = list(range(len(ids)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(ids)):
        for j in range(i):
            if bin(values[i] ^ values[j]).count("1") <= most_bits:
                root[top(i)] = top(j)
    least = {}
    for i, name in enumerate(ids):
        least[top(i)] = min(least.get(top(i), name), name)
    return [least[top(i)] for i in range(len(ids))]


def _plain_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [words[i : i + size] for i in range(len(words) - size + 1)] or [words] * bool(words)
    hashed = [xxh64_intdigest(" ".join(r).encode(), 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashed) > len(hashed))


def test_fingerprint_groups_equal_brute_force(spark):
    draw, words = random.Random(1), _vocabulary(1)
    texts = list(ODD)
    for _ in range(20):  # families of edited copies
        base = _prose(draw, words, 150).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randint(0, 3)):
                copy[draw.randrange(150)] = draw.choice(words)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fingerprint string").repartition(5)
    found = {r.doc_id: r for r in simhash.link_fingerprints(docs).collect()}
    values = [_plain_fingerprint(t) for t in texts]
    assert [found[i].fingerprint for i in range(len(texts))] == [f"{v:016x}" for v in values]
    assert [found[i].component_id for i in range(len(texts))] == _groups(range(len(texts)), values, 4)
    assert 20 < len({r.component_id for r in found.values()}) < len(set(values))
    assert simhash.link_fingerprints(docs.limit(0)).count() == 0


@pytest.mark.parametrize("most_bits, segments", [(4, 3), (3, 4), (5, 2), (0, 1), (1, 1)])
def test_every_close_pair_is_connected(spark, monkeypatch, tmp_path, most_bits, segments):
    monkeypatch.setattr(simhash, "BLOCK", 16)  # so that table values hold several blocks
    draw, values = random.Random(most_bits), set()
    for _ in range(30):
        centre = draw.getrandbits(64)
        for _ in range(30):
            values.add(centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 5))))
    centre = draw.getrandbits(64)
    values |= {centre ^ draw.getrandbits(9) for _ in range(300)}  # one crowded value of all segments but one
    values = sorted(values)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    links = simhash.close_fingerprints(frame, str(tmp_path / "links"), most_bits, segments).collect()
    assert all(bin((r.a ^ r.b) & (1 << 64) - 1).count("1") for r in links)
    root = {v: v for v in signed}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for r in links:
        root[top(r.a)] = top(r.b)
    found, want = collections.defaultdict(set), collections.defaultdict(set)
    for v, group in zip(signed, _groups(signed, values, most_bits)):
        found[top(v)].add(v)
        want[group].add(v)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, want.values()))


def test_forest_keeps_groups_with_few_links():
    rng = np.random.default_rng(2)
    a, b = rng.integers(0, 300, (2, 2000)) // 10 * 10 + rng.integers(0, 10, (2, 2000)) * (rng.random(2000) < 0.01)
    groups = []
    for x, y in ((a, b), components.forest(a, b)):
        root = np.arange(400)
        for _ in range(400):
            np.minimum.at(root, x, root[y])
            np.minimum.at(root, y, root[x])
        groups.append(root)
    assert (groups[0] == groups[1]).all() and len(components.forest(a, b)[0]) < 400


def _plain_ranks(docs, queries, most):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    words = lambda t: pattern.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = {i: collections.Counter(words(t)) for i, t in docs}
    n, length = sum(1 for c in counts.values() if c), sum(map(len, (words(t) for _, t in docs)))
    held = collections.Counter(w for c in counts.values() for w in c)
    found = set()
    for item, text in queries:
        scores = []
        for i, c in counts.items():
            norm = 50 + 50 * sum(c.values()) * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 20 * norm))
                        for w in set(words(text)) if c[w])
            scores += [(-score, i)] * (score > 0)
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:most], 1)}
    return found


def test_ranks_equal_brute_force(spark, monkeypatch):
    draw, words = random.Random(3), _vocabulary(3)
    docs = list(enumerate([*ODD, *[_prose(draw, words, int(draw.paretovariate(0.7)) % 400) for _ in range(400)]]))
    docs += [(1000 + i, docs[50][1]) for i in range(60)]  # more equal scores than ranks
    queries = [(1, None), (2, "###"), (3, docs[50][1]), (4, "One İstanbul"), (None, "x y"), (5, _prose(draw, words, 300)),
               *[(10 + i, _prose(draw, words, 30)) for i in range(20)]]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    asked = spark.createDataFrame(queries, "item_id int, text string")
    for block in (search.BLOCK, 200):
        monkeypatch.setattr(search, "BLOCK", block)
        for most in (7, 50):
            assert {tuple(r) for r in search.rank_documents(frame, asked, most).collect()} == _plain_ranks(docs, queries, most)
    assert search.rank_documents(frame.limit(0), asked).count() == search.rank_documents(frame, asked.limit(0)).count() == 0


@pytest.mark.parametrize("eigenvalues", [[9, 5, 4, 3, 1, 0.5], [7, 7, 7, 2, 2, 1], [3, 1e-3, 0, 0, 0, 0], [1] * 6, [1 + 1e-9, 1, 0.5, 0.1, 0.1, 0.1]])
def test_components_are_found_by_number(eigenvalues):
    turn = np.linalg.qr(np.random.default_rng(4).standard_normal((6, 6)))[0]
    matrix = turn * eigenvalues @ turn.T
    matrix = (matrix + matrix.T) / 2
    form = whitening.tridiagonal(matrix)
    for shift in (0.3, 0.7, 2.5, 6):
        assert whitening.eigenvalues_above(*form, shift) == sum(e > shift for e in eigenvalues)
    values, vectors = whitening.leading_components(matrix, 4)
    assert values == pytest.approx([e for e in eigenvalues[:4] if e], rel=1e-12)
    assert np.abs(vectors @ vectors.T - np.eye(len(values))).max() < 1e-13
    assert np.abs(vectors @ matrix - values[:, None] * vectors).max() < 1e-13


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(5)
    points = (rng.standard_normal((300, 12)) @ rng.standard_normal((12, 12)) / 5 + 1).round(3).tolist()
    rows = [*enumerate(points), (3, points[3]), (400, None), (401, []), (402, [1.0] * 5), (403, [None] * 12), (404, [math.nan] * 12),
            (405, [math.inf] * 12), (406, [1e300] * 12)]
    frame = spark.createDataFrame([(i, v, i) for i, v in rows], "vec_id long, embedding array<double>, x long").repartition(3)
    found = whitening.whiten(frame).toPandas()
    x = np.floor(1024 * np.array([*points, points[3]])).astype(int) + 100_000
    sums, n = x.sum(0), len(x)
    assert len(found) == 8 * n and set(found.n) == {n} and found.identity_error.max() < 1e-9
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    for k in range(1, 9):
        own = found[found.component == k].drop_duplicates("vec_id").sort_values("vec_id")
        want = (x[:300] - sums / n) @ vectors[:, -k] / math.sqrt(values[-k])
        assert min(np.abs(own.whitened - want).max(), np.abs(own.whitened + want).max()) < 1e-8
        assert own.explained.iloc[0] == pytest.approx(values[-k] / values.sum())
        assert own.deviation.tolist() == [sum(int(v) ** 2 for v in n * r - sums) for r in x[:300]]
    assert whitening.whiten(frame.where("vec_id >= 400")).count() == 0  # one usable vector has no variance
    assert whitening.whiten(frame.limit(0)).count() == 0
