"""Every corpus job and the pipeline over one small folder of tables, against brute force; all rows are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from barwise.llm import lm, queries, unigram

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LANGUAGES = ("ab", "mn")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _documents():
    """Prose in two made-up languages with copies, near copies, licence phrases, repeated lines and odd texts."""
    draw = random.Random(11)
    words = {lang: ["".join(draw.choices(letters, k=draw.randint(2, 7))) for _ in range(300)]
             for lang, letters in zip(LANGUAGES, ("abcdefghij", "klmnopqrst"))}
    prose = lambda lang, n: " ".join(draw.choices(words[lang], k=n))
    texts = [(prose(lang, draw.randint(30, 200)), lang) for _ in range(150) for lang in LANGUAGES]
    texts += [(texts[i][0], texts[i][1]) for i in (0, 0, 0, 7, 8)]
    texts += [(texts[i][0] + " extra", texts[i][1]) for i in range(20, 30)]
    texts += [(f"{prose('ab', 5)} {phrase} {prose('ab', 60)}", "ab") for phrase in (
        "under the MIT License", "Apache License, Version 2", "cc-by-nc, CC BY NC", "under the mit", "cc by ncx")]
    texts += [("\n".join([prose("mn", 12)] * 6 + ["", " "]), "mn"), ("# $ | <x> " * 30, None)]
    texts += [(t, None) for t in (None, "", " \n", "one", "\x1c x\x85y", "İstanbul ΑΣ")]
    return [(i, t, lang, ("a", "b", "B", None)[min(i % 9, 3)]) for i, (t, lang) in enumerate(texts)]


DOCUMENTS = _documents()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    pages = [(i, f"http://h/{i}", None if i == 3 else ("<p>é" * (400 if i % 3 else 10)) + str(i % 5)) for i in range(40)]
    rng = np.random.default_rng(1)
    for name, rows, schema in (
        ("documents", DOCUMENTS, "doc_id long, text string, lang string, source string"),
        ("labels", [(i, int("#" not in (t or "#")), 0) for i, t, *_ in DOCUMENTS], "doc_id long, quality int, toxic int"),
        ("pages", pages, "page_id long, url string, html string"),
        ("benchmark", [(1, DOCUMENTS[5][1][:80]), (2, None)], "item_id long, text string"),
        ("embeddings", [(i, v) for i, v in enumerate(rng.standard_normal((50, 9)).tolist())], "vec_id long, embedding array<double>"),
    ):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _rows(df, *columns):
    return {r[0]: tuple(r[1:]) for r in df.select(*columns).collect()}


def test_licence_report(spark, tables):
    found = _rows(queries.license_report(spark, tables), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    for i, text, *_ in DOCUMENTS:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        places = [(at, label) for label, p in phrases.items() for at in range(len(words)) if words[at : at + len(p.split())] == p.split()]
        starts = [at for at, _ in places]
        assert found[i] == (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))


def test_source_mix_targets(spark, tables):
    sizes = {i: len(SPACED.findall(t or "")) for i, t, *_ in DOCUMENTS}
    total = collections.Counter()
    for i, _, _, source in DOCUMENTS:
        total[source] += sizes[i]
    order = [*sorted(s for s in total if s is not None), None]
    weights, capped = dict(zip(order, (5, 2, 1, 5))), {}
    while True:  # what exceeds twice a source is dealt to the others by weight
        left = 1.5 * sum(total.values()) - sum(capped.values())
        share = {s: left * weights[s] / sum(w for t, w in weights.items() if t not in capped) for s in order if s not in capped}
        over = {s: 2.0 * total[s] for s, t in share.items() if t > 2 * total[s]}
        if not over:
            break
        capped |= over
    target = share | capped
    found = _rows(queries.source_mix(spark, tables), "doc_id", "source", "size", "source_size", "target", "taken")
    taken = collections.Counter()
    for i, _, _, source in DOCUMENTS:
        assert found[i][:3] == (source, sizes[i], total[source]) and found[i][3] == pytest.approx(target[source])
        assert 0 <= found[i][4] <= 2 * sizes[i]
        taken[source] += found[i][4]
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 32 for s in order)


def test_language_report(spark, tables):
    found = _rows(queries.language_report(spark, tables), "doc_id", "held_out", "lang_pred", "score")
    assert len(found) == len(DOCUMENTS) and any(r[0] for r in found.values())
    assert all(0 <= score <= 1 for _, _, score in found.values())
    named = [(lang, found[i][1]) for i, t, lang, _ in DOCUMENTS if lang and found[i][0]]
    assert sum(a == b for a, b in named) > 0.95 * len(named)
    assert all(found[i][1] == "und" for i, t, *_ in DOCUMENTS if not re.search(r"[^\W\d_]", t or ""))


def test_copy_groups(spark, tables):
    same = collections.defaultdict(list)
    for i, text, *_ in DOCUMENTS:
        same[text or ""].append(i)
    found = _rows(queries.copy_groups(spark, tables), "doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert found == {i: (max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest()) for t, ids in same.items() for i in ids}


def test_quality_report(spark, tables):
    found = _rows(queries.quality_report(spark, tables), "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                  "base_failed", "kept")
    for i, text, *_ in DOCUMENTS:
        words, lines = SPACED.findall(text or ""), [line for line in (text or "").split("\n") if SPACED.search(line)]
        windows = collections.Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert found[i][:6] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                                len(repeated), failed)
        assert not (failed and found[i][6])
    assert sum(r[6] for r in found.values()) > 200


def test_token_counts_add_up_over_words(spark, tables):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counter = unigram.WordCounter(unigram.read_pieces(path))
    counter.learn({w for _, t, *_ in DOCUMENTS for w in (t or "").split()})
    found = _rows(queries.token_counts(spark, tables), "doc_id", "n_words", "n_tokens")
    assert found == {i: (len((t or "").split()), sum(counter.counts[w] for w in (t or "").split())) for i, t, *_ in DOCUMENTS}


def test_page_archives(spark, tables):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    head = {}
    for i, html in sorted(pages.items()):
        head[html] = i
    found = _rows(queries.page_archives(spark, tables), "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    for i, html in pages.items():
        revisit = len(html) >= 1000 and head[html] != i
        assert found[i] == (len(html), hashlib.sha1(html).hexdigest(), "revisit" if revisit else "response", head[html] if revisit else None)
    assert {r[2] for r in found.values()} == {"revisit", "response"}


def test_other_jobs_return_every_row(spark, tables):
    n = len(DOCUMENTS)
    for job in (queries.token_digests, queries.near_copy_groups, queries.language_model_scores, queries.fingerprint_groups):
        assert sorted(r.doc_id for r in job(spark, tables).select("doc_id").collect()) == list(range(n))
    assert {r.item_id for r in queries.benchmark_matches(spark, tables).collect()} == {1}
    assert queries.whitened_embeddings(spark, tables).count() == 50 * 8


def test_pipeline_keeps_one_of_each_clean_text(spark, tables):
    out = corpus_pipeline.run(spark, tables)
    assert "token_ids" in out.columns and "text" not in out.columns
    kept = {r.doc_id for r in out.collect()}
    texts = {i: t for i, t, *_ in DOCUMENTS}
    assert not kept & {i for i, t in texts.items() if not (t or "").strip()}
    assert len({texts[i] for i in kept}) == len(kept)
    assert not any({i, i + 285} <= kept for i in range(20, 30))  # each with a near copy of it
    clean = [i for i, t, lang, source in DOCUMENTS if lang and i < 300 and source != "a"]
    assert len(kept) > 100 and kept & set(clean)


def test_word_probabilities_sum_to_one():
    rng = np.random.default_rng(2)
    vectors = lm.Vectors([rng.normal(0, 1, (lm.CLASSES, 4)) for _ in range(3)], rng.normal(0, 1, lm.CLASSES), [])
    model = lm.with_normaliser(vectors)
    kinds = np.concatenate([rng.integers(1, lm.ENDINGS, 3000), np.arange(lm.ENDINGS, lm.CLASSES), [0]])
    counts = rng.integers(1, 50, len(kinds))
    tokens, types = np.bincount(kinds, counts, lm.CLASSES), np.bincount(kinds, minlength=lm.CLASSES)
    shares = lm.word_shares(counts, kinds, tokens, types)
    unseen = np.where(np.arange(lm.CLASSES) < lm.ENDINGS, 1 / (tokens + types + 1), 0)
    for far, near in ((0, 0), (3, 400), (511, 7)):
        given = np.exp(model.log_probability(np.full(lm.CLASSES, far), np.full(lm.CLASSES, near), np.arange(lm.CLASSES)).astype(float))
        assert (given[kinds] * shares).sum() + (given * unseen).sum() == pytest.approx(1, abs=1e-4)
