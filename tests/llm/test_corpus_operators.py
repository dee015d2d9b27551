"""Each corpus operator against a brute-force version on small rows; all texts are made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import bpe, copies, language, licenses, lm, mixing, near, rules, unigram, warc

ODD = [None, "", "   \n ", "one", "Two words", "\x1c x\x85y", "ΑΣ ΣΑΣ İstanbul", "<|endoftext|>hi", "a" * 3000, "it's 12 ###!! é"]


def _docs(spark, texts, source="s"):
    return spark.createDataFrame([(i, t, source, "x") for i, t in enumerate(texts)], "doc_id long, text string, source string, lang string")


def _words(seed, n, letters="abcdefgh"):
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(2, 6))) for _ in range(n)]


def test_licences_by_priority_and_position(spark):
    texts = ["Released under the MIT License.", "GNU Lesser General Public License, version 3", "cc by nc cc-by-nc",
             "Apache License, Version 20", "permit mit", *ODD]
    rows = licenses.scan_licenses(_docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.license_labels for r in rows[:5]] == [["mit"], ["lgpl-3"], ["cc-by-nc"], ["apache"], []]
    assert [d["first"] for d in rows[2].detections if d["priority"] == 0] == [0, 3]
    assert all(not r.license_labels and r.license_score == 0 for r in rows[5:])
    assert licenses.scan_licenses(_docs(spark, texts).limit(0)).count() == 0
    assert len(licenses.signature_rules()) > 200


def _phrases(pattern):
    """Every text that a pattern of groups, |, [] and ? matches."""

    def options(at):
        found, heads = set(), {""}
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                found, heads, at = found | heads, {""}, at + 1
                continue
            tails = {pattern[at]}
            if pattern[at] == "(":
                tails, at = options(at + 1)
            elif pattern[at] == "[":
                end = pattern.index("]", at)
                tails, at = set(pattern[at + 1 : end]), end
            at += 1
            if pattern[at : at + 1] == "?":
                tails, at = tails | {""}, at + 1
            heads = {h + t for h in heads for t in tails}
        return found | heads, at

    return options(0)[0]


def test_every_way_to_name_a_licence_is_found_alone(spark):
    # the forms before a name add words only, so the bare names are the hardest to let through
    wanted = sorted({(p.replace(" ", "\n"), label) for label, _, score, _, pattern in licenses.signature_rules() if score != 0.9
                     for p in _phrases(pattern)})
    assert {("freebsd\nlicense", "bsd-2"), ("0bsd", "bsd-0"), ("same\nterms\nas\nperl\nitself", "perl")} <= set(wanted)
    docs = spark.createDataFrame(wanted, "text string, label string").repartition(8)
    missed = [(r.text, r.label) for r in licenses.scan_licenses(docs).collect()
              if not any(d["label"] == r.label and d["first"] == 0 for d in r.detections)]
    assert not missed


def test_licences_are_known_by_their_sentences(spark):
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: 1. Redistributions of source code must retain the above copyright notice. """
    texts = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated files",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "bsd-2": bsd,
        "bsd-3": bsd + "2. Neither the name of the holder may be used to endorse or promote products derived from it.",
        "bsd-4": bsd + "3. All advertising materials mentioning features must say so. 4. The name may not endorse or promote products.",
        "apache-2": "each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to",
        "unlicense": "This is free and unencumbered software released into the public domain.",
    }
    prose = ["She was hereby granted a wish, free of charge.", "Redistribution of income in binary terms", "He is liable for any damages", *ODD]
    docs = _docs(spark, [*texts.values(), *prose]).withColumn("_standing", F.col("doc_id"))
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [found[i].license_labels for i in range(len(texts))] == [[label] for label in texts]
    assert not any(found[len(texts) + i].license_labels for i in range(len(prose)))
    assert all(r._standing == i for i, r in found.items())


def test_mix_meets_targets_and_cap(spark):
    rows = [(i, " ".join(["w"] * (i % 50)), ["a", "b", None][min(i % 9, 2)]) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(docs).collect()
    assert len(found) == 900 and all(0 <= r.taken <= 2 * r.size for r in found)
    taken, target = collections.Counter(), {}
    for r in found:
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in found))
    assert all(abs(taken[s] - t) <= 0.02 * t + 32 for s, t in target.items())
    assert sorted(found, key=str) == sorted(mixing.mix_sources(docs).collect(), key=str)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_long_documents_keep_their_chance_in_the_mix(spark):
    # one document of 1,000 words in each shard, 45% of its source wanted
    docs = spark.range(2000).selectExpr("id as doc_id", "repeat('w ', 1000) as text", "'long' as source")
    taken = docs.selectExpr("doc_id", "source", "1000L as size", "450L as taken")
    assert mixing.repeat_documents(docs, taken).count() == pytest.approx(900, abs=90)
    whole = docs.selectExpr("doc_id", "source", "1000L as size", "1000L * (doc_id % 3) as taken")
    assert mixing.repeat_documents(docs, whole).count() == sum(i % 3 for i in range(2000))


def test_quotas_follow_the_highest_quotients(spark):
    claims = [53.0, 24.0, 23.0, 23.0, 0.0, 7.5]
    parties = spark.createDataFrame([(i, c) for i, c in enumerate(claims)], "party int, claim double")
    for seats in (0, 1, 7, 10, 101):
        won = [0] * len(claims)
        for _ in range(seats):
            won[max(range(len(claims)), key=lambda i: (claims[i] / (2 * won[i] + 1), -i))] += 1
        found = {r.party: r.quota for r in mixing.apportion(parties, [], ["party"], "claim", F.lit(seats)).collect()}
        assert [found[i] for i in range(len(claims))] == won


def test_language_is_learned_and_nonsense_rejected(spark):
    rows = [(i, " ".join(_words(i, 30, "abcdefgh" if i % 2 else "mnopqrst")), "ab" if i % 2 else "mn") for i in range(200)]
    docs = spark.createDataFrame([*rows, (200, None, "ab"), (201, "12 !!", None)], "doc_id long, text string, lang string")
    model = language.train(docs.where("doc_id < 150 or doc_id > 199"))
    found = {r.doc_id: r for r in language.predict(docs, model).collect()}
    assert all(found[i].lang_pred == rows[i][2] for i in range(150, 200))
    assert [found[i].lang_pred for i in (200, 201)] == ["und", "und"] and found[200].rejected


def test_unlearned_languages_and_random_letters_are_rejected(spark):
    # three made-up languages of 300 words each over the same letters; the third is not learned
    words, draw = [_words(seed, 300, "abcdefghijklmnopqrst") for seed in (1, 2, 3)], random.Random(4)
    texts = [(" ".join(draw.choices(words[i % 3], k=draw.randint(20, 200))), "xyz"[i % 3]) for i in range(4500)]
    texts += [("".join(draw.choices("abcdefghijklmnopqrst    ", k=draw.randint(100, 1000))), "random") for _ in range(300)]
    docs = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    model = language.train(docs.where("lang in ('x', 'y') and doc_id < 3000"))
    rejected = {r.lang: r.share for r in language.predict(docs.where("doc_id >= 3000"), model)
                .groupBy("lang").agg({"rejected": "count_if"}).toDF("lang", "share").collect()}
    assert rejected["x"] + rejected["y"] <= 2 and rejected["z"] >= 495 and rejected["random"] == 300


def test_copies_keep_the_largest_id(spark):
    texts = ["a", "b", "a", None, "", "A", "a"]
    docs = _docs(spark, texts).union(_docs(spark, texts).where("doc_id = 6"))
    found = copies.mark_copies(docs).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == {
        (0, 6, 4), (2, 6, 4), (6, 6, 4), (1, 1, 1), (3, 4, 2), (4, 4, 2), (5, 5, 1)}
    assert sorted(r.doc_id for r in found if r.kept) == [1, 4, 5, 6]
    assert sorted(r.doc_id for r in copies.drop_copies(docs).collect()) == [1, 4, 5, 6]


def test_encoding_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, texts = Tokenizer.from_file(path), [*ODD, " ".join(_words(1, 500, "etaoinshrdlu"))]
    for r in bpe.encode_documents(_docs(spark, texts), path, keep_ids=True).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.n_tokens == len(ids)
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()


def test_stored_ids_decode_to_the_librarys_text(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, draw = Tokenizer.from_file(path), random.Random(7)
    letters = "etaoin shrdlu,.!'0123\n ÉßΣçñ漢字🙂\ua7cb\ua7dc\U00010d50"
    texts = [*ODD, *["".join(draw.choices(letters, k=draw.randint(1, 200))) for _ in range(300)]]
    encoded = bpe.encode_documents(_docs(spark, texts), path, keep_ids=True).withColumn("decoded", F.lit(1))
    for r in bpe.decode_documents(encoded, path).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
        assert r.decoded_sha256 == hashlib.sha256(r.decoded.encode()).hexdigest()
    odd = spark.createDataFrame([(None,), ([],), ([None, -1, 10**8],)], "token_ids array<int>")
    assert [r.decoded for r in bpe.decode_documents(odd, path).collect()] == ["", "", ""]


def test_unigram_counts_equal_plain_dynamic_programming():
    pieces = {p: -math.log(i + 2) for i, p in enumerate(["▁", "a", "b", "ab", "▁a", "aba", "▁ab", "ba", "bb"])}
    counter, words = unigram.WordCounter(pieces), {*_words(3, 200, "abc"), "é"}
    counter.learn(words)
    for word in words:
        text, best = "▁" + word, [(0.0, 0)]
        for end in range(1, len(text) + 1):
            size = len(text[end - 1].encode())
            options = [(best[s][0] + pieces[text[s:end]], best[s][1] - 1) for s in range(end) if text[s:end] in pieces]
            best.append(max([*options, (best[end - 1][0] + size * counter.byte, best[end - 1][1] - size)]))
        assert counter.counts[word] == -best[-1][1]


def test_rules_find_a_planted_threshold(spark):
    x, y = np.random.default_rng(0).random((2, 600))
    learned = rules.learn_rules({"symbols_per_word": x, "capitals": y}, (x > 0.7) & (y < 0.5))
    held = np.any([r.covers({"symbols_per_word": x, "capitals": y}) for r in learned], axis=0)
    assert (held == ((x > 0.7) & (y < 0.5))).mean() > 0.95
    row = rules.text_statistics(_docs(spark, ["a b c\na b c\n\nx # d"])).first()
    assert (row.n_words, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (9, 1, 1, 6)
    assert rules.text_statistics(_docs(spark, ODD)).count() == len(ODD)


def test_near_copies_equal_brute_force(spark):
    base = _words(5, 120)
    texts = [" ".join(base), " ".join([*base[:60], "new", *base[61:]]), " ".join(base[:115]), " ".join(_words(6, 120)), "short", "Short", *ODD[:3]]
    sets = [{tuple(w[i : i + 4]) for i in range(len(w) - 3)} if len(w) > 3 else {tuple(w)} - {()} for w in ((t or "").lower().split() for t in texts)]
    root = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root = [min(root[a], root[b]) if r in (root[a], root[b]) else r for r in root]
    found = {r.doc_id: r for r in near.link_near_copies(_docs(spark, texts), 4).collect()}
    assert [found[i].component_id for i in range(len(texts))] == root
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_a_large_family_of_near_copies_equals_brute_force(spark):
    # copies with up to nine words changed: some are similar to the text they stem from, some only to others, some to none
    draw, base = random.Random(8), _words(7, 150)
    texts = []
    for _ in range(1000):
        words = list(base)
        for _ in range(draw.randint(0, 9)):
            words[draw.randrange(150)] = draw.choice(base)
        texts.append(words)
    sets = [frozenset(hash(tuple(w[i : i + 4])) for i in range(len(w) - 3)) for w in texts]
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in range(len(texts)):
        for b in range(a):
            if top(a) != top(b):
                shared = len(sets[a] & sets[b])
                if 100 * shared >= 80 * (len(sets[a]) + len(sets[b]) - shared):
                    root[max(top(a), top(b))] = min(top(a), top(b))
    found = {r.doc_id: r.component_id for r in near.link_near_copies(_docs(spark, [" ".join(w) for w in texts]), 4).collect()}
    assert [found[i] for i in range(len(texts))] == [top(i) for i in range(len(texts))]
    assert 10 < len(set(found.values())) < 900


def test_language_model_counts_and_sums(spark):
    texts = [" ".join(_words(i, 40, "abc")) for i in range(30)] + [None]
    docs = _docs(spark, texts).selectExpr("doc_id", "text", "doc_id % 5 = 0 as held_out")
    tokens = [[*(t or "").split(), None] for t in texts]
    count = collections.Counter(w for i, ws in enumerate(tokens) if i % 5 for w in ws)
    n, v = sum(count.values()), len(count)
    for r in lm.score_texts(docs).collect():
        assert (r.n_tokens, r.train_tokens) == (len(tokens[r.doc_id]), n)
        assert r.n_known == sum(count[w] > 0 for w in tokens[r.doc_id])
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in tokens[r.doc_id]))
        assert r.score < 0


def test_language_model_is_trained_on_every_triple(spark, monkeypatch):
    met, train = [], lm.train
    monkeypatch.setattr(lm, "train", lambda triples, *rest, **more: met.extend(triples.collect()) or train(triples, *rest, **more))
    docs = spark.range(10, numPartitions=4).selectExpr("id as doc_id", "repeat('ab cd ef ', 50000) as text", "id = 3 as held_out")
    rows = lm.score_texts(docs).collect()
    assert sorted(r.n for r in met) == [9, 9, 9, 9 * 49_999, 9 * 49_999, 9 * 50_000]
    assert all(r.score > r.base_score for r in rows)


def test_archives_round_trip_with_revisits(spark):
    long = "é" * 600
    rows = [(1, "http://a/ b\r\n", long), (2, None, "short"), (3, "http://c", long), (3, "http://c", long), (4, "http://d", "short"), (5, "u", None)]
    found = warc.archive_round_trip(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to or 0) for r in found) == [
        (1, "revisit", 3), (2, "response", 0), (3, "response", 0), (3, "revisit", 3), (4, "response", 0), (5, "response", 0)]
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in found} == {
        i: (len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest()) for i, _, h in rows}


def test_archive_shards_have_equal_bytes_wherever_ids_lie(spark, tmp_path):
    # ids from 1 up, one far outlier, and a third of the pages without an id; every other page is a copy
    rows = [(None if i % 3 == 0 else 2**62 if i == 1 else i, f"http://h/{i}", "".join(_words(i // 2, 400))) for i in range(1200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(7)
    manifests = []
    for name in ("one", "two"):
        folder = f"file:{tmp_path}/{name}"
        found = warc.write_archives(pages if name == "one" else pages.repartition(3), folder, shard_bytes=200_000, roll_bytes=20_000).collect()
        manifests.append({r.file: (r.records, r.bytes) for r in found})
        back = warc.read_archives(spark, folder).collect()
        assert sorted((r.page_id or 0, r.url, r.payload_bytes) for r in back) == sorted((i or 0, u, len(h)) for i, u, h in rows)
    shards = collections.Counter()
    for file, (records, _) in manifests[0].items():
        shards[file.split("-")[1]] += records
    assert 8 <= len(shards) <= 14 and max(shards.values()) < 1.5 * sorted(shards.values())[len(shards) // 2]
    assert len(manifests[0]) > 2 * len(shards)


def test_archives_go_where_spark_writes(monkeypatch):
    met = []
    monkeypatch.setattr(warc.fs, "FileSystem", type("Known", (), {"from_uri": met.append}))
    for uri in ("s3a://bucket/a", "file:/a", "file:///a", "gs://bucket/a", "hdfs://host/a", "/a"):
        warc._store(uri)
    assert met == ["s3://bucket/a", "file:///a", "file:///a", "gs://bucket/a", "hdfs://host/a", "/a"]


def test_columns_of_any_name_pass_through(spark):
    clash = ["_row", "_id", "_times", "_read"]
    docs = _docs(spark, ["a b c", "a b c", "d e"]).selectExpr("*", *[f"doc_id + 10 as {c}" for c in clash])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    model = language.train(docs)
    for found in (copies.drop_copies(docs), near.drop_near_copies(docs), mixing.repeat_documents(docs, mixing.mix_sources(docs)),
                  language.predict(docs, model), bpe.encode_documents(docs, path)):
        rows = found.collect()
        assert rows and all(r[c] == r.doc_id + 10 for r in rows for c in clash)


def test_token_probabilities_need_little_memory():
    n = 1 << 20
    model = lm.ClassModel(*[np.ones((lm.CLASSES, 16), np.float32)] * 3, np.ones(lm.CLASSES, np.float32), np.zeros((lm.CLASSES, lm.CLASSES), np.float32))
    kinds = np.arange(n, dtype=np.int16) % lm.CLASSES
    tracemalloc.start()
    try:
        found = model.log_probability(kinds, kinds, kinds)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(found) == n and (found == 33).all() and peak < 40 << 20
