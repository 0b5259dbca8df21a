"""The corpus operators on small, odd rows, against brute force or exact round trips.

All texts here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from centrewatch.llm import bpe, license_scan, queries, simhash, source_mix, suffix_array, suffix_dedup, toxicity, warc, winnowing
from centrewatch.llm.exact_dedup import exact_duplicates
from centrewatch.llm.sharding import assign_shards, write_shards

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, key string"
WORDS = [a + b for a in ("al", "ber", "cin", "dor") for b in ("a", "en", "ish", "ot", "um")]


def _texts() -> list[str | None]:
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    shared = prose(40)
    long = prose(6000)
    return [None, "", " \n", "x", "X", "aaaa" * 60, "aaaa" * 61, prose(80), f"{prose(30)} {shared} {prose(20)}", shared.upper(),
            f"é{shared}ß", shared, shared, long, long[:-4] + "zzzz", prose(3), "日本語 " * 40, "日本語 " * 40 + "x"] + [prose(25) for _ in range(12)]


@pytest.fixture(scope="module")
def docs(spark):
    # Two columns carry names that operators use themselves.
    rows = [(i * 3, t, None, [None, "a", "b", "é"][i % 4], None, 1, "k") for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_exact_duplicates(docs, empty):
    groups: dict[str, list[int]] = {}
    for i, text in enumerate(_texts()):
        groups.setdefault((text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")), []).append(i * 3)
    got = _by_id(exact_duplicates(docs))
    assert {k: (r["keep_id"], r["group_size"], r["kept"]) for k, r in got.items()} == {
        i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert exact_duplicates(empty).count() == 0


def test_shards_are_even_and_gapless(docs, empty, scratch):
    shards = assign_shards(docs.select("doc_id"), "doc_id", 7)
    slots: dict[int, list[int]] = {}
    for row in shards.collect():
        slots.setdefault(row["shard"], []).append(row["slot"])
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(tuple, assign_shards(docs.select("doc_id"), "doc_id", 7).collect())) == sorted(map(tuple, shards.collect()))
    write_shards(docs, shards, "doc_id", f"{scratch}/shards")
    assert docs.sparkSession.read.parquet(f"{scratch}/shards").count() == docs.count()
    assert assign_shards(empty.select("doc_id"), "doc_id", 7).count() == 0


def test_source_mix_reaches_targets(docs, empty):
    documents, _, draws = source_mix.mix_sources(docs, block_words=16)
    rows = documents.collect()
    assert len(rows) == docs.count() and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    total = sum(r["size"] for r in rows)
    sources = {r["source"]: (r["source_size"], r["target"]) for r in rows}
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * total)
    for source, (size, target) in sources.items():
        assert target <= 2 * size + 1e-6
        assert sum(r["taken"] for r in rows if r["source"] == source) == pytest.approx(target, abs=40)
    assert draws.groupBy("source", "block").count().agg(F.max("count")).first()[0] <= 2
    assert source_mix.mix_sources(empty)[0].count() == 0


def _filled(sizes: dict, weights=(3, 1, 2)) -> dict:
    """Targets by filling sources up and sharing what is left until none is too large."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, target = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        full = [s for s in open_ if left * weight[s] / sum(weight[o] for o in open_) > 2 * sizes[s]]
        if not full:
            return target | {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        target |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= set(full)
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 600, "b": 200, "c": 50}, {"a": 300, "b": 100, "c": 200}, {"a": 0, "b": 10, None: 5}, {"a": 7}, {"a": 0},
    {"a": 3000, "b": 1000, "c": 2000, "d": 3000, "e": 10, None: 40}])
def test_source_targets_equal_filling_one_by_one(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_mix.source_targets(rows).collect()}
    assert got == pytest.approx(_filled(sizes))


def test_mixed_passages_are_what_the_mix_takes(docs):
    taken = {r["doc_id"]: r["taken"] for r in source_mix.mix_sources(docs, block_words=16)[0].collect() if r["taken"]}
    words: dict[int, int] = {}
    texts = {i * 3: t for i, t in enumerate(_texts())}
    passages = source_mix.mixed_passages(docs, block_words=16)
    assert passages.columns == docs.columns
    for row in passages.collect():
        assert row["text"] in texts[row["doc_id"]]
        words[row["doc_id"]] = words.get(row["doc_id"], 0) + len(row["text"].split())
    assert words == taken


def test_mix_tells_the_output_shard_of_every_passage(spark, docs, scratch, monkeypatch):
    monkeypatch.setattr(source_mix, "SHARD_BLOCKS", 20)
    docs.write.parquet(f"{scratch}/mixed/documents.parquet")
    rows = queries.source_mixture(spark, f"{scratch}/mixed").collect()
    assert all(sum(p["words"] for p in r["passages"] or []) == r["taken"] for r in rows)
    assert len({p["shard"] for r in rows for p in r["passages"] or []}) > 1


def test_small_sources_meet_their_targets_in_the_mixed_text(docs):
    targets = {r["source"]: r["target"] for r in source_mix.mix_sources(docs)[0].collect()}
    words: dict[str | None, int] = {}
    for row in source_mix.mixed_passages(docs).collect():
        words[row["source"]] = words.get(row["source"], 0) + len(row["text"].split())
    assert words == pytest.approx(targets, rel=0.002, abs=2)


def test_suffix_array_matches_sorting():
    rng = random.Random(1)
    for _ in range(800):
        text = bytes(rng.randrange(rng.choice([1, 2, 4, 256])) for _ in range(rng.randint(0, 60))) * rng.choice([1, 1, 3])
        assert suffix_array.suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_passages_match_brute_force(docs, empty):
    seen: set[bytes] = set()
    got = _by_id(suffix_dedup.remove_repeated(docs))
    for i, text in enumerate(_texts()):
        content = (text or "").encode()
        strings = [content[k:k + 50] for k in range(len(content) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        assert got[i * 3]["kept"] == bytes(b for k, b in enumerate(content) if k not in gone), i
        assert len(got[i * 3]["spans"]) == sum(k - 1 not in gone for k in gone)
    assert suffix_dedup.remove_repeated(empty).count() == 0


@pytest.mark.parametrize("pairwise", [64, 2])
def test_near_duplicates_match_brute_force(spark, docs, empty, monkeypatch, pairwise):
    monkeypatch.setattr(simhash, "PAIRWISE", pairwise)  # 2: nearly every bucket counts as large
    rng = random.Random(9)
    centres = [rng.getrandbits(64) for _ in range(6)]
    prints = sorted({c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for c in centres for _ in range(30)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.close_pairs(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 2)

    def components(pairs):
        root = {p: p for p in signed}
        def find(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in pairs:
            a, b = sorted((find(a), find(b)))
            root[b] = a
        return {p: find(p) for p in signed}

    expected = components((a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    assert components((r["a"], r["b"]) for r in links.collect()) == expected
    found = {r["node"]: r["root"] for r in simhash.connected_components(links).collect()}
    assert {p: found.get(p, p) for p in signed} == expected
    rows = _by_id(simhash.near_duplicates(docs, 3, 2))
    assert rows[33]["component_id"] == rows[36]["component_id"] == 27  # the same words in capitals
    assert rows[0]["fingerprint"] == rows[6]["fingerprint"] == 0
    assert simhash.near_duplicates(empty, 3, 2).count() == 0


def test_simhash_fingerprint_is_the_majority_of_each_bit():
    for text in filter(None, _texts()[:20]):
        words = text.lower().split()
        runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 3) == want


def test_fingerprints_select_the_rightmost_minimum_of_every_window(docs):
    rows = docs.select("text", winnowing.winnow(F.col("text")).alias("selected"), F.transform(
        F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != ""), lambda w: F.xxhash64(w)).alias("words")).collect()
    for row in rows:
        place = lambda x: (1 << 28) - 1 - (x & (1 << 28) - 1)
        chosen = {place(x): x >> 28 for x in row["selected"]}
        grams = max(len(row["words"]) - 4, min(len(row["words"]), 1))
        # Every window of four grams holds a chosen one, and equal grams have equal hashes.
        assert all(any(i + j in chosen for j in range(4)) for i in range(grams - 3)) and (not grams or chosen)
        known: dict[tuple, int] = {}
        for i, h in chosen.items():
            assert known.setdefault(tuple(row["words"][i:i + 5]), h) == h


def test_shared_words_share_a_fingerprint(docs):
    rows = docs.withColumn("f", winnowing.gram_hashes(winnowing.winnow(F.col("text"))))
    prints = {r["doc_id"]: set(r["f"]) for r in rows.collect()}
    assert prints[0] == prints[3] == prints[6] == set()
    assert prints[33] == prints[36] and prints[24] & prints[33]
    assert len(prints[39] & prints[42]) > 0.9 * len(prints[39])


def test_short_texts_share_a_fingerprint_with_their_half_edited_version(spark):
    rng = random.Random(6)
    words = lambda n: [f"{rng.choice(WORDS)}{rng.randrange(1000)}" for _ in range(n)]
    texts = [words(n) for n in range(20, 41) for _ in range(3)]
    rows = spark.createDataFrame([(" ".join(t), " ".join(t[:len(t) // 2] + words(len(t) // 2))) for t in texts], "text string, edited string")
    prints = [winnowing.gram_hashes(winnowing.winnow(F.col(name))) for name in rows.columns]
    assert rows.where(winnowing.likeness(*prints) == 0).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY)


def test_bpe_agrees_with_tiktoken_and_decodes(docs, vocabulary):
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    ranks = bpe.read_ranks(vocabulary)
    theirs = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    ours = bpe.Encoder(ranks)
    rng = random.Random(6)
    mixed = ["".join(rng.choice("etaoinshr") for _ in range(rng.randrange(900))) for _ in range(200)]
    texts = [*filter(None, _texts()), "", "it's 12 \n\n  x ", "ab" * 5000, "<|endoftext|>", *mixed]
    for text, ids in zip(texts, ours.encode(texts), strict=True):
        assert [int.from_bytes(ids[i:i + 4], "little") for i in range(0, len(ids), 4)] == theirs.encode_ordinary(text)
    rows = bpe.decode_ids(bpe.encode_texts(docs, vocabulary), vocabulary).collect()
    assert all(r["decoded"] == (None if r["text"] is None else r["text"].encode()) for r in rows)


def test_archives_give_pages_back(spark, scratch):
    htmls = [None, "", "<p>a</p>", "<p>a</p>", "é\r\n\r\nWARC/1.1\r\n" * 9000, "x" * 70000, "<p>a</p>"]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://example.org/{i}", h) for i, h in enumerate(htmls)],
                                  "page_id long, url string, html string")
    warc.write_pages(pages, f"{scratch}/archive")
    rows = {int(r["record_id"].rpartition(":")[2]): r for r in warc.read_records(spark, f"{scratch}/archive").collect()}
    assert len(rows) == len(htmls) and not any(r["error"] for r in rows.values())
    assert {i for i, r in rows.items() if r["record_type"] == "revisit"} == {0, 2, 3}
    assert rows[2]["refers_to"].endswith(":6") and rows[2]["payload_digest"] == warc.base32_sha1(b"<p>a</p>")
    assert all(rows[i]["payload"] == htmls[i].encode() for i in (1, 4, 5, 6))
    with pytest.raises(ValueError):
        warc.unchunked(b"5\r\nab")


def test_archived_pages_equal_a_plain_count(spark, scratch):
    htmls = [None, "", "a", "b", "a", "a", "é" * 40000, "b", "c"]
    spark.createDataFrame([(i, "u", h) for i, h in enumerate(htmls)], "page_id long, url string, html string").write.parquet(f"{scratch}/p/pages.parquet")
    want = {}
    for i, html in enumerate(htmls):
        payload = (html or "").encode()
        last = max(j for j, other in enumerate(htmls) if (other or "") == (html or ""))
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want[i] = (len(payload), digest, "response" if i == last else "revisit", None if i == last else last)
    rows = queries.archived_pages(spark, f"{scratch}/p").collect()
    assert {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows} == want


def test_empty_tables_give_empty_results(spark, docs, empty, vocabulary, scratch):
    assert toxicity.score_toxicity(empty, toxicity.train_toxicity(empty, empty.selectExpr("doc_id", "1 AS toxic"))).count() == 0
    assert license_scan.scan_licences(empty, license_scan.train_licences(empty)).count() == 0
    assert bpe.decode_ids(bpe.encode_texts(empty, vocabulary), vocabulary).count() == 0
    assert empty.select(winnowing.winnow(F.col("text"))).count() == 0
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{scratch}/none/pages.parquet")
    assert queries.archived_pages(spark, f"{scratch}/none").count() == 0
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_to_weights, corpus_pipeline.tokenize):
        assert stage(spark, empty, scratch).count() == 0


def test_toxicity_on_held_out_texts():
    # "grumf" and "blatz" stand for insults; endings vary, as in real texts.
    rng = random.Random(2)
    def text(toxic):
        words = [rng.choice(WORDS) + rng.choice(WORDS) for _ in range(rng.randint(5, 120))]
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["grumf", "blatz"]) + rng.choice(["", "er", "ing", "ov"]))
        return " ".join(words)
    rows = [(text(i % 2), i % 2) for i in range(500)]
    model = toxicity.ToxicityModel()
    model.fit([t for t, _ in rows[:300]], [y for _, y in rows[:300]])
    scores = model.score([t for t, _ in rows[300:]])
    assert sum((s >= 0.7) == (y == 1) for s, (_, y) in zip(scores, rows[300:])) >= 190
    assert list(model.score([None, "", " ,. "])) == [0, 0, 0]
    untaught = toxicity.ToxicityModel()
    untaught.fit(["grumf blatz"], [1])
    assert list(untaught.score(["grumf blatz", "fine"])) == [0, 0]
    assert model.score([" ".join(WORDS * 400) + " grumfer blatz grumf"])[0] > 0.7


def test_licence_notices(spark, docs):
    texts = [None, "", "Some words.\nReleased under the MIT License.\nMore.", "the license of a driver, version 2.0", "Licensed under CC BY-NC 4.0."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = _by_id(license_scan.scan_licences(rows, license_scan.train_licences(docs)))
    assert [found[i]["families"] for i in range(5)] == [[], [], ["MIT"], [], ["CC BY-NC"]]


def test_licence_notices_in_wrapped_text(spark, docs):
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation "
           "files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following "
           "conditions are met:")
    gpl = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License "
           "as published by\n# the Free Software Foundation, either version 3 of the License, or")
    texts = {f"MIT License\n\n{mit}": ["MIT"], bsd: ["BSD"], gpl.replace("\n", "\r\n"): ["GPL"], f"{mit}\n{bsd}\n{gpl}": ["BSD", "GPL", "MIT"],
             f"{mit} {bsd}".replace("\n", " "): ["BSD", "MIT"], mit.replace(" ", "\n"): ["MIT"], f"{gpl}\n\n{gpl}": ["GPL", "GPL"],
             "Permission is hereby granted, free of charge,\nto any person who asks.": []}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    # The model may have learnt from texts that hold wrapped notices themselves.
    for background in docs, docs.select("doc_id", "text").union(rows):
        found = _by_id(license_scan.scan_licences(rows, license_scan.train_licences(background)))
        assert [found[i]["families"] for i in range(len(texts))] == [sorted(set(x)) for x in texts.values()]
        assert [found[i]["notices"] for i in range(len(texts))] == [len(x) for x in texts.values()]


def test_related_licences_are_told_apart(spark, docs):
    gnu = "This {} is free software; you can redistribute it and/or modify it\nunder the terms of the GNU {} as published by"
    texts = {gnu.format("library", "Lesser General Public License"): "LGPL", gnu.format("program", "Affero General Public License"): "AGPL",
             gnu.format("program", "General Public License"): "GPL", "This work is licensed under the GNU Free Documentation License, version 3.": None,
             "Licensed under CC BY-SA 4.0.": "CC BY-SA", "Licensed under CC BY-ND 4.0.": "CC BY-ND", "Licensed under CC BY 4.0.": "CC BY",
             "Licensed under CC BY-XY 4.0.": None, "Released under the BSD 2-Clause License.": "BSD", "Released under the ISC License.": "ISC",
             "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License.": "CC BY-SA",
             "# SPDX-License-Identifier: Apache-2.0": "Apache", "// SPDX-License-Identifier: LGPL-3.0-only": "LGPL",
             "SPDX-License-Identifier: CC-BY-SA-4.0": "CC BY-SA", "SPDX-License-Identifier: Unlicense": None}
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = _by_id(license_scan.scan_licences(rows, license_scan.train_licences(docs)))
    assert {t: found[i]["families"] for i, t in enumerate(texts)} == {t: [x] if x else [] for t, x in texts.items()}


def test_pipeline_stages_keep_columns(spark, sf0001):
    kept = corpus_pipeline.drop_exact_copies(spark, queries.read_corpus(spark, sf0001), sf0001)
    assert kept.select(F.sha2("text", 256)).distinct().count() == kept.count()
    near = corpus_pipeline.drop_near_copies(spark, kept, sf0001)
    mixed = corpus_pipeline.mix_to_weights(spark, near, sf0001)
    assert mixed.columns == near.columns == kept.columns and mixed.count() > 0
    tokens = corpus_pipeline.tokenize(spark, mixed, sf0001)
    assert tokens.where("n_tokens = 0").count() == 0 and hashlib.sha256(tokens.first()["token_ids"]).digest()
