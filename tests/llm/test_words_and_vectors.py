"""Spelling variants, whitened embeddings and overlapping documents against brute force.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from centrewatch.llm import jaccard, queries, spelling, whitening

DOCS = "doc_id long, text string, n long, word string, id long, n_chars long"


def _documents(spark, texts):
    # Extra columns carry names that the operators use themselves.
    return spark.createDataFrame([(i * 2 + 1, t, 7, "w", -1, None) for i, t in enumerate(texts)], DOCS)


def _one_edit(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at:] == b[at + 1:] or a[at + 1:] == b[at + 1:]


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choice("abcdeé") for _ in range(rng.choice([7, 7, 8, 11]))) for _ in range(6)]
    words = []
    for stem in stems:
        words += [stem.title()] * rng.choice([30, 200])
        for _ in range(12):
            at = rng.randrange(len(stem))
            words += [rng.choice([stem[:at] + stem[at + 1:], stem[:at] + rng.choice("xyÉ") + stem[at:]])] * rng.choice([1, 2, 3, 20])
    words += ["qqqqqqq" * 900] * 4 + ["qqqqqqq" * 900 + "z"] * 40 + ["short", "ABCDEFG÷", "don't"] * 3
    rng.shuffle(words)
    texts = [None, "", " \n", *[" ".join(words[i::40]) for i in range(40)], " ".join(words[:50])]

    found: Counter[str] = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{i * 2 + 1}:{run}".encode())
            found[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    n = {w: c for w, c in found.items() if len(w) >= 7 and c >= 2}
    near = {w: [v for v in n if _one_edit(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: b for w, b in best.items() if n[b] >= 10 * n[w]}
    want = {}
    for word in n:
        root = word
        while root in form:
            root = form[root]
        want[word] = (form.get(word), root, n[word], len(near[word]), n.get(form.get(word)))

    vocabulary = spelling.count_words(_documents(spark, texts)).cache()
    got = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling.spelling_variants(vocabulary).collect()}
    assert got == want and form
    assert spelling.spelling_variants(vocabulary.where("false")).count() == 0
    assert spelling.count_words(_documents(spark, [None, ""])).count() == 0


def test_neighbourhood_holds_every_edit():
    word = "0735526"
    rows = lambda w: np.array([[int(c) + 1 for c in w]], np.uint64)
    edits = {word} | {word[:i] + word[i + 1:] for i in range(7)} | {word[:i] + c + word[i:] for i in range(8) for c in "01234567"}
    edits |= {word[:i] + c + word[i + 1:] for i in range(7) for c in "01234567"}
    near = {int(x) for part in spelling.neighbours(rows(word)) for x in part.ravel()}
    assert near == {int(spelling.shape(rows(e))[0]) for e in edits}


def _write_embeddings(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, first int").write.parquet(f"{folder}/embeddings.parquet")


def test_whitened_embeddings_equal_numpy(spark, scratch):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(2500, 6)) * [1, 2, 3, 0.5, 4, 0.1] + 1).astype(np.float32)
    rows = [(i * 3, v.tolist(), 1) for i, v in enumerate(vectors)]
    rows += [(i * 3 + 1, vectors[7].tolist(), 1) for i in range(400)]  # copies of one vector
    odd = [None, [], [1.0] * 5, [1.0] * 5 + [None], [1.0] * 5 + [float("nan")], [1.0] * 5 + [float("inf")]]
    _write_embeddings(spark, scratch, rows + [(100_000 + i, v, 1) for i, v in enumerate(odd)])

    x = {i: np.floor(np.array(v, np.float64) * 256).astype(np.int64) for i, v, _ in rows}
    fit = np.unique(np.array(list(x.values())), axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = queries.whitened_embeddings(spark, scratch).collect()
    assert sorted((r["vec_id"], r["component"]) for r in got) == sorted((i, c) for i in x for c in (1, 2, 3, 4))
    signs = {}
    for row in got:
        v, c = x[row["vec_id"]], row["component"]
        assert row["n"] == n and row["deviation"] == int(((n * v - sums) ** 2).sum())
        want = (v - sums / n) @ axes[:, -c] / np.sqrt(values[-c])
        sign = signs.setdefault(c, np.sign(want * row["whitened"]))
        assert row["whitened"] == pytest.approx(sign * want, abs=1e-8)
        assert row["explained"] == pytest.approx(values[-c] / values.sum()) and row["identity_error"] < 1e-9


@pytest.mark.parametrize("vectors, want", [([], 0), ([None, []], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [3.0, 2.0], [3.0, 2.0]], 3)])
def test_few_embeddings(spark, scratch, vectors, want):
    _write_embeddings(spark, scratch, [(i, v, None) for i, v in enumerate(vectors)])
    rows = queries.whitened_embeddings(spark, scratch).collect()
    assert len(rows) == want and all(abs(r["whitened"]) == pytest.approx(1) for r in rows)


def _near_texts() -> list[str | None]:
    rng = random.Random(8)
    vocabulary = [a + b for a in ("al", "ber", "cin", "dor", "eb") for b in ("a", "en", "ish", "ot", "um")]
    prose = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    texts: list[str | None] = [None, "", " \t", "Alen", "alen", "al en", "AL EN um", "al en um"]
    for size, copies, most in ((60, 40, 3), (300, 30, 12), (5000, 3, 60)):
        base = prose(size)
        for _ in range(copies):
            words = base[:]
            for _ in range(rng.randrange(most)):
                words[rng.randrange(size)] = rng.choice(vocabulary)
            texts.append(" ".join(words[rng.randrange(4):]))
        texts += [" ".join(base).upper()] * 3
    passage = prose(40)
    return texts + [" ".join([*prose(rng.randrange(1, 30)), *passage]) for _ in range(40)]


@pytest.mark.parametrize("weight", [jaccard.BLOCK_WEIGHT, 2500])
def test_overlapping_documents_equal_brute_force(spark, monkeypatch, weight):
    monkeypatch.setattr(jaccard, "BLOCK_WEIGHT", weight)  # small blocks cut clusters apart
    texts = _near_texts()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    low = list(range(len(sets)))
    linked = [(a, b) for a in low for b in range(a) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    while True:
        before = low[:]
        for a, b in linked:
            low[a] = low[b] = min(low[a], low[b])
        if low == before:
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_documents(_documents(spark, texts), 4, 85).collect()}
    assert got == {i * 2 + 1: (len(s), low[i] * 2 + 1) for i, s in enumerate(sets)}


def test_no_documents_overlap_in_an_empty_table(spark):
    assert jaccard.similar_documents(_documents(spark, ["x"]).where("false"), 4, 85).count() == 0
    assert jaccard.similar_documents(_documents(spark, [None, ""]), 4, 85).count() == 2


def test_passages_of_settled_documents_do_not_keep_a_document_open(spark, monkeypatch):
    words = iter(random.Random(5).sample(range(10**6), 4000))
    long = [[f"w{next(words)}" for _ in range(400)] for _ in range(5)]
    # Made up of passages of four documents that nothing else is similar to.
    mixed = [w for text in long[:4] for w in text[:60]]
    texts = [" ".join(t) for t in (*long, mixed, long[4][:-5])]
    compared, clusters = [], jaccard._clusters
    monkeypatch.setattr(jaccard, "_clusters", lambda sets, percent: compared.extend(r.id for r in sets.collect()) or clusters(sets, percent))
    docs = _documents(spark, texts)
    want = [1, 3, 5, 7, 9, 11, 9]
    assert [r.component_id for r in sorted(jaccard.similar_documents(docs, 4, 85).collect())] == want
    assert set(compared) == {9, 13}
    # Rows that come twice are equal sets.
    assert sorted(r.component_id for r in jaccard.similar_documents(docs.union(docs), 4, 85).collect()) == sorted(want * 2)
