"""Toxicity scores by a small recurrent network trained with numpy."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrewatch.llm.common import WORD
from centrewatch.session import materialize

WINDOW, STRIDE = 64, 48  # words; neighbouring windows overlap by 16
HIDDEN, EMBEDDED, ATTENTION = 8, 8, 8
ROWS = 1 << 14  # of the hashed tables of word and character vectors
SAMPLE = 1500  # labelled documents per class used for training
SAMPLE_WORDS = 512  # longest document used for training
REJECT = 0.7
_BLOCK_WORDS = 200_000
# A-Z to lower case, ASCII punctuation and control characters to spaces.
_CLEAN = bytes(32 if i < 48 or 57 < i < 65 or 90 < i < 97 or 122 < i < 128 else i + 32 if 65 <= i <= 90 else i for i in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_CLEAN).split()


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class WordTable:
    """Row numbers of distinct words and of their four-byte pieces in the hashed tables."""

    def __init__(self, words: list[bytes]) -> None:
        self.words = np.fromiter((zlib.crc32(w) for w in words), np.int64, len(words)) % ROWS
        text = np.frombuffer(b"".join(b"\x02%b\x03\x03" % w for w in words), np.uint8).astype(np.int64)
        grams = text[:-3] | text[1:-2] << 8 | text[2:-1] << 16 | text[3:] << 24 if len(text) > 3 else text[:0]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        # Each word has as many pieces as bytes; pieces that run into the next word are left out.
        starts = np.concatenate(([0], np.cumsum(lengths + 3)))[:-1]
        self.first = np.concatenate(([0], np.cumsum(lengths)))[:-1]
        inside = np.arange(lengths.sum()) - np.repeat(self.first, lengths) + np.repeat(starts, lengths)
        self.grams = (grams[inside] * 2654435761 >> 13) % ROWS
        self.lengths = lengths


class ToxicityModel:
    """A bidirectional GRU over words, with attention pooling.

    A word enters as its own hashed vector beside the mean of the vectors of
    its four-byte pieces, so unseen forms of a known stem are recognised.
    """

    def __init__(self, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        normal = lambda *shape, scale=0.3: rng.normal(0, scale, shape).astype(np.float32)
        both, width = 2 * EMBEDDED, 2 * HIDDEN
        self.trained = False
        self.p = {"word": normal(ROWS, EMBEDDED, scale=0.1), "char": normal(ROWS, EMBEDDED, scale=0.1),
                  "wx": normal(both, 6 * HIDDEN), "bx": np.zeros(6 * HIDDEN, np.float32),
                  "u0": normal(HIDDEN, 3 * HIDDEN), "u1": normal(HIDDEN, 3 * HIDDEN),
                  "wa": normal(width, ATTENTION), "ba": np.zeros(ATTENTION, np.float32), "va": normal(ATTENTION),
                  "wo": normal(width), "bo": np.full(1, -1.0, np.float32)}

    def _inputs(self, table: WordTable) -> tuple[np.ndarray, np.ndarray]:
        char = np.add.reduceat(self.p["char"][table.grams], table.first, axis=0) / table.lengths[:, None]
        x = np.concatenate([self.p["word"][table.words], char.astype(np.float32)], axis=1)
        return x, x @ self.p["wx"] + self.p["bx"]

    def _forward(self, projected: np.ndarray, ids: np.ndarray, mask: np.ndarray, keep: list | None = None) -> np.ndarray:
        n, steps = ids.shape
        h_all = np.zeros((n, steps, 2 * HIDDEN), np.float32)
        for side in (0, 1):
            u, x = self.p[f"u{side}"], np.ascontiguousarray(projected[:, side * 3 * HIDDEN:(side + 1) * 3 * HIDDEN])
            h = np.zeros((n, HIDDEN), np.float32)
            for t in range(steps) if side == 0 else range(steps - 1, -1, -1):
                a, b = x[ids[:, t]], h @ u
                gates = _sigmoid(a[:, :2 * HIDDEN] + b[:, :2 * HIDDEN])
                z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
                new = np.tanh(a[:, 2 * HIDDEN:] + r * b[:, 2 * HIDDEN:])
                m = mask[:, t, None]
                after = h + m * (1 - z) * (new - h)
                if keep is not None:
                    keep.append((side, t, h, z, r, new, b[:, 2 * HIDDEN:]))
                h = after
                h_all[:, t, side * HIDDEN:(side + 1) * HIDDEN] = h
        return h_all

    def _pool(self, h_all: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        u = np.tanh(h_all @ self.p["wa"] + self.p["ba"])
        scores = np.where(mask > 0, u @ self.p["va"], -1e9)
        weights = np.exp(scores - scores.max(axis=1, keepdims=True)) * mask
        weights /= np.maximum(weights.sum(axis=1, keepdims=True), 1e-9)
        pooled = np.einsum("nt,nth->nh", weights, h_all)
        return u, weights, pooled, pooled @ self.p["wo"] + self.p["bo"]

    def _gradients(self, table: WordTable, ids: np.ndarray, mask: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        p, steps = self.p, []
        x, projected = self._inputs(table)
        h_all = self._forward(projected, ids, mask, steps)
        u, weights, pooled, logit = self._pool(h_all, mask)
        g = {}
        d_logit = ((_sigmoid(logit) - y) / len(y)).astype(np.float32)
        g["wo"], g["bo"] = pooled.T @ d_logit, d_logit.sum(keepdims=True)
        d_pooled = d_logit[:, None] * p["wo"]
        d_weights = np.einsum("nh,nth->nt", d_pooled, h_all)
        d_scores = weights * (d_weights - (weights * d_weights).sum(axis=1, keepdims=True))
        g["va"] = np.einsum("nt,nta->a", d_scores, u)
        d_u = d_scores[:, :, None] * p["va"] * (1 - u * u)
        g["wa"], g["ba"] = np.einsum("nth,nta->ha", h_all, d_u), d_u.sum(axis=(0, 1))
        d_all = weights[:, :, None] * d_pooled[:, None, :] + d_u @ p["wa"].T
        d_projected = np.zeros((*ids.shape, 6 * HIDDEN), np.float32)
        for side in (0, 1):
            own, d_h = p[f"u{side}"], np.zeros((len(y), HIDDEN), np.float32)
            g[f"u{side}"] = np.zeros_like(own)
            for _, t, h, z, r, new, b in reversed([s for s in steps if s[0] == side]):
                d_h = d_h + d_all[:, t, side * HIDDEN:(side + 1) * HIDDEN]
                m = mask[:, t, None]
                d_new = d_h * m * (1 - z) * (1 - new * new)
                d_z = d_h * m * (h - new) * z * (1 - z)
                d_r = d_new * b * r * (1 - r)
                d_a = np.concatenate([d_z, d_r, d_new], axis=1)
                d_b = np.concatenate([d_z, d_r, d_new * r], axis=1)
                d_projected[:, t, side * 3 * HIDDEN:(side + 1) * 3 * HIDDEN] = d_a
                g[f"u{side}"] += h.T @ d_b
                d_h = d_h * (1 - m * (1 - z)) + d_b @ own.T
        by_word = np.zeros_like(projected)
        np.add.at(by_word, ids[mask > 0], d_projected[mask > 0])
        g["wx"], g["bx"] = x.T @ by_word, by_word.sum(axis=0)
        d_x = by_word @ p["wx"].T
        g["word"], g["char"] = np.zeros_like(p["word"]), np.zeros_like(p["char"])
        np.add.at(g["word"], table.words, d_x[:, :EMBEDDED])
        np.add.at(g["char"], table.grams, np.repeat(d_x[:, EMBEDDED:] / table.lengths[:, None], table.lengths, axis=0))
        return g

    def _prime(self, classes: list[list]) -> None:
        """Start the first component of each vector from how much more often toxic texts hold it.

        One text alone proves little, so few training texts don't lead to
        learning their names and typing errors.
        """
        seen = {name: np.zeros((2, ROWS)) for name in ("word", "char")}
        for y, rows in enumerate(classes):
            for words, _ in rows:
                table = WordTable(list(set(words)))
                seen["word"][y, np.unique(table.words)] += 1
                seen["char"][y, np.unique(table.grams)] += 1
        clean, toxic = map(len, classes)
        for name, (without, having) in seen.items():
            odds = np.log((having + 2) / (without * toxic / clean + 2)) * np.clip(having - 1, 0, 1)
            self.p[name][:, 0] = np.clip(odds, 0, 3)

    def fit(self, texts: list[str], labels: list[int], epochs: int = 3, batch: int = 64, rate: float = 0.01, seed: int = 5) -> None:
        """Train with Adam on whole texts; batches hold texts of similar length, as many of each class.

        Texts of one class only teach nothing: the model then scores every text 0.
        """
        rng = np.random.default_rng(seed)
        rows = [(words_of(t), y) for t, y in zip(texts, labels)]
        classes = [sorted((r for r in rows if r[1] == y and r[0]), key=lambda r: len(r[0])) for y in (0, 1)]
        if not all(classes):
            return
        self.trained = True
        self._prime(classes)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        n, done = max(map(len, classes)), 0
        for epoch in range(max(epochs, -(-60 * batch // (2 * n)))):
            # Both classes are stretched to the same number, so that each batch is even.
            picks = [np.sort(np.concatenate([rng.permutation(len(c)) for _ in range(-(-n // len(c)))])[:n]) for c in classes]
            for at in rng.permutation(np.arange(0, n, batch // 2)):
                chosen = [c[i] for c, pick in zip(classes, picks) for i in pick[at:at + batch // 2]]
                known: dict[bytes, int] = {}
                ids = np.zeros((len(chosen), max(len(r[0]) for r in chosen)), np.int64)
                mask = np.zeros(ids.shape, np.float32)
                for i, (words, _) in enumerate(chosen):
                    ids[i, :len(words)] = [known.setdefault(w, len(known)) for w in words]
                    mask[i, :len(words)] = 1
                grads = self._gradients(WordTable(list(known)), ids, mask, np.array([r[1] for r in chosen], np.float32))
                done += 1
                for k, v in grads.items():
                    first, second = moments[k]
                    first += 0.1 * (v - first)
                    second += 0.01 * (v * v - second)
                    self.p[k] -= (rate * (first / (1 - 0.9 ** done)) / (np.sqrt(second / (1 - 0.99 ** done)) + 1e-7)).astype(np.float32)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The highest window score of each text, 0 for a text without words."""
        scores, at = np.zeros(len(texts)), 0
        if not self.trained:
            return scores
        known: dict[bytes, int] = {}
        ids: list[int] = []
        spans: list[tuple[int, int, int]] = []
        for at, text in enumerate(texts):
            words = words_of(text)
            start = len(ids)
            for i in range(0, len(words), _BLOCK_WORDS):
                # A very long text is scored in blocks that overlap like windows do.
                part = words[i:i + _BLOCK_WORDS + WINDOW - STRIDE]
                start = len(ids)
                ids += [known.setdefault(w, len(known)) for w in part]
                spans.append((at, start, len(ids)))
                if len(ids) >= _BLOCK_WORDS:
                    self._score_spans(known, ids, spans, scores)
                    known, ids, spans = {}, [], []
        if ids:
            self._score_spans(known, ids, spans, scores)
        return scores

    def _score_spans(self, known: dict[bytes, int], ids: list[int], spans: list[tuple[int, int, int]], scores: np.ndarray) -> None:
        _, projected = self._inputs(WordTable(list(known)))
        flat = np.array(ids + [0] * WINDOW, np.int64)
        windows = [(text, i, min(i + WINDOW, end)) for text, start, end in spans
                   for i in range(start, max(end - (WINDOW - STRIDE), start + 1), STRIDE)]
        owner, first, last = np.array(windows).T
        for at in range(0, len(windows), 2048):
            own, start, end = owner[at:at + 2048], first[at:at + 2048], last[at:at + 2048]
            places = start[:, None] + np.arange(WINDOW)
            mask = (places < end[:, None]).astype(np.float32)
            logit = self._pool(self._forward(projected, flat[places], mask), mask)[3]
            np.maximum.at(scores, own, _sigmoid(logit))


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", sample: int = SAMPLE) -> ToxicityModel:
    """Train on at most ``sample`` labelled documents of each class.

    Chosen by a hash of the key among those of up to `SAMPLE_WORDS` words, so
    the driver receives a bounded number of bounded texts and a rerun the same.
    Only keys and word counts are shuffled to choose them.
    """
    sizes = docs.select(key, F.regexp_count("text", F.lit(WORD)).alias("_words")).where(F.col("_words") <= SAMPLE_WORDS)
    rows = materialize(labels.where("toxic in (0, 1)").select(key, "toxic").join(sizes.select(key), key), "toxicity")
    order = [F.xxhash64(key), F.col(key)]
    clean, toxic = (rows.where(F.col("toxic") == y).orderBy(*order).limit(sample) for y in (0, 1))
    keys = materialize(clean.union(toxic), "toxicity")
    chosen = docs.select(key, "text").join(F.broadcast(keys), key).orderBy("toxic", *order).select("text", "toxic").collect()
    model = ToxicityModel()
    model.fit([r["text"] for r in chosen], [r["toxic"] for r in chosen])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "score") -> DataFrame:
    """Add the toxicity score (0 to 1) of each whole text; null and blank texts score 0.

    Overlapping windows cover the text and the highest one counts, so a toxic
    passage shows in a text of any length. Other columns are kept; an existing
    column ``into`` is replaced.
    """
    docs = docs.drop(into)
    place = docs.columns.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(shared.value.score(batch.column(place).to_pylist()), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, into])

    return docs.mapInArrow(scored, docs.withColumn(into, F.lit(0.0)).schema)
