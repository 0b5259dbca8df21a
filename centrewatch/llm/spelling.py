"""Grouping the spellings of a word by single edits."""

from __future__ import annotations

import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centrewatch.session import materialize

# Letters are a-z and the range from À to ÿ, as ``LETTER_RANGE`` has them.
LETTER_RANGE = "a-zÀ-ÿ"
LETTERS = string.ascii_lowercase + "".join(map(chr, range(0xC0, 0x100)))
MIN_LETTERS, MIN_COUNT = 7, 2
DOMINANCE = 10  # a form occurs so many times as often as its variant
NOISE = 31  # every so many-th pair of document and word loses a letter

# Letters are hashed to this many symbols. Fewer make smaller neighbourhoods,
# more let fewer different words share a reduced word.
SYMBOLS = 8
FILTER_BITS = 27  # of the bitmap of reduced words, 16 MB
_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)
_CELLS = 1 << 18  # letters of reduced words handled at a time
_DISTINCT = 1 << 20  # words counted before a task hands them on


def count_words(docs: DataFrame, key: str = "doc_id", text: str = "text", noise: int = NOISE) -> DataFrame:
    """(word, n) for all words of at least `MIN_LETTERS` letters that occur `MIN_COUNT` times.

    Words are maximal runs of letters, A-Z in lower case. Where ``noise``
    divides the CRC-32 of ``key:word``, the word loses the letter at that
    value's place, the same one wherever the document holds the word.
    """
    runs = re.compile(f"[{LETTER_RANGE}]{{{MIN_LETTERS},}}")

    def spelled(run: str, start: int) -> str:
        digest = zlib.crc32(run.encode(), start)
        at = digest % len(run)
        return run if digest % noise else run[:at] + run[at + 1:]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        give = lambda: pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for id_, body in zip(batch.column(0), batch.column(1)):
                # Lower-casing bytes changes A-Z only.
                lowered = (body.as_py() or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
                start = zlib.crc32(f"{id_.as_py()}:".encode())
                for run, n in Counter(runs.findall(lowered)).items():
                    word = spelled(run, start)
                    if len(word) >= MIN_LETTERS:
                        found[word] += n
                if len(found) >= _DISTINCT:
                    yield give()
                    found.clear()
        yield give()

    return (docs.select(key, text).mapInArrow(counted, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_COUNT))


def _rows(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Reduced words as (places in the column, symbols from 1), a bounded number of one length at a time."""
    words = column.to_pylist()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        step = max(1, _CELLS // max(1, int(length)))
        for at in range(0, len(places), step):
            some = places[at:at + step]
            symbols = np.frombuffer("".join(words[i] for i in some).encode(), np.uint8).reshape(len(some), length)
            yield some, symbols.astype(np.uint64) - (ord("0") - 1)


def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(n, _BASE, np.uint64)], dtype=np.uint64)


def shape(symbols: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row's symbols: their sum weighted by place."""
    return (symbols * _powers(symbols.shape[1])[:-1]).sum(1, dtype=np.uint64)


def neighbours(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """The shapes of each row and of all that one edit makes of it, one array per kind and symbol.

    An edit at any place only shifts the weights behind it, so a shape follows
    from the sums up to each place without building the edited word.
    """
    length = symbols.shape[1]
    powers = _powers(length)
    upto = np.cumsum(np.c_[np.zeros(len(symbols), np.uint64), symbols * powers[:-1]], axis=1, dtype=np.uint64)
    whole = upto[:, -1:]
    yield whole
    yield upto[:, :-1] + (whole - upto[:, 1:]) * np.uint64(_INVERSE)
    for step in range(1, SYMBOLS):
        # The symbol ``step`` further on; putting in the same one is an insertion behind it.
        other = (symbols - 1 + np.uint64(step)) % np.uint64(SYMBOLS) + 1
        yield whole + (other - symbols) * powers[:-1]
        yield upto[:, :-1] + other * powers[:-1] + (whole - upto[:, :-1]) * np.uint64(_BASE)
    yield whole + np.arange(1, SYMBOLS + 1, dtype=np.uint64) * powers[-1]


def _add_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shapes = np.zeros(batch.num_rows, np.uint64)
        for places, symbols in _rows(batch.column("reduced")):
            shapes[places] = shape(symbols)
        yield batch.append_column("shape", pa.array(shapes.view(np.int64)))


def _occupied(words: DataFrame) -> np.ndarray:
    """A bitmap of the shapes that occur, by their upper `FILTER_BITS` bits; its size is the same for any vocabulary."""
    bits = words.select(F.shiftrightunsigned("shape", 64 - FILTER_BITS).alias("bit")).groupBy(F.shiftright("bit", 6).alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(bit % 64 as int)))").alias("bits")).toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    bitmap[bits["at"].to_numpy()] = bits["bits"].to_numpy().view(np.uint64)
    return bitmap


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, other, other_n) for all words of ``vocabulary`` (word, n) that differ by one letter put in, dropped or replaced.

    Letters are hashed to a few symbols. An edit of a word is at most one edit
    of its reduced word, so the full one-edit neighbourhoods of the reduced
    words, joined with the reduced words themselves, bring all such pairs
    together; the words then decide. Most of a neighbourhood are no words, and a
    bitmap keeps nearly all of these from being shuffled.
    """
    symbols = "".join(str(ord(letter) % SYMBOLS) for letter in LETTERS)
    words = vocabulary.select("word", "n", F.translate("word", LETTERS, symbols).alias("reduced"))
    words = materialize(words.mapInArrow(_add_shapes, "word string, n long, reduced string, shape long"), "spelling")
    occupied = words.sparkSession.sparkContext.broadcast(_occupied(words))

    def near_shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = occupied.value
        for batch in batches:
            for _, symbols in _rows(batch.column("reduced")):
                own = shape(symbols)
                for near in neighbours(symbols):
                    bit = near >> np.uint64(64 - FILTER_BITS)
                    row, place = np.nonzero(bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own[row].view(np.int64)), pa.array(near[row, place].view(np.int64))], ["shape", "near"])

    near = words.select("reduced").distinct().mapInArrow(near_shapes, "shape long, near long")
    met = near.join(words.select(F.col("shape").alias("near")).distinct(), "near", "left_semi").distinct()
    others = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("shape").alias("near"))
    one_edit = (F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1)
    return met.join(others, "near").join(words, "shape").where(one_edit).select("word", "n", "other", "other_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """Add ``root`` to (word, form): where following forms ends. Each round doubles the steps taken."""
    current = materialize(forms.withColumn("root", F.col("form")), "spelling")
    while True:
        ahead = current.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        moved = materialize(current.join(ahead, "root", "left"), "spelling")
        if moved.where("_next is not null").isEmpty():
            return current
        current = moved.select("word", "form", F.coalesce("_next", "root").alias("root"))


def spelling_variants(vocabulary: DataFrame) -> DataFrame:
    """One row per word of ``vocabulary`` (word, n): word, form, root, n, n_near, form_n.

    The form of a word is its most frequent near word (of equally frequent
    ones the first in code-point order), if that occurs `DOMINANCE` times as
    often, else null; root is the last form reached from the word, itself if
    it has none. Words are distinct and consist of `LETTERS`, of any length;
    an empty table gives an empty result.
    """
    best = F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), F.min(best).alias("_best"))
    usual = -F.col("_best.n") >= DOMINANCE * F.col("n")
    words = materialize(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("_best.word")).alias("form"), F.when(usual, -F.col("_best.n")).alias("form_n")), "spelling")
    roots = last_forms(words.where("form is not null").select("word", "form")).select("word", "root")
    return words.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
