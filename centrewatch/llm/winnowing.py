"""Document fingerprints by winnowing, built from column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from centrewatch.llm.common import SPACE, let

GRAM_WORDS = 5
WINDOW_GRAMS = 4  # eight shared words in a row share a hash, so short texts are recognised too
_PLACE_BITS = 28  # a place below 2**28 words, the hash's upper 36 bits above it


def winnow(text: Column, gram: int = GRAM_WORDS, window: int = WINDOW_GRAMS) -> Column:
    """The selected word k-gram hashes of a text, with their places.

    Words are hashed once; each k-gram's hash rolls over ``gram`` neighbouring
    word hashes. Of every ``window`` neighbouring grams the smallest is selected, the rightmost if
    several are equal. Two texts that share gram + window - 1 words in a row
    therefore share a selected hash, whatever surrounds them. Each entry is
    one long: 36 bits of hash above 28 bits that count places downwards, so
    that the plain minimum prefers the right one. A text shorter than one
    gram counts as one gram; null and blank texts give an empty array.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def grams(h: Column) -> Column:
        def at(_: Column, i: Column) -> Column:
            mixed = F.xxhash64(*[F.get(h, i + j) for j in range(gram)])
            return F.shiftleft(F.shiftright(mixed, _PLACE_BITS), _PLACE_BITS) + ((1 << _PLACE_BITS) - 1 - i)

        return F.slice(F.transform(h, at), 1, F.greatest(F.size(h) - (gram - 1), F.lit(1)))

    def selected(g: Column) -> Column:
        starts = F.slice(g, 1, F.greatest(F.size(g) - (window - 1), F.least(F.size(g), F.lit(1))))
        return F.array_distinct(F.transform(starts, lambda _, i: F.array_min(F.slice(g, i + 1, window))))

    return let(let(hashes, grams), selected)


def gram_hashes(selected: Column) -> Column:
    """The distinct hashes of `winnow`'s result, without places."""
    return F.array_distinct(F.transform(selected, lambda x: F.shiftright(x, _PLACE_BITS)))


def likeness(left: Column, right: Column) -> Column:
    """Shared part of two sets of `gram_hashes`, 0 to 1; two empty sets are alike."""
    both = F.size(F.array_intersect(left, right))
    either = F.size(left) + F.size(right) - both
    return F.when(either == 0, F.lit(1.0)).otherwise(both / either)


def printed(selected: Column) -> Column:
    """The fingerprint as text: ``hash:place`` entries in text order."""
    last = (1 << _PLACE_BITS) - 1
    return F.array_join(F.transform(selected, lambda x: F.concat(
        F.lower(F.hex(F.shiftright(x, _PLACE_BITS).bitwiseAND((1 << 36) - 1))), F.lit(":"),
        (F.lit(last) - x.bitwiseAND(last)).cast("string"))), " ")
