"""A pseudorandom permutation of 0..n-1 that any row can compute for itself."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The domain is less than twice n, so each walk step lands inside with a
# chance above one half; a value still outside after these steps (a chance
# below 2**-64) raises an error rather than giving a wrong place.
WALK_STEPS = 64
ROUNDS = 4


def permute(index: Column, size: Column, seed: Column) -> Column:
    """The place of ``index`` in a shuffle of 0..size-1 chosen by ``seed``.

    A Feistel network permutes the smallest power-of-two domain that holds
    ``size``; cycle walking applies it again while the value lies outside.
    Different indexes get different places and no table is kept. ``size``
    may differ by row (each value has its own permutation).
    """
    bits = F.when(size <= 1, F.lit(0)).otherwise(F.length(F.bin(size - 1)))
    low_bits = F.floor((bits + 1) / 2).cast("int")
    low_size = F.lit(1).cast("long") * F.pow(F.lit(2.0), low_bits).cast("long")
    high_size = F.pow(F.lit(2.0), bits - low_bits).cast("long")
    setup = F.struct(size.cast("long").alias("n"), low_size.alias("low"), high_size.alias("high"),
                     seed.cast("long").alias("seed"))

    def one_pass(value: Column, s: Column) -> Column:
        # Odd rounds change the high half by a hash of the low half, even rounds the reverse.
        def one_round(halves: Column, k: Column) -> Column:
            high = halves["high"].bitwiseXOR(F.xxhash64(halves["low"], k, s["seed"]).bitwiseAND(s["high"] - 1))
            low = halves["low"].bitwiseXOR(F.xxhash64(halves["high"], k, s["seed"]).bitwiseAND(s["low"] - 1))
            return F.when(k % 2 == 1, F.struct(high.alias("high"), halves["low"].alias("low"))).otherwise(
                F.struct(halves["high"].alias("high"), low.alias("low")))

        start = F.struct(F.floor(value / s["low"]).cast("long").alias("high"), (value % s["low"]).alias("low"))
        return F.aggregate(F.array(*[F.lit(k) for k in range(1, ROUNDS + 1)]), start, one_round,
                           lambda halves: halves["high"] * s["low"] + halves["low"])

    def walk(s: Column) -> Column:
        place = F.aggregate(F.sequence(F.lit(1), F.lit(WALK_STEPS)), one_pass(index.cast("long"), s),
                            lambda p, _: F.when(p < s["n"], p).otherwise(one_pass(p, s)))
        return F.when(index.isNull(), F.lit(None).cast("long")).otherwise(place)

    place = F.element_at(F.transform(F.array(setup), walk), 1)
    return F.when(place < size, place).otherwise(F.when(place.isNotNull(), F.raise_error(F.lit("cycle walk did not end"))).cast("long"))
