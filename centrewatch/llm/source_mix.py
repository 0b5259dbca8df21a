"""Mixing corpus sources to target weights, block by block."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centrewatch.llm.common import SPACE, WORD, row_numbers, running_totals
from centrewatch.llm.permutation import permute
from centrewatch.session import materialize

WEIGHTS = (3, 1, 2)  # of the sources in name order, repeating
GROWTH = 1.5  # words of the mix for each word of the corpus
MOST = 2  # times a word may be taken
BLOCK_WORDS = 128
SHARD_BLOCKS = 8192  # blocks of an output shard, on average
_CHUNK = 4096


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, growth: float = GROWTH) -> DataFrame:
    """Add ``target`` words to one row per source (source, source_size).

    Each source gets its weight's share of ``growth`` times all words, but at
    most `MOST` times its own words; what it can't use goes to the others by
    weight. The common level (words per unit of weight) follows from the
    sources in order of the level at which each is full.
    """
    order = [F.col("source").asc_nulls_last()]
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_row") % len(weights) + 1).cast("int"))
    weighed = row_numbers(sizes, order, "_row").withColumn("_weight", weight).drop("_row")
    full = (F.col("source_size") * MOST / F.col("_weight"))
    ranked = weighed.withColumn("_full", full)
    by_level = [F.col("_full"), F.col("source").asc_nulls_last()]
    ranked = running_totals(ranked, by_level, F.col("source_size") * MOST, "_used")
    ranked = running_totals(ranked, by_level, F.col("_weight"), "_weighed")
    ranked = materialize(ranked, "source_mix")
    total = ranked.agg((F.sum("source_size") * growth).alias("_total"), F.sum("_weight").alias("_weights"))
    level = (F.col("_total") - F.col("_used")) / (F.col("_weights") - F.col("_weighed"))
    # The first source that isn't filled sets the level; earlier ones are full.
    # Of sources that are full at the same level the first one counts, as in the running totals.
    place = F.struct("_full", F.col("source").isNull().alias("last"), "source")
    found = (ranked.crossJoin(F.broadcast(total)).withColumn("_level", level)
             .where("_level <= _full").agg(F.min_by("_level", place).alias("_level")))
    return ranked.crossJoin(F.broadcast(found)).select(
        "source", "source_size",
        F.least(F.col("source_size") * float(MOST), F.coalesce("_level", F.lit(0.0)) * F.col("_weight")).alias("target"))


def _same_source(left: DataFrame, right: DataFrame) -> Column:
    return left["source"].eqNullSafe(right["source"])


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 11,
                block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Choose what a training mix takes: (documents, pieces, draws).

    * Each source's documents, in key order, form one stream of words that is
      cut into equal blocks of at most ``block_words``.
    * A source is due target / block words draws; the last one takes only the
      part of its block that is still due, so small sources meet their targets
      too. Each draw falls into one of the output shards at random, which makes
      the source counts of the shards multinomial while each source's total
      stays exact.
    * Draw k of a source takes the block at place k of a permutation of the
      source's blocks; after the last block a second permutation starts. So
      no block is taken more than `MOST` times.
    * Blocks and draws are joined by (source, block).

    documents: key, source, size, source_size, target, taken, passages (shard,
    draw, first_word, words of each; null if none is taken). pieces: one row
    per document and draw that takes words of it, with shard, draw, cycle (the
    permutation), first_word and words. draws: source, draw, cycle, shard,
    block, block_taken (words). Null texts have size 0, a null source is
    a source of its own, an empty table gives empty results, other columns
    are ignored. The same rows and seed give the same mix.
    """
    sized = materialize(docs.select(F.col(key).alias("_id"), "source", word_count(F.col(text)).alias("size")), "source_mix")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes)
    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    due = F.coalesce(F.col("target") * blocks / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    targets = targets.withColumn("blocks", blocks).withColumn("due", due).withColumn(
        "draws", F.least(blocks * MOST, F.ceil("due").cast("long")))
    # The first ``longer`` blocks of a source have one word more than ``length``.
    some = F.greatest("blocks", F.lit(1))
    targets = targets.withColumn("length", F.greatest(F.floor(F.col("source_size") / some), F.lit(1))).withColumn(
        "longer", F.col("source_size") % some)
    # Where a source's words start in the stream of all words.
    targets = materialize(running_totals(targets, [F.col("source").asc_nulls_last()], F.col("source_size"), "source_start"),
                          "source_mix")

    placed = running_totals(sized, [F.col("source").asc_nulls_last(), F.col("_id")], F.col("size"), "start")
    placed = materialize(
        placed.join(targets, _same_source(placed, targets)).select(
            "_id", placed["source"], "size", "source_size", "target", "length", "longer",
            (F.col("start") - F.col("source_start")).alias("start"), F.xxhash64(placed["source"]).alias("source_key")),
        "source_mix")

    total = targets.agg(F.coalesce(F.sum("draws"), F.lit(0)).alias("n")).first()["n"]
    shards = max(1, -(-total // SHARD_BLOCKS))
    # A large source's draws are dealt out in chunks, so that no task makes them all.
    chunks = targets.where("draws > 0").select(
        "source", "blocks", "draws", "due", "length", "longer",
        F.explode(F.sequence(F.lit(0), F.floor((F.col("draws") - 1) / _CHUNK))).alias("_chunk"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    draws = chunks.repartition(tasks, "source", "_chunk").select(
        "source", "blocks", "due", "length", "longer", F.explode(F.sequence(
            F.col("_chunk") * _CHUNK, F.least(F.col("draws"), (F.col("_chunk") + 1) * _CHUNK) - 1)).alias("draw"))
    draws = draws.withColumn("cycle", F.floor(F.col("draw") / F.col("blocks")))
    source_seed = F.xxhash64("source", "cycle", F.lit(seed))
    draws = draws.withColumn("block", permute(F.col("draw") % F.col("blocks"), F.col("blocks"), source_seed))
    whole = F.col("length") + (F.col("block") < F.col("longer")).cast("long")
    draws = draws.select(
        "source", F.xxhash64("source").alias("source_key"), "draw", "cycle",
        F.pmod(F.xxhash64("source", "draw", F.lit(seed + 1)), F.lit(shards)).cast("int").alias("shard"), "block",
        F.least(whole, F.round((F.col("due") - F.col("draw")) * whole).cast("long")).alias("block_taken")).where("block_taken > 0")
    # Written, so that the join knows how many there are.
    draws = materialize(draws, "source_mix")

    def block_at(place: Column) -> Column:
        longer = F.col("longer") * (F.col("length") + 1)
        return F.when(place < longer, F.floor(place / (F.col("length") + 1))).otherwise(
            F.col("longer") + F.floor((place - longer) / F.col("length")))

    block_start = F.col("block") * F.col("length") + F.least("block", "longer")
    pieces = (placed.where("size > 0")
              .withColumn("block", F.explode(F.sequence(block_at(F.col("start")), block_at(F.col("start") + F.col("size") - 1))))
              .select("_id", "source_key", "block", "start", "size", block_start.alias("block_start"))
              .join(draws.drop("source"), ["source_key", "block"])
              .withColumn("_from", F.greatest("start", "block_start"))
              .withColumn("_to", F.least(F.col("start") + F.col("size"), F.col("block_start") + F.col("block_taken")))
              .where("_from < _to")
              .select(F.col("_id").alias(key), "shard", "draw", "cycle", (F.col("_from") - F.col("start")).alias("first_word"),
                      (F.col("_to") - F.col("_from")).alias("words")))
    taken = pieces.groupBy(F.col(key).alias("_id")).agg(
        F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.struct("shard", "draw", "first_word", "words"))).alias("passages"))
    documents = placed.join(taken, "_id", "left").select(
        F.col("_id").alias(key), "source", "size", "source_size", "target",
        F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "passages")
    return documents, pieces, draws.drop("source_key")


def mixed_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 11,
                   block_words: int = 2048) -> DataFrame:
    """The mix as text: the documents' own columns, one row per passage taken.

    Neighbouring blocks of a document that are taken stay one passage, so most
    documents come whole; white space inside is kept. What is taken twice
    gives two rows. ``n_chars``, where present, is the
    passage's. Documents of which nothing is taken are absent.
    """
    _, pieces, _ = mix_sources(docs, key, text, seed, block_words)
    # One entry per block taken of the document, in order; a document is as long as its own text.
    taken = pieces.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("cycle", "first_word", "words"))).alias("_pieces"))

    def joined(runs: Column, piece: Column) -> Column:
        last = F.try_element_at(runs, F.lit(-1))
        follows = (F.size(runs) > 0) & (last["end"] == piece["first_word"]) & (last["cycle"] == piece["cycle"])
        end = piece["first_word"] + piece["words"]
        grown = F.struct(last["start"].alias("start"), end.alias("end"), piece["cycle"].alias("cycle"))
        new = F.struct(piece["first_word"].alias("start"), end.alias("end"), piece["cycle"].alias("cycle"))
        return F.when(follows, F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(grown))).otherwise(F.concat(runs, F.array(new)))

    runs = F.aggregate("_pieces", F.expr("cast(array() as array<struct<start:bigint,end:bigint,cycle:bigint>>)"), joined)
    rows = docs.join(taken, key).withColumn("_run", F.explode(runs)).drop("_pieces")
    words = F.regexp_extract_all(F.regexp_replace(text, f"^{SPACE}", ""), F.lit(f"{WORD}(?:{SPACE})?"), F.lit(0))
    passage = F.array_join(F.slice(words, (F.col("_run")["start"] + 1).cast("int"),
                                   (F.col("_run")["end"] - F.col("_run")["start"]).cast("int")), "")
    size = word_count(F.col(text))
    whole = (F.col("_run")["start"] == 0) & (F.col("_run")["end"] == size)
    rows = rows.withColumn(text, F.when(whole, F.col(text)).otherwise(passage))
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.char_length(text).cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)
