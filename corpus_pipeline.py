"""From raw documents to tokens: the corpus operators applied one after another.

Each stage takes (spark, docs, folder), where ``folder`` holds the corpus
tables, and works on all rows its predecessor kept. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from centrewatch.llm.bpe import encode_texts
from centrewatch.llm.common import read_corpus
from centrewatch.llm.exact_dedup import exact_duplicates
from centrewatch.llm.queries import MOST_BITS, SHINGLE_WORDS, VOCABULARY, toxicity_model
from centrewatch.llm.simhash import near_duplicates
from centrewatch.llm.source_mix import mixed_passages
from centrewatch.llm.toxicity import REJECT, score_toxicity
from centrewatch.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents whose toxicity score stays below the rejection mark."""
    scored = score_toxicity(docs, toxicity_model(spark, folder), into="_toxicity")
    return scored.where(F.col("_toxicity") < REJECT).drop("_toxicity")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    copies = materialize(exact_duplicates(docs).where("not kept").select("doc_id"), "pipeline")
    return docs.join(copies, "doc_id", "left_anti")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest doc_id, of each near-duplicate group."""
    groups = near_duplicates(docs, SHINGLE_WORDS, MOST_BITS)
    copies = materialize(groups.where("doc_id != component_id").select("doc_id"), "pipeline")
    return docs.join(copies, "doc_id", "left_anti")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take passages from each source until the sources have their target weights."""
    return mixed_passages(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode every passage; token ids are packed as little-endian uint32."""
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return encoded.select("doc_id", "lang", "source", F.coalesce(F.length("token_ids") / 4, F.lit(0)).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each result written before the next stage reads it."""
    docs = read_corpus(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"pipeline/{name}")
    return docs
