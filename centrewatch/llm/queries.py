"""Corpus jobs over a folder of Parquet tables: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centrewatch.llm.bpe import decode_ids, encode_texts
from centrewatch.llm.common import join_groups, read_corpus
from centrewatch.llm.exact_dedup import exact_duplicates, normalised
from centrewatch.llm.jaccard import similar_documents
from centrewatch.llm.license_scan import scan_licences, train_licences
from centrewatch.llm.sharding import assign_shards
from centrewatch.llm.simhash import near_duplicates
from centrewatch.llm.source_mix import mix_sources
from centrewatch.llm.spelling import count_words, spelling_variants
from centrewatch.llm.suffix_dedup import remove_repeated
from centrewatch.llm.toxicity import REJECT, ToxicityModel, score_toxicity, train_toxicity
from centrewatch.llm.warc import page_number, read_records, write_pages
from centrewatch.llm.whitening import deviation, whiten, whole_vectors
from centrewatch.session import materialize, work_dir

SHARDS = 24
SHINGLE_WORDS, MOST_BITS = 3, 2  # of the near-duplicate groups
OVERLAP_WORDS, OVERLAP_PERCENT = 4, 85  # of documents with overlapping n-grams
VECTOR_SCALE, COMPONENTS = 256, 4  # of whitened embeddings
VOCABULARY = "byte_bpe_multi_50k.tiktoken"
ROW_OVERHEAD = 8  # bytes a row takes besides its text


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document goes in a global shuffle over 24 equally filled shards.

    With each row come its size and its text's CRC-32, by which written shards
    can be checked. ``grown_shard`` stays null: adding a shard reshuffles.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_corpus(spark, folder).select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).cast("long").alias("text_crc32"))
    return assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix to the sources' target weights takes of each document, and for which output shards."""
    documents, _, _ = mix_sources(read_corpus(spark, folder))
    return documents.select("doc_id", "size", "source_size", "target", "taken", "source", "passages")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    docs = read_corpus(spark, folder)
    digests = docs.select("doc_id", F.sha2(normalised(F.col("text")), 256).alias("text_sha256"))
    return exact_duplicates(docs).join(digests, "doc_id")


def _held_out() -> Column:
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Trained on two thirds of the labels; the rest is held out for judging it."""
    return train_toxicity(read_corpus(spark, folder), read_corpus(spark, folder, "labels").where(~_held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a network that has never seen the held-out labels."""
    docs = read_corpus(spark, folder).select("doc_id", "text")
    return score_toxicity(docs, toxicity_model(spark, folder)).select(
        "doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= REJECT).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, read the archives back and list what they hold."""
    path = work_dir(spark, "warc")
    write_pages(read_corpus(spark, folder, "pages"), path)
    records = materialize(
        read_records(spark, path).select(
            page_number("record_id").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"), "payload_digest",
            "record_type", page_number("refers_to").alias("refers_to"), "error"), "warc")
    # A revisit's payload is the one it refers to, as many others may.
    revisits, others = records.where("record_type = 'revisit'"), records.where("record_type != 'revisit'")
    referred = revisits.groupBy("refers_to").agg(F.count("*").alias("revisits"))
    sizes = others.select(F.col("page_id").alias("refers_to"), F.col("payload_bytes").alias("size"))
    sized = join_groups(revisits, materialize(referred.join(sizes, "refers_to", "left"), "warc"), ["refers_to"], "revisits")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error"]
    return sized.withColumn("payload_bytes", F.col("size")).select(*columns).union(others.select(*columns))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document."""
    docs = read_corpus(spark, folder)
    return scan_licences(docs, train_licences(docs))


def token_round_trip(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every text's token ids and of what they decode to."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    texts = read_corpus(spark, folder).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ids = encode_texts(texts, vocabulary, into="text").withColumnRenamed("text", "token_ids").select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    return decode_ids(ids, vocabulary, into="token_ids").select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("token_ids", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprints of three-word shingles, and the groups linked by two bits or fewer."""
    return near_duplicates(read_corpus(spark, folder), SHINGLE_WORDS, MOST_BITS).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    return remove_repeated(read_corpus(spark, folder)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def word_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of seven letters or more, with the far more frequent word it is a misspelling of, if any."""
    vocabulary = materialize(count_words(read_corpus(spark, folder)), "spelling")
    return spelling_variants(vocabulary)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first four whitened components of every embedding, in steps of 1/256, one row each."""
    rows = whole_vectors(read_corpus(spark, folder, "embeddings"), "embedding", VECTOR_SCALE)
    whitened, fit = whiten(rows, "vec_id", "embedding", COMPONENTS)
    kept = [] if fit is None else list(fit.variances)
    whitened = materialize(whitened, "whitening")
    pairs = [(i, j) for i in range(len(kept)) for j in range(i + 1)]
    error = 0.0
    if pairs:
        covariances = whitened.where("first").agg(*[
            F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
        error = max(abs(c - (i == j)) for c, (i, j) in zip(covariances, pairs))
    shares = F.array(*[F.lit(float(v / fit.total)) for v in kept]).cast("array<double>")
    apart = deviation(F.col("embedding"), fit) if fit else F.lit(None).cast("long")
    return whitened.select("vec_id", apart.alias("deviation"), F.posexplode("whitened").alias("_at", "whitened")).select(
        "vec_id", (F.col("_at") + 1).alias("component"), F.lit(fit.n if fit else 0).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("_at")).alias("explained"), F.lit(float(error)).alias("identity_error"))


def overlapping_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that share at least 85% of their four-word shingles, directly or through others."""
    return similar_documents(read_corpus(spark, folder), OVERLAP_WORDS, OVERLAP_PERCENT)
