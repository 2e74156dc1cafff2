"""Ready-to-run corpus jobs, each a function of (spark, folder of Parquet tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postmill.llm import mixing, near_vectors, packing, passages, pieces, quality, sharding, similarity_join, url_filter, vector_codes
from postmill.operators.ranking import global_rank
from postmill.session import materialize
from postmill.sources.archive import read_table

ALLOWED = ("org/", "com/fr/")
BLOCKED = ("example.org/es/", "example.org/en/1", "com/de/")
SHARDS = 40
ROW_OVERHEAD = 16  # bytes a record takes besides its text


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(key: str = "doc_id") -> Column:
    """A third of all documents, never learned from."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(3)) == 1


def judge_pages(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by the longest URL rule that fits it."""
    judged = url_filter.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), ALLOWED, BLOCKED)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def link_similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the class of documents it is 75% similar to, directly or by links."""
    return similarity_join.similar_documents(read_table(spark, root, "documents"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's shard and place in it; the shards hold near-equal bytes."""
    text = F.col("text")
    rows = read_table(spark, root, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"),
        F.xxhash64(text).alias("text"),
    )
    return sharding.assign_shards(rows, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, by a model that never saw the held-out third."""
    docs = read_table(spark, root, "documents")
    model = quality.train(docs, read_table(spark, root, "labels").filter(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality.score("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def encode_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to the same text."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    decoded = pieces.decode_documents(pieces.encode_documents(docs, model), model)
    same = F.coalesce("text", F.lit("")) == F.col("decoded")
    return decoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", same.alias("round_trip"))


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur again anywhere."""
    found = passages.find_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(passages.kept_bytes("text"), 256).alias("kept_sha256"),
    )


def link_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its number of near duplicates (cosine of 0.95) and their class."""
    return near_vectors.near_vectors(read_table(spark, root, "embeddings"))


def words(text: str) -> Column:
    """Number of words of a text, split at ASCII white space; 0 for a null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_document_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document go into a mix as large as all documents.

    Sources, in order of name (null last), weigh 1, 2, 3, 1 and so on; none is
    repeated more than three times.
    """
    docs = materialize(read_table(spark, root, "documents").select("doc_id", "source", words("text").alias("size")))
    sources = docs.select("source").distinct().withColumn("_last", F.col("source").isNull())
    weights = global_rank(sources, ["_last", "source"]).select("source", ((F.col("rank") - 1) % 3 + 1).alias("weight"))
    mixed = mixing.mix_sources(docs, weights, max_epochs=3)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def compress_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding as 16 codebook entries, its error, and the errors of each label together."""
    vectors = read_table(spark, root, "embeddings")
    codebooks = vector_codes.train_codebooks(vectors)
    if codebooks is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = materialize(vector_codes.compress_vectors(vectors, codebooks).select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"))
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(labels, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebooks.digest()).alias("codebooks_sha256"))
