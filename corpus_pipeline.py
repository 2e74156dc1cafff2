"""From raw documents to packed training sequences, in four stages.

``STAGES`` lists (name, function of (spark, docs, folder)). Each stage works on
what the one before kept; :func:`run` writes every result as Parquet to the
shared checkpoint folder and reads it again, so that a lost executor costs one
stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmill.llm import packing, passages, quality, queries, similarity_join
from postmill.session import run_folder
from postmill.sources.archive import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality model, learned from ``labels``, scores below 0.5."""
    labels = read_table(spark, root, "labels").filter(~queries.held_out())
    return docs.filter(quality.score("text", quality.train(docs, labels)) >= 0.5)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row, that of the smallest doc_id, of every class of near copies.

    Rows are told apart by doc_id and text: a doc_id may come twice or be null.
    A row without a doc_id is kept if its class has no other. Classes go by a hash of
    64 bits; two rows that share it by chance both stay.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text")).withColumn("_apart", F.xxhash64("text", "doc_id", F.lit(1)))
    classes = similarity_join.similar_documents(rows, key="_row").select("_row", "component_id").distinct()
    named = classes.join(rows.select("_row", "doc_id").distinct(), "_row")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"].alias("_row"))
    return rows.join(first, "_row", "left_semi").dropDuplicates(["_row", "_apart"]).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 200 bytes or more that occur again; drop documents with nothing left."""
    found = passages.find_repeats(docs).withColumn("text", passages.kept_text("text"))
    changed = F.size("repeats") > 0
    kept = found.filter(~changed | (F.length(F.trim("text")) > 0))
    return kept.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into sequences of 1024 tokens; one row per piece, with its token ids."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``root``."""
    docs = read_table(spark, root, "documents")
    folder = run_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
