"""From raw documents to packed training sequences: filter, drop near copies, hide private data, mix, pack.

Every stage takes (spark, docs, folder) and returns a table that is written as Parquet and read again as the next
stage's documents.  ``folder`` holds the other input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerpulse.llm import mixing, packing, quality, queries, simhash, surrogates
from dealerpulse.llm.storage import materialise, pass_few_texts

GOOD_FROM = 0.3


def drop_bad_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose lines are mostly good."""
    pass_few_texts(spark)
    model = queries.fitted_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.keep_good(docs, model, GOOD_FROM)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Documents without an id belong to no group and stay; of rows that repeat both id and text one stays.
    """
    pass_few_texts(spark)
    groups = simhash.near_copies(docs)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("copy_id")).distinct()
    kept = docs.join(copies, docs["doc_id"] == copies["copy_id"], "left_anti").withColumn("text_hash_", F.xxhash64("text"))
    same = Window.partitionBy("doc_id", "text_hash_").orderBy("text_hash_")
    return kept.withColumn("nth_", F.row_number().over(same)).where("nth_ = 1").select(*docs.columns)


def hide_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets."""
    return surrogates.replace_private(docs, queries.surrogate_key()).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as a mix of all sources takes them."""
    pass_few_texts(spark)
    return mixing.mixed_documents(docs, *mixing.mix_sources(docs)).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents with their ids and their places in sequences of 2048 ids."""
    pass_few_texts(spark)
    return packing.pack_documents(docs, queries.tokenizer("byte_bpe_50k.json"), queries.END_ID, with_ids=True, remembered_words=200_000)


STAGES = [
    ("quality", drop_bad_documents),
    ("near copies", drop_near_copies),
    ("private data", hide_private_data),
    ("mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents below ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
