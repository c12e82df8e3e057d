"""Each operator applied to whole tables: functions of (spark, folder), the folder holding ``<name>.parquet``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerpulse.llm import languages, licenses, mixing, packing, quality, search, simhash, spellings, spotsigs, surrogates, token_files, toxicity, whitening
from dealerpulse.llm.training import labelled_sample
from dealerpulse.session import new_work_dir

END_ID = 1
TRAINING_DOCUMENTS = 6000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """A tokenizer's description, from the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def _remainder(parts: int):
    """Which of ``parts`` equal shares a document's id falls into."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner products for every twentieth vector."""
    return search.top_inner_products(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and read every document's ids back from them."""
    work = new_work_dir(spark, "token-files")
    return token_files.read_token_files(token_files.write_token_files(_table(spark, folder, "documents"), tokenizer("word_bpe_49k.json"), work, END_ID))


def toxic_documents(spark: SparkSession, folder: str, toxic_from: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    documents, held_out = _table(spark, folder, "documents"), _remainder(3) == 1
    model = toxicity.fit_toxicity(labelled_sample(documents, _table(spark, folder, "labels"), "toxic", ~held_out, TRAINING_DOCUMENTS))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxic_from).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 ids."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), END_ID)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of all sources takes."""
    return mixing.taken_words(*mixing.mix_sources(_table(spark, folder, "documents")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how far it follows an edit of half the text."""
    return spotsigs.edit_fingerprints(_table(spark, folder, "documents"))


def private_data_replaced(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data and secrets replaced by surrogates."""
    return surrogates.replace_private(_table(spark, folder, "documents"), surrogate_key())


def surrogate_key() -> str:
    """The key that surrogates follow from: SURROGATE_KEY, which a deployment sets, or a fixed one."""
    return os.environ.get("SURROGATE_KEY", "dealerpulse")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    return simhash.near_copies(_table(spark, folder, "documents"))


def fitted_quality(documents: DataFrame, labels: DataFrame) -> quality.LineLabeller:
    """The quality model, learned from four fifths of the labelled documents."""
    return quality.fit_quality(labelled_sample(documents, labels, "quality", _remainder(5) != 0, TRAINING_DOCUMENTS))


def document_quality(spark: SparkSession, folder: str, good_from: float = 0.3) -> DataFrame:
    """Quality of every document."""
    documents = _table(spark, folder, "documents")
    scored = quality.score_quality(documents, fitted_quality(documents, _table(spark, folder, "labels")))
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= good_from).cast("int").alias("predicted"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's place on each of up to 16 principal components, a row for each component."""
    vectors = _table(spark, folder, "embeddings").select("vec_id", whitening.whole_numbers(F.col("embedding")).alias("x")).where("x is not null")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = whitening.fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], schema)
    explained = F.lit((model.variances / model.total_variance).tolist()) if len(model.variances) else F.array().cast("array<double>")
    return whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(model.fit.n).cast("long").alias("n"), F.col("deviation").cast("long").alias("deviation"),
        "whitened", F.get(explained, F.col("place")).alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every common word of all documents with the commoner spelling it is a variant of."""
    return spellings.group_spellings(spellings.count_words(_table(spark, folder, "documents")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known one."""
    documents, held_out = _table(spark, folder, "documents"), _remainder(3) == 1
    predicted = languages.predict_languages(documents, languages.fit_languages(documents, ~held_out))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
