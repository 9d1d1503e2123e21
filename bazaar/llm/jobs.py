"""The operators applied to the tables of a folder: each takes ``(spark, tables_dir)``.

Where a job learns from labels, rows are held out by a hash of their id, so that
its accuracy can be measured on rows it never saw.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import bpe, languages, linedup, mixture, nearest, neardup, personal, quality, resampling, toxicity, urls
from bazaar.sources.tables import table_path

#: The vocabulary file, in the folder that TOKENIZER_DIR names.
VOCABULARY_FILE = "byte_bpe_50k.json"
NEIGHBOURS = 10


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def fold_of(doc_id: Column, folds: int) -> Column:
    """The part of the corpus a document belongs to, from a checksum of its id written as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def vocabulary(folder: str | None = None) -> bpe.Vocabulary:
    return bpe.Vocabulary.read(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to fetch: the verdict on every URL and the rule behind it."""
    return urls.judge_urls(_table(spark, tables_dir, "pages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document, learned from two thirds of those with a known language."""
    documents = _table(spark, tables_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 3) == 1
    model = languages.learn_languages(documents.where(~held_out))
    found = languages.identify_languages(documents.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_languages")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, with the one of each group to keep."""
    return neardup.near_duplicates(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule statistics of every document and whether it is worth keeping."""
    judged = quality.judge_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "scores"
    )


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return nearest.nearest_vectors(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, NEIGHBOURS)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a balanced mix of the sources takes from every document."""
    mixed = mixture.mix_sources(_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def texts_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document holds."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return linedup.drop_repeated_lines(documents)


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, the spans, and a digest of those with a fixed form."""
    found = personal.find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    fixed = ("email", "ip", "card", "phone")
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ","
    )
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"].isin(*fixed))
    return found.select(
        "doc_id",
        *(number(kind).alias(f"n_{kind}") for kind in fixed),
        F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is to be labelled toxic, learned from four fifths of the labels."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    model = toxicity.learn_toxicity(documents, _table(spark, tables_dir, "labels").where(~held_out))
    scored = toxicity.score_toxicity(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "surprise"
    )


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with digests of its token ids and of the text decoded from them."""
    return bpe.round_trip(_table(spark, tables_dir, "documents").select("doc_id", "text"), vocabulary())


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents, preferring those that resemble the benchmark texts."""
    return resampling.resample_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
