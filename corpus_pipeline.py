"""From raw documents to training tokens, in five stages.

Each stage takes what the one before it kept: ``(spark, docs, tables_dir)``.
All but the last return the columns of ``documents``; between two stages the
documents are written as Parquet and read again, so that a lost executor costs
one stage's work at most.  Decisions are joined to the texts by sorting both, at
any size, so that the need for memory and disk is known from small runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bazaar.llm import bpe, jobs, languages, linedup, mixture, neardup
from bazaar.llm.storage import stored
from bazaar.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts in no language, those without letters, and name the main language of texts that lack one.

    Texts in several languages stay.
    """
    model = languages.learn_languages(docs)
    others = [c for c in docs.columns if c != "text"]
    found = languages.identify_languages(docs.select("text", F.struct(*others).alias("row")), model, keep_text=True)
    # without any labelled text all languages are unknown, and only texts without letters, null by now, can be told
    known = F.col("lang_pred") != languages.UNKNOWN if model.languages else F.col("text").isNotNull()
    named = found.where(known).select("text", "row.*", F.nullif("lang_pred", F.lit(languages.UNKNOWN)).alias("found_lang"))
    return named.select(*(F.coalesce("lang", "found_lang").alias("lang") if c == "lang" else c for c in docs.columns))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Delete passages that an earlier document holds, and documents of which nothing is left."""
    cut = linedup.drop_repeated_lines(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where((F.col("n_cut") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, one with the least ``doc_id``.

    Rows are numbered and judged one by one, as ids may be missing or stand for different texts.
    """
    # stored, so that a row has the same number in every pass
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")), "numbered-rows")
    groups = neardup.near_duplicates(rows.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text")))
    members = groups.select(F.col("doc_id").alias("number"), "component_id").join(
        rows.select("number", F.col("row.doc_id").alias("doc_id")), "number"
    )
    order = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "number")
    kept = stored(members.groupBy("component_id").agg(F.min(order).alias("first")).select("first.number"), "rows-to-keep")
    return rows.join(kept.hint("merge"), "number", "left_semi").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop or repeat documents so that each source has its share of the words."""
    # ids may be missing or stand for different texts, so each row is known by all that the mix depends on
    key = F.xxhash64("doc_id", "source", "text")
    mixed = mixture.mix_sources(docs.select(key.alias("doc_id"), "source", "text"))
    copies = mixed.groupBy(F.col("doc_id").alias("mixed_row")).agg(F.max("copies").alias("copies"))
    taken = stored(copies.where("copies > 0"), "copies-to-take")
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    joined = rows.join(taken.hint("merge"), F.col("key") == F.col("mixed_row"))
    return joined.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with proof that they decode to its text."""
    return bpe.tokenize(docs.select("doc_id", "lang", "source", "text"), jobs.vocabulary())


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
