"""Prepare a text corpus for training: from raw documents to token ids.

Five stages, each written to storage before the next one reads it:

1. language: drop documents in no known language; fill in missing language labels.
2. near duplicates: keep one document of every group.
3. repeated passages: cut out passages that an earlier document holds; drop emptied documents.
4. mixture: repeat smaller sources within a limit until sources are balanced.
5. tokens: encode every document and check that it decodes to its text.

All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import bpe, jobs, language, line_dedup, mixing, simhash
from starforge.session import materialize
from starforge.sources.tables import read_table

# Even one-word documents of a known language are nearer to its profile than this.
LEAST_LIKENESS = 0.2


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is near the profile of a language; those without letters go."""
    found = language.identify_language(docs, language.learn_profiles(docs))
    kept = found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= LEAST_LIKENESS))
    return kept.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near-duplicates."""
    return simhash.keep_first(docs).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones hold; n_chars follows the text."""
    cut = line_dedup.drop_repeated_passages(docs)
    kept = cut.where(F.col("removed_passages").isNull() | (F.trim("text") != ""))
    return kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def balanced_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of smaller sources repeated within the limit."""
    return mixing.mix_sources(docs).select(*docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document, there and back through byte-level BPE."""
    return jobs.token_digests(docs, bpe.read_ranks(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("mixture", balanced_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each one's result written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
