"""Corpus-preparation jobs over the documents and embeddings tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (
    bpe, clusters, language, line_dedup, manifest, mixing, neighbours, quality_model, quality_rules, secret_scan,
    simhash, token_files, toxicity)
from starforge.session import scratch_dir
from starforge.sources.tables import read_table


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Documents of a balanced training mix, with the pass and position of each."""
    docs = read_table(spark, root, "documents")
    return mixing.mix_sources(docs, columns=["doc_id", "source"])


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality_rules.apply_quality_rules(read_table(spark, root, "documents"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def documents_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents with passages cut out that an earlier document holds, and where they were."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_passages(docs).drop("short_repeats")


def _held_out(of: int, is_: int) -> Column:
    """Documents kept from learning: those whose id's CRC32 has remainder ``is_``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == is_


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, by profiles of three quarters of them."""
    docs = read_table(spark, root, "documents")
    profiles = language.learn_profiles(docs.where(~_held_out(4, 2)))
    found = language.identify_language(docs.select("doc_id", "text"), profiles)
    return found.select("doc_id", _held_out(4, 2).alias("held_out"), "lang_pred",
                        F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a document is toxic, learned from two thirds of the labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~_held_out(3, 1))
    scored = toxicity.score_texts(docs, toxicity.learn_toxicity(docs, labels))
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.7).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a document is of good quality, learned from two thirds of the labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~_held_out(3, 1))
    scored = quality_model.score_quality(docs, quality_model.learn_quality(docs, labels))
    return scored.select("doc_id", _held_out(3, 1).alias("held_out"), F.col("quality").alias("score"),
                         (F.col("quality") >= 0.5).cast("int").alias("predicted"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_digests(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode and decode every text: number of ids, digest of the ids, digest of the decoded bytes."""
    decoded = bpe.encode_documents(docs, ranks, decode=True)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token counts and digests of every document, there and back through byte-level BPE."""
    ranks = bpe.read_ranks(vocabulary or tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return token_digests(read_table(spark, root, "documents"), ranks)


def stored_tokens(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Position, length and checksum of every document as read back from compressed token files."""
    with open(vocabulary or tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = scratch_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, root, "documents"), tokenizer, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Merkle manifest of all documents, tried on a copy in which half of them lost their line ends.

    Every document's row is proved against the root; those whose text changed in the copy fail.
    """
    docs = read_table(spark, root, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    found = F.when(altered, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", manifest.hash_fields(*fields, "text").alias("leaf"),
                         manifest.hash_fields(*fields, found).alias("found"))
    proved = manifest.build_manifest(leaves).withColumn("folded_root", manifest.fold("found"))
    return proved.select("doc_id", "leaf", "subroot", "root", manifest.witness_hash().alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every 64-component vector, with exact distances and a digest of the centroid."""
    found = clusters.cluster(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
    centroid = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", centroid.alias("centroid_sha256"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: counts of the known forms, and where all of them are."""
    found = secret_scan.find_secrets(read_table(spark, root, "documents"))
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    known = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select("doc_id", *map(of_kind, secret_scan.PATTERNS), F.sha2(written(known), 256).alias("base_sha256"),
                        written("secrets").alias("spans"))
