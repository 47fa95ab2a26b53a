"""The package's named queries: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm import (
    line_dedup, manifest, mixing, nearest, packing, phrases, quality_classifier, quality_rules, sharding,
    simhash, surrogates, token_counts)
from shoplytics.llm.common import stored, table, word_count


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle_words=3, max_distance=2)


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text counts and the verdict of the certified quality rules."""
    return quality_rules.apply_quality_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Every document's shard and slot; shards hold equally many documents, give or take one."""
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = sharding.assign_shards(stored(docs, "document-sizes"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2, 3, repeating."""
    sized = stored(table(spark, folder, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    return mixing.with_copies(sized, mixing.mix_plan(sized)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score; a fifth of the documents is held out from learning."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scores = quality_classifier.score_quality(docs, labels, learn_from=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= quality_classifier.ACCEPTED).cast("int").alias("predicted"))


def pseudonymous_documents(spark: SparkSession, folder: str, key: str = "documents") -> DataFrame:
    """All documents with personal data and secrets replaced by consistent surrogates."""
    return surrogates.replace_entities(table(spark, folder, "documents"), key)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document piece's place in token sequences of 4,096, with a checksum of its ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer, keep=F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens under a unigram vocabulary."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(table(spark, folder, "documents"), vocabulary)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's leaf and proof in the corpus manifest, checked against a copy in which a third lost their capitals."""
    docs = table(spark, folder, "documents")
    leaf = lambda text: manifest.digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    proved = manifest.manifest(docs.select("doc_id", "lang", leaf(F.col("text")).alias("leaf"), F.when(
        changed, leaf(F.translate("text", ascii_uppercase, ascii_lowercase))).alias("changed_leaf")))
    folded = manifest.fold(F.coalesce("changed_leaf", "leaf"), F.col("proof"))
    return proved.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest(F.col("proof")).alias("proof_sha256"),
                         folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of lines, how many of them earlier documents hold already, and a digest of the rest."""
    kept = line_dedup.drop_repeated_lines(table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best collocations of each language, of phrases that occur 30 times or more."""
    return phrases.mine_phrases(table(spark, folder, "documents"))
