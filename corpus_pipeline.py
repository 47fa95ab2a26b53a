"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and works on all that the one before
kept. ``run`` applies them in order, each on the stored result of the last.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplytics.llm import mixing, packing, quality_classifier, simhash, surrogates
from shoplytics.llm.common import stored, table


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text the quality classifier rejects."""
    return quality_classifier.keep_good(docs, table(spark, folder, "labels"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every near-duplicate group.

    Of repeated rows of that document one stays. Rows without a doc_id all stay.
    """
    groups = stored(simhash.near_duplicates(docs, shingle_words=3, max_distance=2), "near-duplicates")
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.join(copies, "doc_id", "left_anti")
    repeated = groups.where("doc_id = component_id").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").union(once)


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates for personal data and secrets."""
    return surrogates.replace_entities(docs, key="documents")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out every source to its share of the mix."""
    return mixing.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn every document into token ids and place these in sequences of 4,096."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("near duplicates", keep_one_of_near_copies),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
