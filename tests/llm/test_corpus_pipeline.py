"""The pipeline's stages on odd rows. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, copies int, score double"
RANDOM = random.Random(8)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(2, 7))) + RANDOM.choice(["", "", "", "", "."]) for _ in range(300)]


def prose(words: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=words))


def write_corpus(spark, folder: str, texts: dict) -> None:
    rows = [(i, text, None if i == 3 else "en", [None, "a", "b"][i % 3], None, "own", 7, 0.1) for i, text in texts.items()]
    rows += [rows[0], rows[5], (None, None, None, None, None, None, None, None), (None, prose(70), "en", "a", 1, "own", 7, 0.1)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    known = [(i, 1, 0) for i in texts if i < 100 and i % 2] + [(0, None, None), (None, 1, 0)]
    spark.createDataFrame(known, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")


def test_every_stage_takes_effect_and_keeps_the_columns(spark, tmp_path):
    texts = {i: prose(20_000 if i % 20 == 1 else RANDOM.randint(30, 400)) for i in range(200)}
    junk = {i: re.sub(" ", " | # ", prose(80)) for i in range(200, 260)}
    long = prose(20_000)
    mail = prose(40) + " ann.b@corp.example " + prose(40)
    write_corpus(spark, str(tmp_path), texts | junk | {300: texts[7], 301: long, 302: long, 303: mail, 304: "", 305: None})
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
        assert docs.columns == columns
        seen[name] = [(r["doc_id"], r["text"]) for r in docs.collect()]

    good = {i for i, _ in seen["quality classifier"]}
    assert set(texts) | {300, 301, 302, 303} <= good and len(good & set(junk)) <= 3
    single = [i for i, _ in seen["near duplicates"] if i is not None]
    assert len(single) == len(set(single)) and set(texts) | {301, 303} <= set(single) and not {300, 302} & set(single)
    safe = dict(seen["personal data"])
    assert "ann.b@" not in safe[303] and "@mail-" in safe[303] and safe[301] == long
    assert {i for i, _ in seen["source mix"]} <= set(safe)

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).collect()
    assert sum(r["piece"] == 0 for r in packed) == len(seen["source mix"])


def test_an_empty_corpus_gives_an_empty_result(spark, tmp_path):
    spark.createDataFrame([], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
