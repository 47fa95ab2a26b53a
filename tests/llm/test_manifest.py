"""The Merkle manifest against a plain build of the same trees. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import zlib

from pyspark.sql import functions as F

from shoplytics.llm import manifest, queries

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tree long, root string"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    values = (None if row[k] is None else str(row[k]) for k in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def proofs(digests: list[str]) -> tuple[str, list[str]]:
    """The root over some digests, and for each of them its siblings up to the root."""
    siblings, spots = ["" for _ in digests], list(range(len(digests)))
    while len(digests) > 1:
        for i, spot in enumerate(spots):
            run = digests[spot // 8 * 8:spot // 8 * 8 + 8]
            siblings[i] += "".join(run[:spot % 8] + run[spot % 8 + 1:])
        digests = [sha("".join(digests[i:i + 8])) for i in range(0, len(digests), 8)]
        spots = [spot // 8 for spot in spots]
    return digests[0], siblings


def test_manifest_equals_plain_trees(spark, tmp_path):
    sizes = {None: 9, "": 1, "de": 65, "en": 700, "fr": 8, "中": 64, "\U0001F600": 2, "ab": 3, "ac": 3, "ad": 1}
    rows = [(i * 7 % 10_007, None if i % 50 == 3 else "Ä b C" * (i % 5), lang, None if i % 9 == 0 else "s", i or None, 5, "own")
            for i, lang in enumerate(lang for lang, n in sizes.items() for _ in range(n))]
    rows.append((10_008, "Long " * 50_000, "en", "s", 0, None, None))
    spark.createDataFrame(rows, DOCS).repartition(7).write.parquet(f"{tmp_path}/documents.parquet")
    given = [dict(zip(("doc_id", "text", "lang", "source", "n_chars"), row)) for row in rows]
    langs = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: sorted((d for d in given if d["lang"] == lang), key=lambda d: d["doc_id"]) for lang in langs}
    inner = {lang: proofs([leaf(d) for d in trees[lang]]) for lang in langs}
    root, outer = proofs([inner[lang][0] for lang in langs])
    expected = {}
    for lang, above in zip(langs, outer):
        for d, below in zip(trees[lang], inner[lang][1]):
            intact = zlib.crc32(str(d["doc_id"]).encode()) % 3 != 0 or (d["text"] or "").encode().lower() == (d["text"] or "").encode()
            expected[d["doc_id"]] = (leaf(d), inner[lang][0], root, sha(below + above), intact)
    got = queries.document_manifest(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got} == expected
    assert all((r.folded_root == root) == r.verified for r in got)


def test_repeated_rows_missing_ids_and_no_rows(spark):
    rows = [(1, "en", "x"), (1, "en", "x"), (1, "en", "a"), (None, "en", "n"), (None, None, "n")]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string")
    proved = manifest.manifest(leaves).select("leaf", "subroot", "root", manifest.fold(F.col("leaf"), F.col("proof")).alias("folded"))
    got = proved.collect()
    subroot = sha("naxx")
    assert sorted(r.leaf for r in got) == ["a", "n", "n", "x", "x"]
    assert {r.subroot for r in got} == {subroot, "n"} and {r.root for r in got} == {r.folded for r in got} == {sha("n" + subroot)}
    none = manifest.manifest(leaves.where("false"))
    assert none.count() == 0 and none.columns == ["doc_id", "lang", "leaf", "subroot", "root", "proof"]
