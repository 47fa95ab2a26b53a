"""Line deduplication against a plain count over all lines. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from shoplytics.llm import line_dedup

DOCS = "doc_id long, text string, key string, keys string, dropped int, kept_text string"
SPACES = " \t\n\x0b\f\r"


def key(line: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACES))


def expected(rows):
    """Each row's kept text, number of lines and number of dropped lines."""
    holders = defaultdict(set)
    for i, text in rows:
        if i is not None:
            for line in (text or "").split("\n"):
                holders[key(line)].add(i)
    for i, text in rows:
        lines = (text or "").split("\n")
        gone = lambda line: i is not None and len(key(line)) >= 10 and min(holders[key(line)]) != i
        yield i, "\n".join(line for line in lines if not gone(line)), len(lines), sum(map(gone, lines))


def rows():
    rng = random.Random(3)
    lines = ["x" * n + " shared" for n in range(40)] + ["short", "", "   ", "ÄÖÜ éè 中文 x", "äöü ÉÈ 中文 X", " ten chars"]
    texts = ["\n".join(rng.choice(["", " ", "\t"]) + rng.choice([str.upper, str.lower, str])(rng.choice(lines)) + rng.choice(["", "\r"])
                       if rng.random() < 0.5 else f"line {rng.random()} alone" for _ in range(rng.randint(1, 12))) for _ in range(400)]
    long = "\n".join(f"sentence {i % 3_000} of a long text" for i in range(20_000))
    texts += [None, None, "", "\n\n", long, long + "\n" + long, "one line alone that repeats\n" * 3, "all of it shared", "all of it shared"]
    return [*enumerate(texts), (7, "all of it shared\nmore of the seventh"), (None, "all of it shared"), (None, None)]


@pytest.mark.parametrize("max_bits", [line_dedup.MAX_BITS, line_dedup.MIN_BITS])
def test_lines_stay_where_they_come_first(spark, max_bits):
    given = rows()
    docs = spark.createDataFrame([(*row, "a", "b", 1, "c") for row in given], DOCS).repartition(9)
    result = line_dedup.drop_repeated_lines(docs, max_bits=max_bits)
    assert result.columns == ["doc_id", "text", "key", "keys", "dropped", "kept_text", "n_lines", "n_dropped"]
    got = [(r.doc_id, r.kept_text, r.n_lines, r.n_dropped) for r in result.collect()]
    order = lambda row: (row[0] is None, row[0] or 0, *row[1:])
    assert sorted(got, key=order) == sorted(expected(given), key=order)


def test_filters_pass_every_repeated_line_and_few_others(spark):
    texts = [(i, "\n".join(f"line {j} of its own" for j in range(i * 50, i * 50 + 51))) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(12)
    keys = spark.createDataFrame(
        [(r.doc_id, b"".join({line_dedup.line_key(line.encode(), 10) for line in r.text.split("\n")})) for r in docs.collect()],
        "doc_id long, keys binary").repartition(12)
    suspects = {(r.doc_id, bytes(r.key)) for r in line_dedup.suspected_lines(keys, line_dedup.MAX_BITS).collect()}
    shared = {(i, line_dedup.line_key(f"line {j} of its own".encode(), 10)) for i in range(200) for j in (i * 50, i * 50 + 50) if 0 < j < 10_000}
    assert shared <= suspects and len(suspects) < len(shared) + 100


def test_no_documents(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0
