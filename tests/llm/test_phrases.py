"""Collocations against a plain count of all phrases. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from shoplytics.llm import phrases

DOCS = "doc_id long, text string, lang string, n long, word string, phrase string"


def expected(rows, min_count: int, max_words: int, top: int):
    counts = {}
    for lang, text in rows:
        count = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            count.update(tuple(words[i:i + size]) for size in range(1, max_words + 1) for i in range(len(words) - size + 1))
    for lang, count in counts.items():
        n = sum(times for phrase, times in count.items() if len(phrase) == 1)
        found = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= min_count}
        dropped = {phrase[i:j] for phrase, a in found.items() for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)
                   if j - i < len(phrase) and 100 * a >= 80 * found[phrase[i:j]]}
        scored = []
        for phrase, a in found.items():
            if phrase not in dropped:
                score, _, l, r = min((2_000_000 * a // (count[phrase[:k]] + count[phrase[k:]]), k, count[phrase[:k]], count[phrase[k:]])
                                     for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, n, -score


def texts(rng: random.Random):
    words = ["the", "The", "of", "a", "é", "É", "中文", "B2", "x-y", "(z)", "'", "|"] + [f"w{i}" for i in range(3)]
    fixed = ["new york city hall", "New York, city", "of the of the of the", "a a a a a a"]
    for i in range(600):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else " ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(rng.randint(1, 9))]
        yield rng.choice(["en", "en", "en", "fr", None, "und"]), "".join(part + rng.choice([". ", ",", "\n", " ", "\t", "\r\n", "!", " ; "]) for part in parts)
    yield from [("en", None), ("de", ""), (None, " "), ("en", "the of a " * 20_000), ("fr", "..."), ("en", "w1"), ("en", "w1")]


@pytest.mark.parametrize("group_size", [phrases.GROUP_SIZE, 500])
def test_phrases_equal_a_plain_count(spark, group_size):
    rows = list(texts(random.Random(4)))
    docs = spark.createDataFrame([(i, text, lang, 1, "own", "own") for i, (lang, text) in enumerate(rows)], DOCS).repartition(5)
    got = phrases.mine_phrases(docs, min_count=20, top=100, group_size=group_size).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows, 20, 4, 100))
    assert max(r.rank for r in got) == 100


def test_no_documents(spark):
    result = phrases.mine_phrases(spark.createDataFrame([], DOCS))
    assert result.count() == 0 and result.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def test_memory_of_a_task_is_bounded_over_all_languages():
    def tables():
        for i in range(300):
            held.append(pa.total_allocated_bytes() - before)
            yield pa.table({"lang": [f"l{i % 100}"] * 2000, "text": [b"%d-%d" % (i, j // 2) for j in range(2000)], "n": [1, 2] * 1000})

    before, held, most = pa.total_allocated_bytes(), [], 1 << 20
    sums = Counter()
    for table in phrases._summed(tables(), most):
        sums.update({(lang, word): n for lang, word, n in zip(*(table[c].to_pylist() for c in ("lang", "text", "n")))})
        del table
    assert sums == {(f"l{i % 100}", b"%d-%d" % (i, j)): 3 for i in range(300) for j in range(1000)}
    assert max(held) < 4 * most
