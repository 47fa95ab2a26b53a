"""Operators on documents against brute force, on small and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from shoplytics.llm import mixing, packing, quality_classifier, quality_rules, sharding, simhash, surrogates

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, copies int"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdefghij", k=RANDOM.randint(1, 7))) for _ in range(300)]


def prose(words: int) -> str:
    return " ".join(RANDOM.choices(WORDS, k=words))


def documents(spark, texts, sources=("a", "b", None), ids=None):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, text, "en", sources[n % len(sources)], 0, "own", 7)
            for n, (i, text) in enumerate(zip(ids or range(len(texts)), texts))]
    return spark.createDataFrame(rows, DOCS)


LONG = prose(20_000)
ODD = [None, "", " \n\t", "one", "One", "two words", LONG, LONG, prose(60) + " Ünï cödé 中文", "a b c a b c a b c"]


@pytest.fixture(scope="module")
def odd(spark):
    return documents(spark, [*ODD, "no id"], ids=[*range(len(ODD)), None]).cache()


# --- near duplicates


def fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies_share_a_golay_index():
    rng = np.random.default_rng(0)
    words = rng.integers(0, 1 << 23, 50_000)
    a, b = rng.integers(0, 23, (2, len(words)))
    near, other = (simhash.golay_indices(w) for w in (words, words ^ (1 << a) ^ np.where(a == b, 0, 1 << b)))
    assert ((near[:, :, None] == other[:, None, :]) & (near[:, :, None] >= 0)).any(axis=(1, 2)).all()


def components(prints: dict[int, int], distance: int) -> dict[int, int]:
    least = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if bin(prints[i] ^ prints[j]).count("1") <= distance and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def test_near_duplicates_match_brute_force(spark, odd):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(odd).collect()}
    prints = {i: fingerprint(text) for i, text in enumerate(ODD)}
    assert {i: int(found[i]["fingerprint"], 16) for i in prints} == prints
    assert {i: found[i]["component_id"] for i in prints} == components(prints, 2)
    assert found[None]["component_id"] is None
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 2])
@pytest.mark.parametrize("crowd", [3, 64])
def test_links_connect_the_same_groups_in_crowded_buckets(spark, monkeypatch, distance, crowd):
    monkeypatch.setattr(simhash, "CROWD", crowd)
    prints = {RANDOM.getrandbits(64) for _ in range(4)}
    for base in list(prints):
        for _ in range(20):
            flipped = base
            for bit in RANDOM.sample(range(64), RANDOM.randint(1, 3)):
                flipped ^= 1 << bit
            prints.add(flipped)
    signed = [p - (1 << 64) if p >> 63 else p for p in sorted(prints)]
    links = simhash._links(spark.createDataFrame([(p,) for p in signed], "fp long"), distance)
    roots = {r["node"]: r["root"] for r in simhash.connected_components(links).collect()}
    expected = components({p: p & (1 << 64) - 1 for p in signed}, distance)
    assert {p: roots.get(p, p) for p in signed} == expected


# --- quality


def test_text_counts_match_brute_force(spark):
    texts = [*ODD, "x y\nx y\n \n\nx  y", "#a# b|c <d>", " ".join(["a b c d"] * 30), prose(80) + "\n" + prose(3)]
    found = {r["doc_id"]: r for r in quality_rules.measure(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {j + k for j in range(len(words) - 2) if windows[tuple(words[j:j + 3])] > 1 for k in range(3)}
        assert [found[i][name] for name in quality_rules.COUNTS] == [
            len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len(repeated)]
        assert found[i]["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_binomial_bound_matches_the_sum(spark):
    cases = [(k, n, p) for n in (1, 5, 300, 20_000) for p in (0.0125, 0.2) for k in (0, 1, int(n * p * 0.7)) if k < n * p]
    for k, n, p in cases:
        exact = sum(math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p)
                             + (n - i) * math.log1p(-p)) for i in range(k + 1))
        value = spark.range(1).select(quality_rules.binomial_cdf(F.lit(k), F.lit(n), p)).first()[0]
        assert value == pytest.approx(exact, rel=1e-7)


def test_rules_reject_bad_text_and_few_good_documents(spark):
    good = [prose(70) for _ in range(900)]
    bad = [re.sub(" ", "*** ", prose(70)) for _ in range(60)]
    docs = documents(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i < 900)) for i in range(960)], "doc_id long, quality int")
    verdict = {r["doc_id"]: r["kept"] for r in quality_rules.apply_quality_rules(docs, labels).collect()}
    assert sum(not verdict[i] for i in range(900)) <= 45
    assert not any(verdict[i] for i in range(900, 960))
    few = quality_rules.apply_quality_rules(docs, labels.where("doc_id < 100"))
    assert few.where("kept").count() == 960  # too few labels to certify any cutoff


def test_classifier_ranks_held_out_documents(spark):
    good, bad = [prose(60) for _ in range(600)], [re.sub(" ", " | ", prose(60)) for _ in range(150)]
    docs = documents(spark, good + bad + ["", None])
    labels = spark.createDataFrame([(i, int(i < 600)) for i in range(0, 750, 3)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in quality_classifier.score_quality(
        docs, labels, learn_from=F.col("doc_id") % 2 == 0).collect()}
    assert all(0 <= s <= 1 for s in scores.values()) and scores[750] == scores[751]
    right = [(scores[i] >= 0.3) == (i < 600) for i in range(1, 750, 2)]
    assert sum(right) / len(right) > 0.95
    assert {r["score"] for r in quality_classifier.score_quality(docs, labels.limit(0)).collect()} == {0.5}


def test_keeping_good_texts_agrees_with_their_scores(spark):
    texts = [prose(60) for _ in range(100)] + [re.sub(" ", " | ", prose(60)) for _ in range(40)] + ["", None]
    docs = documents(spark, texts)
    docs = docs.union(docs.limit(3)).withColumn("features", F.lit("own"))
    labels = spark.createDataFrame([(i, 1) for i in range(0, 100, 3)], "doc_id long, quality int")
    kept = quality_classifier.keep_good(docs, labels)
    accepted = quality_classifier.score_quality(docs, labels).where("score >= 0.3")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in accepted.collect())
    assert quality_classifier.keep_good(docs, labels.limit(0)).count() == docs.count()


# --- mixing, sharding, packing


def test_targets_are_filled_up_to_the_cap(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1), (None, 0)], "source string, size long")
    found = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    assert found == {"a": 30.0, "b": pytest.approx(978), "c": 3.0, None: 0.0}


def test_mix_comes_near_its_targets(spark):
    docs = documents(spark, [prose(RANDOM.randint(1, 90)) for _ in range(600)] + [None, ""])
    taken = mixing.mix_sources(docs)
    assert taken.columns == docs.columns
    sizes = docs.selectExpr("source", "size(split(coalesce(text, ''), ' ')) AS size")
    words = {r[0]: r[1] for r in taken.groupBy("source").agg(F.sum(F.size(F.split("text", " ")))).collect()}
    for row in mixing.source_targets(sizes).collect():
        assert words[row["source"]] == pytest.approx(row["target"], rel=0.02)
    assert max(r["count"] for r in taken.groupBy("doc_id").count().collect()) <= 3
    assert sorted(taken.select("doc_id").collect(), key=str) == sorted(mixing.mix_sources(docs).select("doc_id").collect(), key=str)


def test_shards_are_level_gapless_and_stable():
    counts = {cell: RANDOM.randint(0, 30) for cell in range(0, sharding.CELLS, 3)}

    def shard_of(shards: int) -> dict:
        return {(cell, place): shard for cell, first, after, shard, _ in sharding.plan_shards(counts, shards)
                for place in range(first, after)}

    before, after = shard_of(12), shard_of(13)
    assert len(before) == sum(counts.values())
    sizes = Counter(before.values())
    assert len(sizes) == 12 and max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(before[key] != after[key] for key in before) < 0.35 * len(before)


def test_every_row_gets_a_slot(spark, odd):
    placed = sharding.assign_shards(odd, 4).collect()
    slots = sorted((r["shard"], r["slot"]) for r in placed)
    sizes = Counter(shard for shard, _ in slots)
    assert slots == [(s, i) for s in range(4) for i in range(sizes[s])] and sorted(sizes.values()) == [2, 3, 3, 3]
    assert sharding.assign_shards(odd.limit(0), 4).count() == 0
    clashing = odd.withColumnsRenamed({"source": "first", "lang": "after"})
    assert sharding.assign_shards(clashing, 4).columns == [*clashing.columns, "shard", "slot"]


def test_empty_texts_are_taken_no_oftener_than_the_cap(spark):
    texts = [None if i % 9 == 0 else "" if i % 9 == 1 else prose(3) for i in range(200)] + [prose(20_000)]
    docs = documents(spark, texts, sources=["small"] * 200 + ["large"])
    taken = mixing.mix_sources(docs).where("source = 'small'").groupBy("doc_id").count()
    assert {r["count"] for r in taken.collect()} == {3} and taken.count() == 200


def test_texts_that_spell_out_special_tokens_are_encoded_as_the_file_says():
    from tokenizers import Tokenizer

    from shoplytics.llm.tokens import WordTokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["a <|endoftext|> b", "x<|startoftext|>Y", "<|ENDOFTEXT|>", "<|endoftext|", "plain words", None, "<|endoftext|><|endoftext|>"]
    expected = [Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in WordTokenizer(path).encode(text and text.encode() for text in texts)] == expected


def test_packing_places_every_token_once(spark, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = packing.pack_documents(odd, path, sequence_tokens=512).collect()
    lengths = Counter()
    for row in rows:
        lengths[row["doc_id"]] += row["length"]
    assert lengths == {**{i: len(tokenizer.encode(t or "").ids) + 1 for i, t in enumerate(ODD)}, None: 3}
    ends = {}
    for row in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == ends.get(row["sequence_id"], 0)
        ends[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(ends.values()) <= 512 and len(ends) <= -(-sum(ends.values()) // 512) + 1
    assert packing.pack_documents(odd.limit(0), path).count() == 0


def test_packed_pieces_hold_their_documents_token_ids(spark, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    found = {}
    for row in packing.pack_documents(odd.where("doc_id IS NOT NULL"), path, sequence_tokens=16).orderBy("doc_id", "piece").collect():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert len(ids) == row["length"] and len(found.setdefault(row["doc_id"], [])) == row["start"]
        found[row["doc_id"]] += ids
    assert found == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(ODD)}


# --- surrogates


def test_surrogates_are_consistent_distinct_and_keep_the_format(spark):
    texts = ["Mail ann.b@corp.example or call +1 (212) 555-0147.", "ANN.B@corp.example; card 4111 1111 1111 1111, ip 10.1.2.3",
             'password=hunter2222 token = "0123456789abcdef0123"', "Frau Ute Klein met Mr. Smith", "г-жа Анна Белова",
             "In 2021, 4.5 of 100 people left.", None, "", "4111-1111-1111-1111 again"]
    docs = documents(spark, texts)
    result = surrogates.replace_entities(docs, "k")
    found = [r["text"] for r in result.orderBy("doc_id").collect()]
    assert result.columns == docs.columns
    assert re.fullmatch(r"Mail (\w+\.\w@mail-\w+\.example) or call \+1 \(\d{3}\) \d{3}-\d{4}\.", found[0])
    assert found[0].split()[1] == found[1].split(";")[0] != "ann.b@corp.example"
    assert re.search(r"card (4\d{3}) (\d{4}) (\d{4}) (\d{4})", found[1]).groups() == tuple(found[8].split()[0].split("-"))
    assert re.fullmatch(r'password=[a-z]{6}\d{4} token = "[0-9a-f]{20}"', found[2]) and "hunter" not in found[2]
    assert re.fullmatch(r"Frau (%s) \w+ met Mr\. \w+" % "|".join(surrogates.GIVEN_NAMES["f", "latin"]), found[3])
    assert re.fullmatch(r"г-жа [А-я]+ [А-я]+ова", found[4])
    assert found[5:8] == texts[5:8]


def test_colliding_surrogates_are_drawn_again(spark):
    texts = [f"{i}.1.1.{j}" for i in range(10, 30) for j in range(20)] + [f"Mr. {chr(65 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    entities = documents(spark, texts).select(surrogates._entity(F.col("text")).alias("e")).select("e.*").distinct()
    draw = surrogates._draw
    try:  # surrogates from a few letters of the digest only, so that many collide
        surrogates._draw = lambda kind, identity, n, key: F.left(F.sha2(F.concat_ws("/", identity, n), 256), F.lit(3))
        redrawn = surrogates._redrawn(entities, "k")
        final = entities.join(redrawn, ["kind", "identity"], "left").select(
            "kind", surrogates._draw(F.col("kind"), F.col("identity"), F.coalesce("draw", F.lit(0)), "k").alias("value"))
        assert redrawn.count() > 20 and final.distinct().count() == entities.count()
    finally:
        surrogates._draw = draw


def test_short_formats_never_run_out_of_surrogates(spark):
    """Mailboxes and secrets are made up for the test."""
    mails = [f"{letter}@corp.example" for letter in "abcdefghijklmnopqrstuvwxyz"]
    secrets = [f"token=-----{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
    blank = ["Password: ________", "token = ------"]
    result = surrogates.replace_entities(documents(spark, mails + secrets + blank), "k").orderBy("doc_id")
    found = [r["text"] for r in result.collect()]
    assert found[-2:] == blank
    assert len(set(found[:-2])) == len(mails + secrets) and not set(found[:-2]) & set(mails + secrets)
    assert all(re.fullmatch(r"[a-z]\w*@mail-\w+\.example", text) for text in found[:26])


def test_hexadecimal_keys_of_any_length_are_replaced(spark):
    """The keys are made up for the test."""
    keys = ["".join(RANDOM.choices("0123456789abcdef", k=length)) for length in (32, 128, 129, 256, 1024)]
    rows = surrogates.replace_entities(documents(spark, [f"key {key}." for key in keys]), "k").orderBy("doc_id").collect()
    for key, row in zip(keys, rows, strict=True):
        assert re.fullmatch(r"key [0-9a-f]{%d}\." % len(key), row["text"]) and key[:32] not in row["text"]
        assert row["text"][4:132] != row["text"][132:260]


def test_every_part_of_a_name_is_replaced_alike(spark):
    """The people are made up for the test."""
    texts = ["Mrs Anna Maria Smith came. Smith's dog, too.", "Mr McDonald, Mr O'Brien and Mr. J. Smith met; later O'Brien left.",
             "Mr John Smith spoke. J. Smith and Mr Smith agreed, John said. A Smith is no smith.", "Mr SMITH",
             "г-н Белов и г-жа Анна Белова", "Herr Ludwig van Bergen-Stein Jr. und Bergen", "Smith without a title"]
    texts += [f"Mr {name} Smith" for name in ("Tom", "Tim", "Ted", "Rob", "Ron", "Ray", "Max", "Lou", "Leo", "Ian")]
    rows = surrogates.replace_entities(documents(spark, texts), "k").orderBy("doc_id").collect()
    found = [row["text"] for row in rows]
    smith = re.fullmatch(r"Mrs \w+ \w+ (\w+) came\. \1's dog, too\.", found[0])[1]
    assert smith != "Smith" and "Anna Maria" not in found[0]
    assert re.fullmatch(rf"Mr (?!McD)\w+, Mr (\w+) and Mr\. [A-Z]\. {smith} met; later \1 left\.", found[1])
    john = re.match(r"Mr (\w+)", found[2])[1]
    assert found[2] == f"Mr {john} {smith} spoke. {john[0]}. {smith} and Mr {smith} agreed, {john} said. A {smith} is no smith."
    assert found[3] == f"Mr {smith.upper()}"
    assert re.fullmatch(r"г-н (\w+нов) и г-жа \w+ \1а", found[4]) and "Белов" not in found[4]
    assert re.fullmatch(r"Herr \w+ van \w+ Jr\. und Bergen", found[5]) and "Ludwig" not in found[5]
    assert found[6] == texts[6]
    given = {text.split()[1] for text in found[7:]} | {john}
    assert len(given) == 11 and all(text.endswith(f" {smith}") for text in found[7:])


def test_a_surname_stays_the_same_with_and_without_given_name(spark):
    """The people are made up for the test."""
    rows = surrogates.replace_entities(documents(spark, ["Mr John Smith met Mr Smith", "Mrs Smith"]), "k").orderBy("doc_id").collect()
    surname = rows[1]["text"].split()[1]
    assert surname != "Smith" and re.fullmatch(rf"Mr \w+ {surname} met Mr {surname}", rows[0]["text"])


# --- class prior


def test_class_prior_counts_all_unlabelled_documents(spark, monkeypatch):
    seen, class_prior = [], quality_classifier.class_prior

    def watched(good, unlabelled_above):
        seen.extend(unlabelled_above(np.quantile(good, [0, 0.25, 0.5])) * 61)
        return class_prior(good, unlabelled_above)

    monkeypatch.setattr(quality_classifier, "class_prior", watched)
    docs = documents(spark, [prose(RANDOM.randint(20, 90)) for _ in range(81)])
    labels = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int")
    assert quality_classifier.score_quality(docs, labels, max_sample=10).count() == 81
    assert np.allclose(seen, np.round(seen)) and any(0 < count < 61 for count in seen)


def test_further_kinds_of_personal_data_are_found_and_versions_stay(spark):
    # Invented names, keys and numbers.
    secrets = ["Roe", "Poe", "AB12CD34" * 4, "ghp_" + "aB3" * 12, "2001:0db8:85a3:0000:0000:8a2e:0370:7334", "fe80::1ff:fe23:4567:890a",
               "DE89 3704 0044 0532 0130 00", "10.20.30.40"]
    texts = ["Dr. Jane Roe and Roe", "Prof. Alan Poe", *(f"see {secret} there" for secret in secrets[2:])]
    kept = ["version 1.2.3.4 is out", "Mr President spoke. The President left.", "at 12:30:45 or 1:2", "std::vector", "AB12 is short"]
    rows = surrogates.replace_entities(documents(spark, texts + kept), "k").orderBy("doc_id").collect()
    changed = [r["text"] for r in rows[:len(texts)]]
    assert not [secret for secret in secrets if any(secret in text for text in changed)] and "Jane" not in changed[0] and "Alan" not in changed[1]
    first = re.fullmatch(r"Dr\. (\w+) (\w+) and (\w+)", changed[0])
    assert first and first[2] == first[3] and first[1] in surrogates.GIVEN_NAMES["n", "latin"]
    assert re.fullmatch("see [0-9A-Z]{32,} there", changed[2]) and re.fullmatch("see ghp_[0-9A-Za-z]{36,} there", changed[3])
    assert all(re.fullmatch("see 2001:db8(:[0-9a-f]{4}){6} there", text) for text in changed[4:6])
    assert re.fullmatch(r"see DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d there", changed[6])
    assert [r["text"] for r in rows[len(texts):]] == kept


def luhn(number: str) -> int:
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10


def test_card_surrogates_keep_a_valid_check_digit(spark):
    # Card numbers made up for the test, the last with a wrong check digit.
    cards = ["4111 1111 1111 1111", "5500-0000-0000-0004", "3400 000000 00009", "4111 1111 1111 1112"]
    found = [r["text"] for r in surrogates.replace_entities(documents(spark, cards), "k").orderBy("doc_id").collect()]
    assert not set(found) & set(cards) and len(set(found)) == 4
    assert [re.sub(r"\d", "0", text) for text in found] == [re.sub(r"\d", "0", text) for text in cards]
    assert [luhn(text) for text in found[:3]] == [0, 0, 0]


def test_share_of_personal_data_found_and_of_finds_that_are_right(spark):
    """Sentences made up for the test; what stands in braces is personal."""
    marked = [
        "Contact {John} {Smith} for details.", "{Maria} {Garcia} and {Peter} {Schmidt} wrote it.", "by {Mary} {Jane} {O'Neil}",
        "Ask {Thomas} {J}. {Miller}, not {Miller} senior.", "Dr. {Priya} {Natarajan} agreed.", "from {Pierre} de la {Tour} with love",
        "Write to {Wendell} {Quist} today.",  # not a frequent given name: missed
        "mail {ann.b@corp.example} or {10.20.30.40}", "password: {hunter2222}", "Call {212-555-0147} now.",
        "They met at Paul Street and Martin Luther King Park.", "Peter came alone. Mary, too.", "Anna University Press",
        "King George Hospital", "Version 1.2.3.4 of John", "In Berlin, Paris and London it rained.", "The Daniel report", "Mr President spoke."]
    texts = [re.sub("[{}]", "", text) for text in marked]
    rows = surrogates.replace_entities(documents(spark, texts), "k").orderBy("doc_id").collect()
    personal = hits = finds = 0
    for text, plain, row in zip(marked, texts, rows, strict=True):
        private = re.findall("{(.+?)}", text)
        old, new = (re.findall(r"[^\s,:;]+", t.rstrip(".")) for t in (plain, row["text"]))
        changed = [a for a, b in zip(old, new, strict=True) if a != b]
        personal, finds = personal + len(private), finds + len(changed)
        hits += sum(any(word.rstrip(".") == p for p in private) for word in changed)
    assert hits / personal >= 0.9 and hits / finds >= 0.9, (hits, personal, finds)
