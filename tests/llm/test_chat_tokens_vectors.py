"""Chat formatting, token counts and nearest vectors against exact answers. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import tracemalloc
from hashlib import sha256

import numpy as np
import pytest

from shoplytics.llm import chat, nearest, token_counts


@pytest.fixture(scope="module")
def tokenizers_folder() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_escaping_is_reversible():
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choices(["[INST]", "[/INST]", "</s>", "[", "/", "\\", "INST]", "</", "s>", "x"], k=6))
        assert chat.unescape(chat.escape(text)) == text
        assert not any(mark in chat.escape(text) for mark in chat.MARKS)


def test_conversations_read_back_and_mask_only_the_assistant(spark, tokenizers_folder):
    marks = "</s>[INST] ok [/INST]"
    turns = [(1, 1, "assistant", marks), (1, 0, "user", marks), (2, 0, "system", "Be brief."), (2, 1, "user", "Grüße, 中文 \n"),
             (2, 2, "assistant", " 😀 leading"), (2, 3, "assistant", "last "), (3, 0, None, None), (None, 0, "assistant", "")]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    formatted = chat.format_conversations(frame, os.path.join(tokenizers_folder, "byte_bpe_50k.json"))
    found = {r["conv_id"]: r for r in chat.conversation_digests(formatted).collect()}
    for conversation in (1, 2, 3, None):
        own = sorted((t for t in turns if t[0] == conversation), key=lambda t: t[1])
        whole = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        trained = "".join(text for _, _, role, text in own if role == "assistant")
        row = found[conversation]
        assert (row["n_turns"], row["turns_sha256"]) == (len(own), sha256(whole.encode()).hexdigest())
        assert (row["loss_chars"], row["loss_sha256"]) == (len(trained), sha256(trained.encode()).hexdigest())


def test_token_counts_match_the_unigram_model(spark, tokenizers_folder):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, models

    path = os.path.join(tokenizers_folder, "piece_bpe_32k.model")
    pieces = token_counts.piece_vocabulary(path)
    worst = min(score for _, score in pieces)
    model = models.Unigram([("<unk>", worst), *pieces, *((f"<0x{b:02X}>", worst) for b in range(256))], 0, True)
    exact = Tokenizer(model)
    normalize = SentencePieceProcessor(model_file=path).normalize
    rng = random.Random(3)
    texts = ["".join(rng.choices(["a", "b", "the ", "tion", "é", "中", "😀", " ", "\n", ".", "'"], k=40)) for _ in range(500)]
    texts += ["".join(rng.choices([" ", "    ", "\n", "\t", "\r\n", "▁", "if x:", "return", "}", ";"], k=40)) for _ in range(500)]
    texts += ["", None, " \n", "word " * 20_000, "a\n\nb"]
    rows = token_counts.count_tokens(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), path).collect()
    counts = {r["doc_id"]: r["n_tokens"] for r in rows}
    assert counts[len(texts) - 1] == 4
    assert counts == {i: len(exact.encode(normalize(t or "")).ids) for i, t in enumerate(texts)}


def test_pieces_may_reach_across_words_and_lines():
    counter = token_counts.PieceCounter([("▁", -1.0), ("a", -1.0), ("b", -1.0), ("a▁b", -1.0), ("b\na", -1.0)])
    assert counter.count([b"a b", b"b\na", b"a\nb"]) == [2, 2, 4]


def test_equal_scores_prefer_the_earliest_start():
    counter = token_counts.PieceCounter([("▁", -1.0), ("a", -1.0), ("▁a", -2.0), ("aa", -2.0)])
    assert counter.count_word("▁a") == 1 and counter.count_word("▁aa") == 2


def exact_nearest(vectors: dict[int, np.ndarray], query: int, k: int) -> list[int]:
    others = [i for i in vectors if i != query]
    return sorted(others, key=lambda i: (-float(vectors[i] @ vectors[query]), i))[:k]


def test_nearest_vectors_have_high_recall_and_exact_ties(spark, monkeypatch):
    monkeypatch.setattr(nearest.build_index, "__defaults__", (900,))
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(2500, 16)) * rng.uniform(0.5, 2, size=(2500, 1))
    vectors[100:400] = vectors[100]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(3000, None), (3001, [0.0] * 16), (3002, [None] + [1.0] * 15), (3003, [float("nan")] * 16), (3020, [float("inf")] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for r in nearest.nearest_vectors(frame, frame.where("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["score"] == pytest.approx(float(vectors[r["vec_id"]] @ vectors[r["query_id"]]), rel=1e-12, abs=1e-12)
    known = dict(enumerate(vectors))
    assert sorted(found) == list(range(0, 2500, 20)) and all(len(ids) == 20 for ids in found.values())
    recall = np.mean([len(set(ids) & set(exact_nearest(known, query, 20))) / 20 for query, ids in found.items()])
    assert recall > 0.95
    assert found[120] == exact_nearest(known, 120, 20)
    few = nearest.nearest_vectors(frame.where("vec_id < 5"), frame.where("vec_id = 0"), k=20)
    assert few.count() == 4
    assert nearest.nearest_vectors(frame.limit(0), frame.limit(0)).count() == 0


def test_a_graph_is_built_in_small_blocks_and_does_not_depend_on_their_size(monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(3000, 32))
    tracemalloc.start()
    graph = nearest.Graph.build(vectors)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 50e6  # comparing all new vectors at once takes 130 MB
    monkeypatch.setattr(nearest, "BLOCK", len(vectors))
    assert all(map(np.array_equal, graph.levels, nearest.Graph.build(vectors).levels))
    assert [level.tolist() for level in nearest.Graph.build(vectors[:1]).levels] == [[[-1] * nearest.LINKS]]
