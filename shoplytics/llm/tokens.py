"""Token ids of whole texts by a word-level BPE tokenizer, fast enough for a corpus.

The tokenizer drops white space and never joins what it separates, so a text's
ids are its words' ids in a row, and every word needs encoding only once. New
words are encoded many at a time, each merge as one step over all of them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from functools import lru_cache

import numpy as np

MAX_WORDS = 500_000  # remembered at once in a Python worker; about 100 MB
TEXTS_AT_ONCE = 200
MARKS = ".,;:!?|*#$%&()\"-"
NO_MERGE = np.iinfo(np.int32).max


class WordTokenizer:
    """Texts to token ids, exactly as the ``tokenizers`` file at ``path`` gives them.

    The file must hold a byte-level BPE model with word ends whose rules split
    at white space and drop it, lower-case letters, and keep runs of letters
    apart from all else.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values() if token.special]
        self.whole = Tokenizer.from_file(path)  # for the few texts that spell out a special token
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}
        model = json.loads(self.tokenizer.to_str())["model"]
        vocabulary, end = model["vocab"], model["end_of_word_suffix"]
        if max(vocabulary.values()) >= 1 << 16:
            raise ValueError("the vocabulary must fit in 16 bits")
        spelled = _byte_letters()
        self.inner = np.array([vocabulary[c] for c in spelled], np.uint32)
        self.final = np.array([vocabulary[c + end] for c in spelled], np.uint32)
        self.merges = PairTable([(vocabulary[a], vocabulary[b], vocabulary[a.removesuffix(end) + b])
                                 for a, b in model["merges"]])

    def encode(self, texts: Iterable[bytes | None]) -> list[bytes]:
        """Every text's ids as little-endian 32-bit numbers; none for null."""
        given = [text or b"" for text in texts]
        spelled = {i for i, text in enumerate(given) if any(token in text for token in self.special)}
        texts, out = [b"" if i in spelled else text for i, text in enumerate(given)], []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            split = [text.lower().split() for text in texts[start:start + TEXTS_AT_ONCE]]  # ASCII letters and white space
            if len(self.known) > MAX_WORDS:
                self.known.clear()
            self._learn(set().union(*split).difference(self.known))
            out += [b"".join(map(self.known.__getitem__, words)) for words in split]
        for i in spelled:
            out[i] = np.array(self.whole.encode(given[i].decode(), add_special_tokens=False).ids, "<u4").tobytes()
        return out

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words: a run of letters by its merges, marks after it apart, all else by the tokenizer."""
        spelled, stems, tails = [], [], []
        marks: dict[str, bytes] = {"": b""}
        for word in words:
            text = word.decode()
            stem = text if text.isalpha() else text.rstrip(MARKS)
            if stem.isascii() and stem.isalpha():
                stems.append(word[:len(stem)])
            elif stem.isalpha() and max(stem) < "ɐ" and "İ" not in stem:
                stems.append(stem.lower().encode())
            else:
                self.known[word] = self._encode(text)
                continue
            tail = text[len(stem):]
            if tail not in marks:
                marks[tail] = self._encode(tail)
            spelled.append(word)
            tails.append(marks[tail])
        self.known.update(zip(spelled, map(bytes.__add__, self._merge(stems), tails)))

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """BPE of words, those of one length together: each round merges every word's first best pair."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        out: list[bytes] = [b""] * len(words)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            letters = np.frombuffer(b"".join([words[i] for i in rows]), np.uint8).reshape(-1, length)
            ids = np.column_stack([self.inner[letters[:, :-1]], self.final[letters[:, -1]]])
            while len(rows):
                ranks, merged = self.merges.find(ids[:, :-1], ids[:, 1:])
                place = ranks.argmin(axis=1) if ids.shape[1] > 1 else np.zeros(len(rows), np.int64)
                at = np.arange(len(rows)), place
                more = ranks[at] < NO_MERGE if ids.shape[1] > 1 else np.zeros(len(rows), bool)
                for row, done in zip(rows[~more], ids[~more]):
                    out[row] = done.tobytes()
                rows, place = rows[more], place[more]
                if len(rows):
                    new = merged[at][more]
                    rest = np.arange(ids.shape[1] - 1)
                    ids = np.take_along_axis(ids[more], rest + (rest > place[:, None]), axis=1)
                    ids[np.arange(len(rows)), place] = new
        return out


class PairTable:
    """Merge rank and result of pairs of ids, looked up for whole arrays."""

    SLOTS = 17  # bits

    def __init__(self, merges: list[tuple[int, int, int]]):
        pairs = np.array(merges, np.uint32)
        keys, ranks = pairs[:, 0] << 16 | pairs[:, 1], np.arange(len(merges), dtype=np.int32)
        self.tables = []
        while len(ranks):  # pairs that find their slot taken go to a further table
            factor = np.uint32(0x9E3779B1 + 2 * 0x632BE5 * len(self.tables))
            slot = self._slot(keys[ranks], factor)
            _, first = np.unique(slot, return_index=True)
            best = np.full(1 << self.SLOTS, -1, np.int32)
            best[slot[first]] = ranks[first]
            held = np.where(best < 0, np.uint32(0xFFFFFFFF), keys[best])
            self.tables.append((factor, held, best, pairs[best, 2]))
            ranks = np.delete(ranks, first)

    def _slot(self, keys: np.ndarray, factor: np.uint32) -> np.ndarray:
        return keys * factor >> np.uint32(32 - self.SLOTS)

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left << 16 | right
        ranks, merged = np.full(keys.shape, NO_MERGE, np.int32), np.zeros(keys.shape, np.uint32)
        for factor, held, rank, result in self.tables:
            slot = self._slot(keys, factor)
            hit = held[slot] == keys
            ranks[hit], merged[hit] = rank[slot[hit]], result[slot[hit]]
        return ranks, merged


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: itself where it prints."""
    printed = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printed else chr(next(others)) for b in range(256)]


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """One for each Python worker."""
    return WordTokenizer(path)
