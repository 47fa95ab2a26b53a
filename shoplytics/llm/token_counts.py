"""Token counts under a unigram tokenizer, without building the tokens."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space in the vocabulary
PARTS = re.compile(rb" *+[^ \n]+| +|\n")  # a word with the spaces before it, spaces at a line's end, or a line end
WHOLE = re.compile(rb"(?s:.+)")
UNKNOWN_PENALTY = 10.0
MAX_WORDS = 500_000  # remembered at once in a Python worker


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, n_tokens)`` for each row of ``docs(doc_id, text)``.

    ``vocabulary`` is the path of a SentencePiece model whose pieces stand in
    order of frequency. All white space counts: a text is segmented as it
    stands, with a space put before it. Null and empty texts have no tokens;
    repeated rows stay, other columns are ignored.
    """
    count = F.arrow_udf(lambda texts: pa.array(piece_counter(vocabulary).count(texts.to_pylist()), pa.int64()), "long")
    return docs.select("doc_id", count(F.col("text").cast("binary")).alias("n_tokens"))


class PieceCounter:
    """Counts the pieces of every text's best-scored segmentation.

    Scores add up from the left. Of equally good ways to reach a place, the
    one whose last piece starts first wins. A character that is no piece costs
    ``UNKNOWN_PENALTY`` more than the worst piece and counts as its bytes.
    Parts of a text that no piece reaches across are counted once and remembered.
    """

    def __init__(self, pieces: Iterable[tuple[str, float]]):
        self.pieces = ahocorasick.Automaton()
        worst, self.parts = 0.0, PARTS
        for piece, score in pieces:
            if "\n" in piece or SPACE in piece.lstrip(SPACE):
                self.parts = WHOLE
            self.pieces.add_word(piece, (len(piece), score))
            worst = min(worst, score)
        self.pieces.make_automaton()
        self.unknown = worst - UNKNOWN_PENALTY
        self.known: dict[bytes, int] = {}

    def count(self, texts: Iterable[bytes | None]) -> list[int]:
        out = []
        for text in texts:
            words = self.parts.findall(b" " + text.replace(SPACE.encode(), b" ")) if text else []
            if len(self.known) > MAX_WORDS:
                self.known.clear()
            for word in set(words).difference(self.known):
                self.known[word] = self.count_word(word.decode().replace(" ", SPACE))
            out.append(sum(map(self.known.__getitem__, words)))
        return out

    def count_word(self, word: str) -> int:
        scores, counts = [0.0], [0]  # of the best way to each place
        matches = self.pieces.iter(word)
        end, match = next(matches, (-1, None))
        for place, letter in enumerate(word):
            best, pieces, single = -math.inf, 0, False
            while end == place:  # longest first, so ties stay with the earliest start
                length, score = match
                single |= length == 1
                start = place + 1 - length
                if scores[start] + score > best:
                    best, pieces = scores[start] + score, counts[start] + 1
                end, match = next(matches, (-1, None))
            if not single and scores[place] + self.unknown > best:
                best, pieces = scores[place] + self.unknown, counts[place] + len(letter.encode())
            scores.append(best)
            counts.append(pieces)
        return counts[-1]


def piece_vocabulary(path: str) -> list[tuple[str, float]]:
    """A SentencePiece model's ordinary pieces, scored by their rank as Zipf's law has it.

    Scores are whole multiples of 2**-24, so that their sums are exact and a
    part scores the same wherever it stands.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ordinary = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [(model.id_to_piece(i), -round(math.log(rank + 2) * 2**24) / 2**24) for rank, i in enumerate(ordinary)]


@lru_cache(maxsize=1)
def piece_counter(path: str) -> PieceCounter:
    """One for each Python worker."""
    return PieceCounter(piece_vocabulary(path))
