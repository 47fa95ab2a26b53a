"""Chat conversations as training text with a loss mask on the assistant's words.

A turn reads ``[INST]role[/INST]text</s>``. The three marks are tokens of their
own, so no token spans a turn's border. Where a role or text holds a mark
itself, a backslash in it keeps it from being read as one.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKS = ("[INST]", "[/INST]", "</s>")
TURN = re.compile(r"\[INST\](.*?)\[/INST\](.*?)</s>", re.DOTALL)
LOOKALIKE = re.compile(r"(\[/?|</)(\\*)(INST\]|s>)")
ESCAPED = re.compile(r"(\[/?|</)\\(\\*)(INST\]|s>)")
FORMATTED = "conv_id long, formatted string, token_ids array<int>, starts array<int>, ends array<int>, loss array<boolean>"


def escape(text: str) -> str:
    return LOOKALIKE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text)


def format_conversations(turns: DataFrame, tokenizer: str, trained_role: str = "assistant") -> DataFrame:
    """One row for each conversation in ``turns(conv_id, turn, role, text)``.

    ``formatted`` is the whole conversation; ``token_ids``, the places where
    each token ``starts`` and ``ends`` in it, and ``loss``, true for tokens of
    the trained role's texts, run in parallel. Turns go by number, null first,
    then by role and text; repeated rows are repeated turns. Null roles and
    texts are empty. A null conv_id is a conversation of its own; other
    columns are ignored. ``tokenizer`` is the path of a byte-level file.
    """
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")))).alias("turns"))
    return whole.select("conv_id", "turns.role", "turns.text").mapInArrow(
        lambda batches: _format(batches, tokenizer, trained_role), FORMATTED)


def _format(batches: Iterator[pa.RecordBatch], path: str, trained_role: str) -> Iterator[pa.RecordBatch]:
    tokenizer = chat_tokenizer(path)
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("token_ids", pa.list_(pa.int32())),
                        ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_()))])
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            rows = []
            for row in batch.slice(start, 500).to_pylist():
                text, borders, trained = render(row["role"], row["text"], trained_role)
                encoded = tokenizer.encode(text, add_special_tokens=False)
                starts, ends = np.array(encoded.offsets, np.int32).reshape(-1, 2).T
                loss = loss_mask(starts, ends, borders, trained)
                rows.append({"conv_id": row["conv_id"], "formatted": text, "token_ids": encoded.ids,
                             "starts": starts, "ends": ends, "loss": loss})
            yield pa.RecordBatch.from_pylist(rows, schema)


def render(roles: list[str], texts: list[str], trained_role: str) -> tuple[str, np.ndarray, np.ndarray]:
    """The conversation, the borders of every text in it, and which texts are trained on."""
    parts, borders, length = [], [], 0
    for role, text in zip(roles, texts):
        head, body = f"[INST]{escape(role)}[/INST]", escape(text)
        borders.append((length + len(head), length + len(head) + len(body)))
        parts += [head, body, "</s>"]
        length = borders[-1][1] + len("</s>")
    return "".join(parts), np.array(borders).reshape(-1, 2), np.array([role == trained_role for role in roles], bool)


def loss_mask(starts: np.ndarray, ends: np.ndarray, borders: np.ndarray, trained: np.ndarray) -> np.ndarray:
    """Whether each token lies in a trained text, found among the sorted texts by binary search."""
    text = np.searchsorted(borders[:, 0], starts, side="right") - 1
    inside = (text >= 0) & (ends <= borders[text, 1]) & (ends > starts)
    return inside & trained[text]


@lru_cache(maxsize=1)
def chat_tokenizer(path: str):
    """A byte-level tokenizer that knows the marks and gives every token's exact place."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, processors

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens(list(MARKS))
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return tokenizer


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turns and trained texts read back from formatted conversations, as counts and SHA-256 digests."""
    schema = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def digest(texts: pa.Array, starts: pa.Array, ends: pa.Array, loss: pa.Array) -> pa.Array:
        rows = [_digest(text.as_py(), *(np.asarray(part.values) for part in parts))
                for text, *parts in zip(texts, starts, ends, loss)]
        return pa.array(rows, pa.struct([(n, pa.string() if n.endswith("256") else pa.int64())
                                         for n in re.findall(r"(\w+) \w+", schema)]))

    columns = F.arrow_udf(digest, f"struct<{schema.replace(' ', ':').replace(',:', ',')}>")(
        "formatted", "starts", "ends", "loss")
    return formatted.select("conv_id", columns.alias("digest")).select("conv_id", "digest.*")


def _digest(text: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> dict:
    turns = TURN.findall(text)
    whole = "".join(f"{unescape(role)}\n{unescape(body)}\n" for role, body in turns)
    spans: list[list[int]] = []
    for start, end in zip(starts[loss].tolist(), ends[loss].tolist()):
        if spans and start <= spans[-1][1]:  # the next token, or more bytes of the same letter
            spans[-1][1] = max(end, spans[-1][1])
        else:
            spans.append([start, end])
    trained = "".join(unescape(text[start:end]) for start, end in spans)
    return {"n_turns": len(turns), "turns_sha256": sha256(whole.encode()).hexdigest(), "loss_chars": len(trained),
            "loss_sha256": sha256(trained.encode()).hexdigest(), "formatted_chars": len(text)}
