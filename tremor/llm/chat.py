"""Format conversations for training, with a loss mask aligned to the tokens."""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer, processors

from tremor.llm.tokens import read_tokenizer
from tremor.session import ship_package

#: A turn is TURN role TEXT text END. Each marker is one token, so no token spans a text's edge.
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TURN_PATTERN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)
FORMATTED = "conv_id long, formatted string, ids binary, spans binary, loss binary"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """Make control strings, which all start with ``<|``, ordinary text by one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The whole conversation as one string, and where each assistant's text stands in it."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        if role == "assistant":
            spans.append((size + len(head), size + len(head) + len(body)))
        parts += (head, body, END)
        size += len(head) + len(body) + len(END)
    return "".join(parts), spans


def loss_mask(tokens: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens (rows of start and end) lie in one of the ascending spans, by binary search."""
    if not spans or not len(tokens):
        return np.zeros(len(tokens), bool)
    starts, ends = np.array(spans).T
    at = np.searchsorted(starts, tokens[:, 0], "right") - 1
    return (at >= 0) & (tokens[:, 1] <= ends[at])


@functools.lru_cache(maxsize=2)
def _chat_tokenizer(definition: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([AddedToken(m, special=True, normalized=False) for m in (TURN, TEXT, END)])
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)  # white space belongs to its token
    return tokenizer


def format_conversations(spark: SparkSession, conversations: DataFrame, tokenizer: str) -> DataFrame:
    """Render each conversation, encode it once and mark the tokens of the assistant's texts.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``. Rows are ordered by turn (null first), equal
    turns by role and text; repeated rows stay. A null role or text is empty. Any text is safe:
    control strings in it are escaped, and ``unescape`` gives it back.

    Returns ``conv_id``, ``formatted``, ``ids`` (unsigned 32-bit), ``spans`` (start and end of each token in
    ``formatted``, unsigned 32-bit) and ``loss`` (one byte per token, 1 where the loss counts); binary
    columns are little-endian. The markers take the three ids after the tokenizer's own.
    """
    ship_package(spark)
    definition = read_tokenizer(tokenizer)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _chat_tokenizer(definition).encode_batch
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rendered = [render([(t["role"], t["text"]) for t in turns]) for turns in part.column(1).to_pylist()]
                ids, places, masks = [], [], []
                for (_, spans), encoding in zip(rendered, encode([text for text, _ in rendered], add_special_tokens=False)):
                    tokens = np.array(encoding.offsets, "<u4").reshape(-1, 2)
                    ids.append(np.array(encoding.ids, "<u4").tobytes())
                    places.append(tokens.tobytes())
                    masks.append(loss_mask(tokens, spans).tobytes())
                yield pa.record_batch([part.column(0), pa.array([text for text, _ in rendered]), pa.array(ids, pa.binary()),
                                       pa.array(places, pa.binary()), pa.array(masks, pa.binary())],
                                      names=["conv_id", "formatted", "ids", "spans", "loss"])

    empty = F.lit("")
    turn = F.struct("turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    return (conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(turn)).alias("turns")).mapInArrow(build, FORMATTED))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN_PATTERN.findall(formatted)]


def read_loss_text(formatted: str, spans: bytes, loss: bytes) -> str:
    """The text under the loss mask, unescaped."""
    tokens = np.frombuffer(spans, "<u4").reshape(-1, 2)[np.frombuffer(loss, bool)].astype(np.int64)
    if not len(tokens):
        return ""
    # Tokens that share a character have the same place; every other token starts where one ended.
    breaks = np.flatnonzero(tokens[1:, 0] > tokens[:-1, 1]) + 1
    starts, ends = tokens[np.concatenate(([0], breaks)), 0], tokens[np.concatenate((breaks - 1, [len(tokens) - 1])), 1]
    return "".join(unescape(formatted[s:e]) for s, e in zip(starts, ends))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv_id, text, _, spans, loss in zip(*(c.to_pylist() for c in batch.columns)):
            turns, learned = read_turns(text), read_loss_text(text, spans, loss)
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            rows.append({"conv_id": conv_id, "n_turns": len(turns), "turns_sha256": hashlib.sha256(said.encode()).hexdigest(),
                         "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(), "formatted_chars": len(text)})
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """Checksums of the turns and of the text to learn, as read back from formatted conversations."""
    return formatted.select("conv_id", "formatted", "ids", "spans", "loss").mapInArrow(_digest, DIGESTS)
