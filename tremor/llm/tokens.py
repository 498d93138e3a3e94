"""Exact, cached encoding of whole texts with a byte-pair tokenizer.

Byte-pair tokenizers of this kind never merge across the start of a run of white
space, nor from a letter to a punctuation mark. The ids of a text are thus those of its words
(each with the white space before it) and of the marks behind them put together.
Words repeat; their ids are computed once and reused.
"""

from __future__ import annotations

import functools
import os
import re
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

#: Code points with the Unicode property White_Space.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: A word of letters that white space or a punctuation mark ends; else all up to white space.
WORDS = re.compile(f" ?[A-Za-zÀ-ÖØ-öø-ÿ]++(?![^{WHITE_SPACE}.,;:!?)])|[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")
#: Longer words are encoded each time, so that the number of words bounds the memory.
LONGEST_KEPT = 64


def read_tokenizer(path: str) -> str:
    """The JSON definition of a tokenizer; it travels to the tasks, which need no such file."""
    return Path(path).read_text(encoding="utf-8")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder(dict):
    """Encodes texts to little-endian unsigned 32-bit ids, and maps known words to theirs.

    Special tokens inside a text are treated as the tokenizer does: such texts are encoded whole. The
    first ``cache_words`` different words are kept, which bounds the memory.
    """

    def __init__(self, definition: str, cache_words: int = 700_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.markers = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache_words = cache_words

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(self) < self.cache_words and len(word) <= LONGEST_KEPT:
            self[word] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_batch(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text, as bytes; a null text has none."""
        return [self._encode(text) if text and any(m in text for m in self.markers)
                else b"".join(map(self.__getitem__, WORDS.findall(text or ""))) for text in texts]


@functools.lru_cache(maxsize=2)
def encoder(definition: str) -> TextEncoder:
    """One encoder per worker process and tokenizer, so that later tasks find a warm cache."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


def text_slices(ids: list, texts: list[str | None], characters: int = 1_000_000):
    """Split parallel lists into slices of bounded text size (a longer text stands alone)."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= characters:
            yield ids[start:i + 1], texts[start:i + 1]
            start, size = i + 1, 0
    if start < len(texts):
        yield ids[start:], texts[start:]
