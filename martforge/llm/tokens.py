"""Token ids of whole texts for a byte-level BPE vocabulary.

The vocabulary is a file of the tokenizers library, and the ids are the ones
that library gives.  The merging is done by tiktoken, which needs about a
seventh of the time for the same ids.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

# How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of text that a worker holds as ids at a time.
STEP = 2_000_000
# tiktoken's pattern matcher runs out of stack on runs of white space of about a million characters.
LONG_BLANK = re.compile(r"\s{100000}")


def in_steps(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """The texts in runs of about ``STEP`` characters, each with its first position; NULL becomes empty."""
    start, run, size = 0, [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= STEP:
            yield start, run
            start, run, size = start + len(run), [], 0
    if run:
        yield start, run


def _byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes, in order, for 256 and up.
    """
    visible = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class TextEncoder:
    """Encode texts with a byte-level BPE vocabulary file."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)
        added = {token["content"]: token["id"] for token in vocabulary["added_tokens"]}
        symbols = _byte_symbols()
        ranks = {
            bytes(symbols[c] for c in token): number
            for token, number in vocabulary["model"]["vocab"].items()
            if token not in added
        }
        self.path = path
        self.encoding = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, text: str) -> np.ndarray:
        """The ids as unsigned 32-bit integers; an added token's text in ``text`` becomes that token."""
        if len(text) >= 100_000 and LONG_BLANK.search(text):
            from tokenizers import Tokenizer

            return np.array(Tokenizer.from_file(self.path).encode(text, add_special_tokens=False).ids, "<u4")
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False)


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a vocabulary file, loaded once."""
    return TextEncoder(path)
