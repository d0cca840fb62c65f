"""Word shingles of texts as hashes, computed for many texts at once.

Words are runs of characters other than space and the control characters from
tab to carriage return; the letters A to Z count as a to z.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

BLANKS = b"\t\n\x0b\x0c\r "
LOWERED = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
IS_BLANK = bytes(b in BLANKS for b in range(256))
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
# Words of this many bytes and more are hashed by a digest; polynomials modulo a power of two can't tell some of them apart.
LONG_WORD = 256


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers_of(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of an odd number, from 1 on, modulo 2**64."""
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def shingle_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text: sorted 64-bit hashes, text after text, and where each text starts.

    A text with fewer words than a shingle has its whole sequence as the only
    one; a text without words has none.
    """
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    joined = b" ".join(encoded) + b" "
    data = np.frombuffer(joined.translate(LOWERED), np.uint8)
    blank = np.frombuffer(joined.translate(IS_BLANK), np.uint8)
    before = np.concatenate([[1], blank[:-1]])
    starts, ends = np.flatnonzero(before > blank), np.flatnonzero(blank > before)

    # A word's hash is its polynomial, from running sums over all bytes.
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(
        (data.astype(np.uint64) + np.uint64(1)) * powers_of(BASE, len(data)), dtype=np.uint64)])
    hashes = mixed((sums[ends] - sums[starts]) * powers_of(BASE_INVERSE, len(data) + 1)[starts])

    long = np.flatnonzero(ends - starts >= LONG_WORD)
    if len(long):
        lowered = joined.translate(LOWERED)
        hashes[long] = [int.from_bytes(blake2b(lowered[starts[i] : ends[i]], digest_size=8).digest()) for i in long]

    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    shingles = np.maximum(counts - words + 1, np.minimum(counts, 1))
    owner = np.repeat(np.arange(len(texts)), shingles)
    first = (np.cumsum(counts) - counts)[owner] + np.arange(len(owner)) - (np.cumsum(shingles) - shingles)[owner]
    last = np.cumsum(counts)[owner]
    value = np.zeros(len(owner), np.uint64)
    for i in range(words):
        word = np.where(first + i < last, hashes[np.minimum(first + i, max(len(hashes) - 1, 0))], np.uint64(0)) \
            if len(hashes) else value
        value = mixed(value * np.uint64(BASE) + word + np.uint64(1))
    order = np.lexsort((value, owner))
    value, owner = value[order], owner[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (owner[1:] != owner[:-1])
    return value[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))
