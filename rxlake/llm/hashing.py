"""64-bit hashes of the words of many texts at once."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

_PRIME = np.uint64(0x100000001B3)
_OFFSET = np.uint64(0xCBF29CE484222325)
# Longer words are hashed one by one.
_LONG = 48


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order looks random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_bounds(is_space: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of each run of bytes that are not space."""
    edges = np.flatnonzero(np.diff(np.concatenate(([True], is_space, [True])).view(np.int8)))
    return edges[0::2], edges[1::2]


def word_hashes(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each word, byte by byte over all words that are long enough."""
    sizes = np.minimum(ends - starts, _LONG + 1).astype(np.int8)
    order = np.argsort(-sizes, kind="stable")
    first, falling = starts[order], -sizes[order]
    hashes = np.full(len(order), _OFFSET)
    for i in range(-int(falling[0]) if len(falling) else 0):
        longer = np.searchsorted(falling, -i)
        hashes[:longer] = (hashes[:longer] ^ text[first[:longer] + i]) * _PRIME
    for j in range(np.searchsorted(falling, -_LONG)):
        word = text[first[j] : ends[order[j]]].tobytes()
        hashes[j] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
    out = np.empty_like(hashes)
    out[order] = mix(hashes)
    return out
