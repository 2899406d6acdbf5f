"""Words of texts that are held as arrays of UTF-8 bytes."""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
FACTOR = np.uint64(_FACTOR)
_INVERSE = np.uint64(pow(_FACTOR, -1, 1 << 64))

#: Whether a byte is one of the six ASCII white-space characters.
WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True


def word_hashes(data: np.ndarray, white: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``data`` starts, and its 64-bit hash.

    ``white`` tells the bytes between words; the first and the last byte are such.  A hash is the sum of
    (byte + 1) * FACTOR**position modulo 2**64, with positions counted from the word's start, and its bits mixed.
    """
    starts = np.flatnonzero(white[:-1] & ~white[1:]) + 1
    ends = np.flatnonzero(~white[:-1] & white[1:]) + 1
    powers, inverse = np.full(len(data), FACTOR), np.full(len(data), _INVERSE)
    powers[0] = inverse[0] = 1
    powers, inverse = np.multiply.accumulate(powers), np.multiply.accumulate(inverse)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)])
    sums = (total[ends] - total[starts]) * inverse[starts]
    mixed = (sums ^ sums >> np.uint64(32)) * FACTOR
    return starts, mixed ^ mixed >> np.uint64(29)
