"""Golomb coding of sorted integers with a power-of-two divisor (Rice coding).

Each delta between consecutive values is split into a unary quotient and a fixed-width remainder. The layout is one
byte for that width, then all remainders, then all quotients, so both encoding and decoding can be vectorized.
"""

import numpy as np


def encode(values: np.ndarray) -> bytes:
    """Encode one or more ascending, non-negative integers in about 1.5 + log2(mean delta) bits each."""
    deltas = np.diff(values, prepend=0)
    width = max(int(values[-1] // len(values)).bit_length() - 1, 0)
    remainders = np.empty((width, len(deltas)), np.uint8)
    for bit in range(width):
        remainders[bit] = deltas >> bit & 1
    stop_positions = np.cumsum((deltas >> width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    return (
        bytes([width])
        + np.packbits(np.concatenate([remainders.ravel(), quotients])).tobytes()
    )


def decode(code: bytes, count: int) -> np.ndarray:
    """Decode the ``count`` integers stored in ``code``."""
    width = code[0]
    bits = np.unpackbits(np.frombuffer(code, np.uint8, offset=1))
    deltas = (np.diff(np.flatnonzero(bits[width * count :]), prepend=-1) - 1) << width
    for bit, bit_plane in enumerate(bits[: width * count].reshape(width, count)):
        deltas |= bit_plane.astype(np.int64) << bit
    return np.cumsum(deltas)
