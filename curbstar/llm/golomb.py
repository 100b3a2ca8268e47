"""Golomb coding of sorted integers with a power-of-two divisor (Rice coding).

The deltas between random fingerprints are geometrically distributed, so n fingerprints from a range
of u values take about log2(u / n) + 1.5 bits each. Remainders and unary quotients are stored in
consecutive sections, which allows both encoding and decoding to be vectorised.
"""

import math
import struct

import numpy as np

_HEADER = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Encode a non-empty ascending array of non-negative integers."""
    deltas = np.diff(values, prepend=0)
    bit_width = round(math.log2(max(deltas.mean() * math.log(2), 1)))
    remainders = (deltas[:, None] >> np.arange(bit_width) & 1).astype(np.uint8)
    stop_positions = np.cumsum((deltas >> bit_width) + 1) - 1
    quotients = np.zeros(stop_positions[-1] + 1, np.uint8)
    quotients[stop_positions] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return struct.pack(_HEADER, len(values), bit_width) + np.packbits(bits).tobytes()


def decode(encoded: bytes) -> np.ndarray:
    """Decode the output of :func:`encode` back into the original array."""
    count, bit_width = struct.unpack_from(_HEADER, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER))
    )
    remainders = bits[: count * bit_width].reshape(count, bit_width) @ (
        1 << np.arange(bit_width)
    )
    quotients = np.diff(np.flatnonzero(bits[count * bit_width :]), prepend=-1) - 1
    return np.cumsum((quotients << bit_width) + remainders)
