"""Golomb-Rice coding (power-of-two divisor) for sorted sets of integers.

Each delta between consecutive values is split into a fixed-width remainder and a unary quotient.
``n`` uniform values below ``u`` take about ``log2(u / n) + 1.5`` bits each. All remainders are
stored before all quotients so that encoding and decoding can both be vectorized.
"""

import math
import struct

import numpy as np

# Header fields: value count and remainder width in bits.
_HEADER_FORMAT = "<IB"


def encode(values: np.ndarray) -> bytes:
    """Compress non-negative integers sorted in ascending order."""
    deltas = np.diff(values, prepend=0)
    mean_delta = float(deltas.mean()) if len(deltas) else 0.0
    width = round(math.log2(max(1.0, mean_delta * math.log(2))))
    remainders = np.unpackbits(deltas.astype(">u8").view(np.uint8)).reshape(-1, 64)[
        :, 64 - width :
    ]
    unary_lengths = (deltas >> width) + 1
    quotients = np.zeros(unary_lengths.sum(), np.uint8)
    quotients[unary_lengths.cumsum() - 1] = 1
    bits = np.concatenate([remainders.ravel(), quotients])
    return struct.pack(_HEADER_FORMAT, len(values), width) + np.packbits(bits).tobytes()


def decode(encoded: bytes) -> np.ndarray:
    """Decompress the output of :func:`encode` into the original integers."""
    count, width = struct.unpack_from(_HEADER_FORMAT, encoded)
    bits = np.unpackbits(
        np.frombuffer(encoded, np.uint8)[struct.calcsize(_HEADER_FORMAT) :]
    )
    padded = np.zeros((count, 64), np.uint8)
    padded[:, 64 - width :] = bits[: count * width].reshape(count, width)
    remainders = np.packbits(padded).view(">u8").astype(np.int64)
    quotients = np.diff(np.flatnonzero(bits[count * width :]), prepend=-1) - 1
    return np.cumsum((quotients << width) | remainders)
