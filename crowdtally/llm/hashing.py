"""64-bit hashes of many slices of one byte string, eight bytes at a time for all of them at once."""

from __future__ import annotations

import numpy as np
import xxhash

MIX = np.uint64(0xD6E8FEB86659FD93)
LONG_SLICE = 1024
# What to keep of eight bytes, read as a little-endian number, to have the first n of them.
FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit hashes; different ones stay different."""
    h = (h ^ (h >> np.uint64(32))) * MIX
    h ^= h >> np.uint64(29)
    h *= MIX
    h ^= h >> np.uint64(32)
    return h


def _eights(data: bytes) -> np.ndarray:
    """The eight bytes from each position on as one number, with zeros after the end."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def slice_hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each slice ``data[starts[i]:ends[i]]``.

    Every eight bytes are mixed in before the next ones, so unlike a polynomial hash there is no
    pattern of letters that makes different texts collide.
    """
    eights, lengths = _eights(data), ends - starts
    hashes = mixed(lengths.astype(np.uint64) * MIX ^ (eights[starts] & FIRST_BYTES[np.minimum(lengths, 8)]))
    rest = np.flatnonzero(lengths > 8)
    long = rest[lengths[rest] > LONG_SLICE]
    if len(long):
        hashes[long] = [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(starts[long].tolist(), ends[long].tolist())]
        rest = rest[lengths[rest] <= LONG_SLICE]
    at, left, h = starts[rest] + 8, lengths[rest] - 8, hashes[rest]
    while len(rest):
        h = mixed(h ^ (eights[at] & FIRST_BYTES[np.minimum(left, 8)]))
        more = left > 8
        hashes[rest[~more]] = h[~more]
        rest, at, left, h = rest[more], at[more] + 8, left[more] - 8, h[more]
    return hashes


def window_hashes(data: bytes, width: int) -> np.ndarray:
    """Hash of the ``width`` bytes from each position on; ``width`` is 8 times a power of two."""
    hashes, size = mixed(_eights(data)[:max(len(data) - 7, 0)] * MIX), 8
    while size < width:
        joined = hashes[:-size] >> np.uint64(32)
        joined ^= hashes[:-size]
        joined *= MIX
        joined ^= hashes[size:]
        joined *= MIX
        hashes, size = joined, 2 * size
    return mixed(hashes)
