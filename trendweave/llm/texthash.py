"""Word and word-window hashes of whole batches of texts, as numpy arrays over Arrow string buffers.

Every word gets a 64-bit polynomial hash from running sums over the bytes, so
no Python string is made for a word.  Equal words have equal hashes on every
machine; different ones collide with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = b" \t\n\x0b\x0c\r"
SLICE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C13
_WINDOW_MULTIPLIER = 0xC2B2AE3D27D4EB4B


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def byte_codes(fold_case: bool) -> np.ndarray:
    """A random 64-bit code for each byte; ``fold_case`` gives A-Z the codes of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
    if fold_case:
        codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    return codes


class _Powers:
    """Powers of the multiplier and of its inverse, extended when a longer slice comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def of(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            inverse = pow(_MULTIPLIER, -1, 1 << 64)
            self.up, self.down = (
                np.concatenate([[np.uint64(1)], np.full(n - 1, base, np.uint64)]).cumprod(dtype=np.uint64)
                for base in (_MULTIPLIER, inverse))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


def text_runs(texts: pa.Array, limit: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows of at most ``limit`` bytes (or one longer row): first row, end row, bytes, row offsets."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
        yield start, end, data[bounds[start]:bounds[end]], bounds[start:end + 1] - bounds[start]
        start = end


def word_hashes(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word, in order, and the number of words of each row."""
    inside = np.ones(256, bool)
    inside[list(SPACES)] = False
    inside = inside[data]
    before, after = np.empty_like(inside), np.empty_like(inside)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    before[edges] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    counts = np.diff(np.searchsorted(starts, offsets))
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(ends, low + SLICE_BYTES, "right")))
        high = ends[to - 1]
        up, down = _POWERS.of(int(high - low))
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[data[low:high]] * up, out=sums[1:])
        s, e = starts[at:to] - low, ends[at:to] - low
        hashes[at:to] = (sums[e] - sums[s]) * down[s]
        at = to
    return mix(hashes), counts


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of the ``length`` words from each position; the last ``length`` - 1 positions have none."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total, factor = np.zeros(n, np.uint64), 1
    for i in range(length):
        total += words[i:i + n] * np.uint64(factor)
        factor = factor * _WINDOW_MULTIPLIER % (1 << 64)
    return mix(total)


def planes(values: np.ndarray) -> bytes:
    """The array's bytes, all first bytes before all second bytes; slowly changing values then compress well."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, dtype: type) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(dtype).ravel()
