"""Hashes of words, shingles and byte windows, computed with numpy for whole Arrow batches.

Texts arrive as UTF-8 bytes in one buffer per batch.  A segment's hash is a
polynomial modulo 2**64 over random byte values, read from running sums, so
no Python code runs per word.  A word is a run of bytes other than space and
0x09-0x0D; A-Z count as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20  # texts are worked on in groups of about this size, so memory stays flat
BLOCK_BYTES = 1 << 17  # running sums restart after so many bytes

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that their order is random and every bit is usable."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)  # weights of a word's place in a shingle
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        up[0] = down[0] = 1
        _powers = np.cumprod(up), np.cumprod(down)
    return _powers


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into groups of about ``max_bytes``.

    Yields the first row, the group's bytes and its row offsets (one more than
    rows).  Null counts as empty; a longer text is a group of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64) if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(at, at[row] + max_bytes, "right")) - 1)
        yield row, raw[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def word_hashes(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of the texts: hashes, the first word of each text (and the end), lengths in bytes."""
    solid = ~_SPACE[raw]
    edge = np.zeros(len(raw) + 1, bool)
    edge[at] = True
    first = np.flatnonzero(solid & (edge[:-1] | np.concatenate(([True], ~solid[:-1]))))
    last = np.flatnonzero(solid & (edge[1:] | np.concatenate((~solid[1:], [True])))) + 1
    out = np.empty(len(first), np.uint64)
    word = 0
    while word < len(first):  # a longer word is a block of its own
        end = max(word + 1, int(np.searchsorted(last, first[word] + BLOCK_BYTES, "right")))
        lo, hi = first[word], last[end - 1]
        up, down = _power_tables(hi - lo + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_LOWER[raw[lo:hi]] * up[: hi - lo])))
        out[word:end] = (sums[last[word:end] - lo] - sums[first[word:end] - lo]) * down[first[word:end] - lo]
        word = end
    return mix(out), np.searchsorted(first, at), last - first


def shingle_hashes(words: np.ndarray, at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``size`` words within a text: hashes, and the first one of each text (and the end).

    A text with fewer words gives its whole sequence as one shingle; one without words gives none.
    """
    n = np.diff(at)
    count = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    to = np.concatenate(([0], np.cumsum(count)))
    start = np.repeat(at[:-1] - to[:-1], count) + np.arange(to[-1])
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    out = np.zeros(to[-1], np.uint64)
    for k in range(size):
        out += padded[start + k] * _PLACES[k]
    for i in np.flatnonzero((n > 0) & (n < size)):
        out[to[i]] = (words[at[i] : at[i + 1]] * _PLACES[: n[i]]).sum(dtype=np.uint64) + np.uint64(n[i])
    return mix(out), to


def window_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """Hash every window of ``size`` bytes; a shorter text is one window, an empty one has none."""
    size = min(size, len(raw))
    parts = []
    for lo in range(0, len(raw) - size + 1 if size else 0, BLOCK_BYTES):
        part = raw[lo : lo + BLOCK_BYTES + size - 1]
        up, down = _power_tables(len(part) + 1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTES[part] * up[: len(part)])))
        parts.append((sums[size:] - sums[:-size]) * down[: len(part) - size + 1])
    return mix(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)
