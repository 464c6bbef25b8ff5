"""Words and word shingles of whole texts as 64-bit hashes, one Arrow batch at a time.

A word is a run of bytes other than space and ``\\x09``-``\\x0D``; A-Z count as
a-z. Everything works on the UTF-8 bytes of many texts at once with numpy, so
no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A bijection of 64-bit values that scatters them evenly (splitmix64)."""
    with np.errstate(over="ignore"):
        x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] = _LOWER[ord("a") : ord("z") + 1]
_KEEP = np.array([2 ** (8 * k) - 1 for k in range(9)], np.uint64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string array and the bounds of each text in them (null: empty)."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def word_spans(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word in ``raw``, and the index of each text's first word."""
    inside = ~_SPACE[raw]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = bounds[1:-1]
    edges = edges[(edges > 0) & (edges < len(raw))]
    opens[edges] = inside[edges]  # a word does not run on into the next text
    closes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def span_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each span, read eight at a time."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(raw) + 1, np.dtype("<u8"), padded, strides=(1,))
    left = ends - starts
    out = mix(left.astype(np.uint64))
    at, todo = starts, slice(None)
    with np.errstate(over="ignore"):
        while len(left):
            piece = eights[at] & _KEEP[np.minimum(left, 8)]
            found = (out[todo] ^ piece) * np.uint64(0xD6E8FEB86659FD93)
            out[todo] = found ^ (found >> np.uint64(32))
            more = np.flatnonzero(left > 8)
            todo = more if isinstance(todo, slice) else todo[more]
            at, left = at[more] + 8, left[more] - 8
    return mix(out)


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of all texts, and the bounds of each text's words."""
    raw, bounds = text_bytes(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    starts, ends, firsts = word_spans(raw, bounds)
    return span_hashes(_LOWER[raw], starts, ends), firsts


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's runs of ``size`` words, in order, and their bounds.

    A text with fewer words gives its whole sequence as one shingle; a text
    without words gives none.
    """
    counts = np.diff(firsts)
    whole = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(whole)])
    if not bounds[-1]:
        return np.zeros(0, np.uint64), bounds
    short = np.flatnonzero((counts > 0) & (counts < size))
    first = np.arange(bounds[-1]) + np.repeat(firsts[:-1] - bounds[:-1], whole)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    with np.errstate(over="ignore"):
        out = padded[first]
        for k in range(1, size):
            out = (out ^ (out >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + padded[first + k]
        for text in short:
            own = np.uint64(size)
            for word in words[firsts[text] : firsts[text + 1]]:
                own = (own ^ (own >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + word
            out[bounds[text]] = own
    return mix(out), bounds


def batches(found: Iterator[pa.RecordBatch], column: str, most: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in pieces of about ``most`` bytes of text, one row at least, to bound memory."""
    for batch in found:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        start = total = 0
        for k, size in enumerate(sizes):
            if k > start and total + size > most:
                yield batch.slice(start, k - start)
                start, total = k, 0
            total += int(size)
        if len(sizes) > start:
            yield batch.slice(start)
