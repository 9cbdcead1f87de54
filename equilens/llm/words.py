"""Hashes of words and of runs of words, for many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_TABLE = np.random.default_rng(20).integers(1, 2**64 - 1, 256, dtype=np.uint64, endpoint=True)
_FOLDED = _TABLE.copy()
_FOLDED[65:91] = _TABLE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over the others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Words:
    """The words of an array of texts: runs of anything but ASCII white space.

    hashes has one 64-bit hash for each word, of all texts in a row; first and
    last tell where each text's words lie in it, starts and ends where a word
    lies in the UTF-8 bytes. A null text has no words. ``fold`` lower-cases A-Z.
    """

    def __init__(self, texts: pa.Array, fold: bool = False):
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        begin = int(offsets[0]) if len(offsets) else 0
        data = texts.buffers()[2]
        self.data = np.frombuffer(data, np.uint8)[begin : int(offsets[-1])] if data is not None and len(offsets) else np.zeros(0, np.uint8)
        bounds = offsets - begin
        word = ~_BLANK[self.data]
        opens = word.copy()
        opens[1:] &= ~word[:-1]
        borders = bounds[:-1][bounds[:-1] < len(word)]
        opens[borders] = word[borders]
        self.starts = np.flatnonzero(opens)
        self.first = np.searchsorted(self.starts, bounds[:-1])
        self.last = np.searchsorted(self.starts, bounds[1:])
        if not len(self.starts):
            self.ends, self.hashes = self.starts, np.zeros(0, np.uint64)
            return
        inside = np.cumsum(opens, dtype=np.int32)
        sizes = np.bincount(inside[word], minlength=len(self.starts) + 1)[1:]
        self.ends = self.starts + sizes
        place = np.arange(len(word), dtype=np.int32)
        place -= np.append(0, self.starts).astype(np.int32)[inside]
        powers = np.cumprod(np.full(int(sizes.max()) + 1, _STEP))
        values = (_FOLDED if fold else _TABLE)[self.data]
        values[~word] = 0
        values *= powers[np.minimum(place, len(powers) - 1)]
        self.hashes = mixed(np.add.reduceat(values, self.starts))

    def runs(self, length: int) -> np.ndarray:
        """The hash of the ``length`` words from each word on, over text borders too; the last ones are cut short."""
        return run_hashes(self.hashes, length)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    out = np.zeros(len(hashes), np.uint64)
    for k in range(min(length, len(hashes))):
        out *= _STEP
        out[: len(hashes) - k] += hashes[k:]
    return mixed(out + np.uint64(length))
