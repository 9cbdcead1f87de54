"""Stretches of text that repeat one sequence of words over and over.

A run is a longest stretch whose words recur every ``period`` words. Each run
has a Lyndon root: a stretch of one period that is smaller than all its own
endings, in the order of words or in the reverse order. So the runs come from
the longest Lyndon word at each place, under both orders:

1. Suffixes are grouped by first word; then, from the greatest group down, each
   group lengthens the common start of the nearest smaller suffixes before it.
   This is the first half of sorting the suffixes, and the common start of a
   suffix, once its group's turn comes, is its longest Lyndon word.
2. Two equal Lyndon words in a row are extended to both sides as far as words
   one period apart stay equal.

All work on a text is done where it lies, so texts spread over tasks freely.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .batches import add_columns
from .words import Words

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def longest_lyndon_words(symbols: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word at each place.

    The first symbol must be 0. Zeros part texts: no word reaches over one, and
    their own lengths are given as 0.
    """
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    sizes = np.bincount(symbols)
    first = np.cumsum(sizes) - sizes
    group = first[symbols].tolist()  # a group is named by where it starts in ``order``
    at = np.empty(n, np.int64)
    at[order] = np.arange(n)
    order, at = order.tolist(), at.tolist()
    ends, lengths = [0] * n, [1] * n
    for start, size in zip(first.tolist(), sizes.tolist(), strict=True):
        if size:
            ends[start] = start + size
    smaller, out = [0] * n, [0] * n

    high = n
    while (this := group[order[high - 1]]) > 0:
        length = lengths[this]
        found: dict[int, int] = {}
        for i in sorted(order[this:high]) if high - this > 1 else order[this:high]:
            before = i - 1
            while group[before] >= this:
                before = smaller[before]
            smaller[i] = before
            out[i] = length
            if group[before]:
                found[before] = found.get(before, 0) + 1
        # Those with more of these words after them are greater: they take the end of their group first.
        moves: dict[tuple[int, int], list[int]] = {}
        for before, times in found.items():
            moves.setdefault((-times, group[before]), []).append(before)
        for (times, old), members in sorted(moves.items()) if len(moves) > 1 else moves.items():
            end = ends[old]
            new = end - len(members)
            for place, i in enumerate(members, new):
                other, free = order[place], at[i]
                order[place], order[free] = i, other
                at[i], at[other] = place, free
                group[i] = new
            longer = lengths[old] - times * length
            ends[old] = new
            ends[new], lengths[new] = end, longer
        high = this
    return np.array(out, np.int64)


def _equal_ahead(words: np.ndarray, a: int, b: int) -> int:
    """How many words from a on equal those from b on, for a < b."""
    done, step = 0, 32
    while b + done < len(words):
        differ = np.flatnonzero(words[a + done : a + done + step][: len(words) - b - done] != words[b + done : b + done + step])
        if len(differ):
            return done + int(differ[0])
        done, step = min(done + step, len(words) - b), 4 * step
    return done


def runs_of(symbols: np.ndarray, least: int, exponent: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of ``least`` words and ``exponent`` periods or more; zeros part texts."""
    parted = np.where(symbols == 0, -1 - np.arange(len(symbols)), symbols)  # no two borders are equal
    back = parted[::-1]
    found = set()
    for ordered in (symbols, np.where(symbols == 0, 0, symbols.max(initial=0) + 1 - symbols)):
        lengths = longest_lyndon_words(ordered)
        here = np.flatnonzero(lengths)
        following = here + lengths[here]
        fits = following < len(symbols)
        here, following = here[fits], following[fits]
        roots = here[(lengths[following] == lengths[here]) & (parted[following] == parted[here])]
        reached: dict[int, int] = {}
        for i, period in zip(roots.tolist(), lengths[roots].tolist(), strict=True):
            if i + 2 * period <= reached.get(period, 0):
                continue
            ahead = _equal_ahead(parted, i, i + period)
            if ahead < period:
                continue
            start = i - _equal_ahead(back, len(back) - i - period, len(back) - i)
            reached[period] = end = i + period + ahead
            if end - start >= max(least, exponent * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def repeated_stretch(least: int, exponent: int) -> int:
    """The most words of which every such stretch within a run stands in the run at least twice."""
    return min(max(least, exponent * period) - 2 * period + 1 for period in range(1, least + 1))


def _candidates(words: Words, stretch: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and word places of all passages that may hold a run, a 0 before each.

    Runs lie where each ``stretch`` of words occurs twice in its text, so other
    words are left out.
    """
    n = len(words.hashes)
    text = np.repeat(np.arange(len(words.first)), words.last - words.first)
    starts = np.flatnonzero(np.arange(n) + stretch <= words.last[text])
    keys = words.runs(stretch)[starts] ^ (text[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    twice = starts[times[which] > 1]
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, twice, 1)
    np.add.at(edges, twice + stretch, -1)
    places = np.flatnonzero(np.cumsum(edges[:-1]))
    if not len(places):
        return np.zeros(0, np.int64), places
    opens = np.append(True, (np.diff(places) > 1) | (np.diff(text[places]) > 0))
    symbols = np.unique(words.hashes[places], return_inverse=True)[1] + 1
    borders = np.flatnonzero(opens)
    return np.insert(symbols, borders, 0), np.insert(places, borders, -1)


def periodic_runs(documents: DataFrame, least: int = 6, exponent: int = 4) -> DataFrame:
    """``documents`` with ``n_words``, ``runs`` and ``collapsed``, the text with each run cut to its first period.

    Words are parted by ASCII white space and numbered from 0. ``runs`` holds
    (start, length, period) of every longest stretch of at least ``least`` words
    and ``exponent`` (3 or more) periods, by start and period; period is its
    smallest. A cut word takes the white space after it along. A null text has
    no words, no runs and a null ``collapsed``; repeated rows are told apart by
    nothing and all stay. Columns that have the new names are replaced.
    """
    if exponent < 3 or least < 3:
        raise ValueError("a run needs at least three words and three periods")
    stretch = repeated_stretch(least, exponent)

    def compute(piece: pa.RecordBatch) -> list[pa.Array]:
        texts = piece.column("text")
        words = Words(texts)
        symbols, places = _candidates(words, stretch)
        runs: dict[int, list[dict]] = {}
        cut = np.zeros(len(words.hashes) + 1, np.int64)
        for start, length, period in runs_of(symbols, least, exponent) if len(symbols) else ():
            place = int(places[start])
            text = int(np.searchsorted(words.last, place, side="right"))
            runs.setdefault(text, []).append({"start": place - int(words.first[text]), "length": length, "period": period})
            cut[place + period] += 1
            cut[place + length] -= 1
        gone = np.cumsum(cut)[:-1] > 0
        left = texts
        if runs:
            left = texts.to_pylist()
            for text in runs:
                left[text] = _without(words, text, gone, left[text])
            left = pa.array(left, pa.string())
        found = [runs.get(i, []) for i in range(len(texts))]
        kind = pa.list_(pa.struct([(k, pa.int64()) for k in ("start", "length", "period")]))
        return [pa.array(words.last - words.first, pa.int64()), pa.array(found, kind), left]

    return add_columns(documents, f"n_words bigint, runs {RUNS}, collapsed string", compute, most=1 << 20)


def _without(words: Words, text: int, gone: np.ndarray, whole: str) -> str:
    """A text without the words marked as gone."""
    first, last = int(words.first[text]), int(words.last[text])
    changes = np.flatnonzero(np.diff(gone[first:last].astype(np.int8), prepend=0, append=0)).tolist()
    begin = int(words.starts[first])
    data = words.data
    end = begin - _leading(whole) + len(whole.encode())
    kept, at = [], begin
    for a, b in zip(changes[::2], changes[1::2], strict=True):
        kept.append(data[at : words.starts[first + a]].tobytes())
        at = int(words.starts[first + b]) if first + b < last else end
    kept.append(data[at:end].tobytes())
    return b"".join(kept).decode()


def _leading(text: str) -> int:
    """ASCII white space before the first word."""
    return len(text) - len(text.lstrip("\t\n\v\f\r "))
