"""Finding test questions and answers inside documents.

Test items are normalised to words and cut into windows of ten; one
Aho-Corasick automaton holds all windows and reads each document's normalised
text once. Hits are mapped back to places in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from .batches import add_columns, unused

WINDOW = 10
# Words in one automaton; a larger set of items takes one more reading of the documents for each.
AUTOMATON_WORDS = 2_000_000

_WORD_BYTES = set(range(0x30, 0x3A)) | set(range(0x61, 0x7B)) | set(range(0x80, 0x100))
_NORMAL = bytes(c if c in _WORD_BYTES else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))

FOUND = "array<struct<item:string,start:int,end:int>>"


def words(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters and digits, lower-cased, and all non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_NORMAL).split()


def item_windows(item: str | None, window: int = WINDOW) -> set[str]:
    """An item's windows as the automaton reads them: Latin-1 text, blanks around each word."""
    own = words(item)
    return {" " + b" ".join(own[i : i + window]).decode("latin-1") + " " for i in range(max(1, len(own) - window + 1))} if own else set()


def _window_groups(items: DataFrame, window: int) -> Iterator[dict[str, list[str]]]:
    group: dict[str, list[str]] = {}
    held = 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        for w in item_windows(text, window):
            group.setdefault(w, []).append(str(item_id))
            held += window
        if held >= AUTOMATON_WORDS:
            yield group
            group, held = {}, 0
    yield group


@lru_cache(maxsize=2)
def _automaton(windows: Broadcast) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for text, items in windows.value.items():
        found.add_word(text, (text.count(" ") - 1, items))
    found.make_automaton()
    return found


def _hits(automaton: ahocorasick.Automaton, own: list[bytes]) -> list[dict]:
    """Occurring windows as ranges of words."""
    text = " " + b" ".join(own).decode("latin-1") + " "
    hits, at, blanks = [], 0, 0
    for end, (length, items) in automaton.iter(text):
        blanks += text.count(" ", at, end + 1)
        at = end + 1
        hits += [{"item": item, "start": blanks - 1 - length, "end": blanks - 1} for item in items]
    return hits


def benchmark_hits(documents: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to each document what it shares with the test items.

    n_words; n_hit, the words inside any occurrence of a window; item_ids, the
    items with such windows, in order; spans, the hit passages as character
    ranges of the original text. An item shorter than a window is one window;
    items and documents without words hit nothing, and repeated items count once.
    """
    spark = documents.sparkSession
    groups = [spark.sparkContext.broadcast(g) for g in _window_groups(items, window)]
    [kept] = unused(documents, "_found")
    rows = documents
    for k, group in enumerate(groups):
        last = k == len(groups) - 1

        def scan(piece: pa.RecordBatch, group: Broadcast = group, last: bool = last, k: int = k) -> list[pa.Array]:
            automaton = _automaton(group)
            texts = piece.column("text").to_pylist()
            earlier = piece.column(kept).to_pylist() if k else [[]] * len(texts)
            found, out = [], {"n_words": [], "n_hit": [], "item_ids": [], "spans": []}
            for text, before in zip(texts, earlier, strict=True):
                own = words(text)
                hits = before + (_hits(automaton, own) if len(automaton) and own else [])
                found.append(hits)
                if last:
                    ranges = merged(hits)
                    out["n_words"].append(len(own))
                    out["n_hit"].append(sum(b - a for a, b in ranges))
                    out["item_ids"].append(sorted({h["item"] for h in hits}))
                    out["spans"].append(places(text, ranges))
            if not last:
                return [pa.array(found, FOUND_ARROW)]
            return [pa.array(out["n_words"], pa.int64()), pa.array(out["n_hit"], pa.int64()), pa.array(out["item_ids"], pa.list_(pa.string())), pa.array(out["spans"], SPANS_ARROW)]

        added = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start:long,end:long>>"
        rows = add_columns(rows, added if last else f"{kept} {FOUND}", scan)
    return rows.drop(kept)


FOUND_ARROW = pa.list_(pa.struct([("item", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
SPANS_ARROW = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def merged(hits: list[dict]) -> list[tuple[int, int]]:
    """Word ranges of the hits, joined where they meet."""
    ranges: list[tuple[int, int]] = []
    for start, end in sorted({(h["start"], h["end"]) for h in hits}):
        if ranges and start <= ranges[-1][1]:
            ranges[-1] = (ranges[-1][0], max(end, ranges[-1][1]))
        else:
            ranges.append((start, end))
    return ranges


def places(text: str | None, ranges: list[tuple[int, int]]) -> list[dict]:
    """Word ranges as character ranges of the text as it was."""
    if not ranges:
        return []
    at = [m.span() for m in re.finditer(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    return [{"start": at[a][0], "end": at[b - 1][1]} for a, b in ranges]
