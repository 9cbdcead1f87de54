"""Language of each text, and of its parts when languages mix.

Every word is scored under each language by its character trigrams. Scripts
narrow the choice: a language is a candidate for a word only if it uses the
word's script. The Viterbi path over the words, with a penalty for each switch,
labels spans; the label with most letters is the text's language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import add_columns, bounded_sample, pieces

TRAINING_ROWS = 20_000
BUCKETS = 1 << 16
SWITCH = 12.0
UNKNOWN = "und"

# First code points of the ranges in which letters belong to one script.
SCRIPTS = {
    "Latin": (0x0041, 0x1E00, 0x2C60, 0xA720, 0xFF21),
    "Greek": (0x0370, 0x1F00),
    "Cyrillic": (0x0400, 0x2DE0, 0xA640),
    "Armenian": (0x0530,),
    "Hebrew": (0x0590, 0xFB1D),
    "Arabic": (0x0600, 0xFB50, 0xFE70),
    "Other": (0x0700, 0x0E80, 0x1100 + 0x100, 0x2C00, 0x2D00, 0xA4D0, 0xABC0, 0x10000),
    "Indic": (0x0900,),
    "Thai": (0x0E00,),
    "Georgian": (0x10A0,),
    "Hangul": (0x1100, 0xAC00),
    "Kana": (0x3040,),
    "Han": (0x3100, 0xF900, 0x20000),
}
_STARTS = sorted((start, i) for i, starts in enumerate(SCRIPTS.values()) for start in starts)


@lru_cache(maxsize=1)
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its lower-case letter, or 0 for anything but a letter, and its script."""
    lower = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        if chr(c).isalpha():
            small = chr(c).lower()
            lower[c] = ord(small) if len(small) == 1 else c
    script = np.zeros(0x110000, np.uint8)
    for start, i in _STARTS:
        script[start:] = i
    return lower, script


class Words:
    """The words of many texts at once: runs of letters, as ranges of their characters."""

    def __init__(self, texts: list[str | None]):
        lower, script = _characters()
        joined = "\n".join(t or "" for t in texts) + "\n"
        code = np.frombuffer(("\n" + joined).encode("utf-32-le", "surrogatepass"), np.uint32)
        letters = lower[code]
        is_letter = letters > 0
        edges = np.diff(is_letter.astype(np.int8))
        self.starts = np.flatnonzero(edges == 1) + 1
        self.ends = np.flatnonzero(edges == -1) + 1
        mixed = (letters[:-2] * np.uint32(0x9E3779B1)) ^ (letters[1:-1] * np.uint32(0x85EBCA6B)) ^ (letters[2:] * np.uint32(0xC2B2AE35))
        mixed ^= mixed >> np.uint32(15)
        keep = is_letter[1:-1]
        self.grams = ((mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(16))[keep].astype(np.int32)
        self.lengths = self.ends - self.starts
        self.scripts = script[code[self.starts]]
        sizes = np.fromiter((len(t or "") + 1 for t in texts), np.int64, len(texts))
        self.text_starts = np.cumsum(sizes) - sizes + 1
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.last = np.append(self.first[1:], len(self.starts))


class LanguageModel:
    """Trigram log-probabilities and scripts by language."""

    def __init__(self, languages: list[str], counts: np.ndarray, scripts: np.ndarray):
        self.languages = languages
        chance = (counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * BUCKETS)
        self.table = np.log(chance).astype(np.float32).T.copy()
        shares = scripts / np.maximum(1, scripts.sum(1, keepdims=True))
        allowed = shares.T > 0.05
        allowed[~allowed.any(1)] = True
        self.allowed = allowed

    def score(self, words: Words) -> np.ndarray:
        """Log-probability of each word under each language; far off for other scripts."""
        if not len(words.starts):
            return np.zeros((0, len(self.languages)), np.float32)
        begins = np.cumsum(words.lengths) - words.lengths
        scores = np.add.reduceat(self.table[words.grams], begins, axis=0)
        return np.where(self.allowed[words.scripts], scores, scores - 1000)


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The label of each word on the best path, ``switch`` being paid at each change.

    Most words never leave the label that is best for the whole text: a
    stretch elsewhere must gain more than its switches cost. Only stretches
    that might are decoded, which leaves the best path's value the same.
    """
    main, n = int(np.argmax(scores.sum(0))), len(scores)
    path = np.full(n, main)
    if scores.shape[1] == 1:
        return path
    gain = (np.delete(scores, main, 1).max(1) - scores[:, main]).astype(np.float64)
    # A stretch costs two switches; one at an end of the text saves one.
    gain[0] += switch
    gain[-1] += switch
    total = np.cumsum(gain)
    # What leaving could have gained so far; where it is 0, staying was as good.
    level = total - np.minimum(0, np.minimum.accumulate(total))
    edges = np.diff(np.concatenate(([0], (level > 0).view(np.int8), [0])))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    if len(starts):
        for i in np.flatnonzero(np.maximum.reduceat(level, starts) > 2 * switch).tolist():
            a, b = int(starts[i]), int(ends[i])
            path[a:b] = _decode(scores[a:b], switch, main if a else None, main if b < n else None)
    return path


def _decode(scores: np.ndarray, switch: float, before: int | None, after: int | None) -> list[int]:
    """Viterbi path of some words between words labelled ``before`` and ``after`` (None at a text's ends)."""
    labels = range(scores.shape[1])
    rows = scores.tolist()
    best, back = [s - switch * (before not in (None, i)) for i, s in enumerate(rows[0])], []
    for row in rows[1:]:
        most = max(best)
        top, floor = best.index(most), most - switch
        back.append([i if b >= floor else top for i, b in enumerate(best)])
        best = [(b if b >= floor else floor) + s for b, s in zip(best, row, strict=True)]
    at = max(labels, key=lambda i: best[i] - switch * (after not in (None, i)))
    path = [at]
    for choice in reversed(back):
        at = choice[at]
        path.append(at)
    return path[::-1]


def train(labelled: DataFrame, most: int = TRAINING_ROWS) -> LanguageModel | None:
    """Learn from columns text and lang of about ``most`` rows; None if no row has both."""
    rows = bounded_sample(labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang"), "doc_id", most)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: dict[str, np.ndarray] = {}
        for piece in pieces(batches):
            langs = np.array(piece.column("lang").to_pylist(), object)
            texts = np.array(piece.column("text").to_pylist(), object)
            for lang in set(langs):
                words = Words(list(texts[langs == lang]))
                found = np.bincount(words.grams, minlength=BUCKETS + 256)
                found[BUCKETS:] = np.bincount(words.scripts, minlength=256)
                grams[lang] = grams.get(lang, 0) + found
        for lang, found in grams.items():
            at = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(found[at].astype(np.int64))], names=["lang", "gram", "n"])

    # At most BUCKETS rows for each language.
    got = rows.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    if got.empty:
        return None
    languages = sorted(set(got["lang"]))
    counts = np.zeros((len(languages), BUCKETS + 256))
    counts[got["lang"].map({x: i for i, x in enumerate(languages)}), got["gram"]] = got["n"]
    return LanguageModel(languages, counts[:, :BUCKETS], counts[:, BUCKETS:])


def predict(documents: DataFrame, model: LanguageModel | None, switch: float = SWITCH) -> DataFrame:
    """Add lang_pred, score and spans (start, end, lang; character ranges in order).

    ``score`` is the share of the text's letters in spans of the predicted
    language. A text that is null or has no letter is ``und`` with score 0 and
    no span; so is every text when there was nothing to learn from.
    """
    shared: Broadcast = documents.sparkSession.sparkContext.broadcast(model)
    spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def label(piece: pa.RecordBatch) -> list[pa.Array]:
        known, texts = shared.value, piece.column("text").to_pylist()
        words = Words(texts)
        scores = known.score(words) if known else None
        names, shares, spans = [], [], []
        for a, b, begin in zip(words.first.tolist(), words.last.tolist(), words.text_starts.tolist(), strict=True):
            if known is None or a == b:
                names.append(UNKNOWN)
                shares.append(0.0)
                spans.append([])
                continue
            path, lengths = best_path(scores[a:b], switch), words.lengths[a:b]
            letters = np.bincount(path, lengths, len(known.languages))
            top = int(np.argmax(letters))
            cuts = np.flatnonzero(np.diff(path)) + 1
            names.append(known.languages[top])
            shares.append(float(letters[top] / letters.sum()))
            spans.append([
                {"start": int(words.starts[a + i]) - begin, "end": int(words.ends[a + j - 1]) - begin, "lang": known.languages[path[i]]}
                for i, j in zip([0, *cuts.tolist()], [*cuts.tolist(), b - a], strict=True)
            ])
        return [pa.array(names, pa.string()), pa.array(shares, pa.float64()), pa.array(spans, spans_type)]

    return add_columns(documents, "lang_pred string, score double, spans array<struct<start:long,end:long,lang:string>>", label, most=1 << 20)
