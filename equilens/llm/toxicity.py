"""Toxicity of texts by a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits that stand for letters become the letters meant. One Aho-Corasick
automaton finds the lexicon's words and word beginnings and the exception
phrases, inside which nothing counts. The weights found, in all and by length
of the text, give the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir
from .batches import add_columns, bounded_sample, pieces, unused

TRAINING_ROWS = 20_000
PREFIXES = (4, 5, 6, 7)
# How strongly a term must be tied to toxic texts: log ratio of its shares, and that times its toxic texts.
LEAST_WEIGHT, LEAST_EVIDENCE = 2.0, 15.0

# Digits read as the letters they stand for.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}
# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
# Harmless phrases with words that insult elsewhere.
EXCEPTIONS = ("take out the trash", "trash can", "trash bin", "clown fish", "pond scum", "sore loser")

_FOLD = str.maketrans(DIGITS | LOOK_ALIKES | {chr(0xFF41 + i): chr(0x61 + i) for i in range(26)})
_BREAK = re.compile(r"[\W_]+")


def fold(text: str | None) -> str:
    """The text as words of folded letters, each with a blank before and after it."""
    return " " + " ".join(_BREAK.sub(" ", (text or "").lower().translate(_FOLD)).split()) + " "


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by term (`` word `` or `` beginning``), exception phrases and the score's coefficients."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    bias: float = -2.0
    slopes: tuple[float, float] = (1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)), None))
        if len(found):
            found.make_automaton()
        return found


def findings(automaton: ahocorasick.Automaton, text: str | None) -> tuple[float, float]:
    """The sum of weights found, on a log scale, and the same for each hundred words."""
    folded = fold(text)
    hits: dict[int, float] = {}
    spared: list[tuple[int, int]] = []
    for end, (length, weight) in automaton.iter(folded) if len(automaton) else ():
        start = end + 1 - length
        if weight is None:
            spared.append((start, end))
        else:
            hits[start] = max(weight, hits.get(start, 0.0))
    total = sum(w for at, w in hits.items() if not any(a <= at < b for a, b in spared))
    return math.log1p(total), math.log1p(100 * total / max(1, folded.count(" ") - 1))


@lru_cache(maxsize=2)
def _loaded(model: Broadcast) -> ahocorasick.Automaton:
    return model.value.automaton()


def _learn_weights(rows: DataFrame) -> dict[str, float]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
        for piece in pieces(batches):
            for text, toxic in zip(piece.column("text").to_pylist(), piece.column("toxic").to_pylist(), strict=True):
                own = set(fold(text).split())
                seen[toxic].update({f" {w} " for w in own} | {f" {w[:k]}" for w in own for k in PREFIXES if len(w) > k})
        for term_counts, toxic in zip(seen, (False, True), strict=True):
            terms, n = list(term_counts), list(term_counts.values())
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array([c * toxic for c in n], pa.int64()), pa.array([c * (not toxic) for c in n], pa.int64())], names=["term", "toxic", "clean"])

    totals = dict(rows.groupBy("toxic").count().collect())
    toxic_rows, clean_rows = totals.get(1, 0), totals.get(0, 0)
    weight = F.log((F.col("toxic") + 0.5) / (toxic_rows + 1) / ((F.col("clean") + 0.5) / (clean_rows + 1)))
    terms = (
        rows.mapInArrow(count, "term string, toxic long, clean long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .withColumn("weight", weight)
        .where((F.col("weight") >= LEAST_WEIGHT) & (F.col("weight") * F.col("toxic") >= LEAST_EVIDENCE))
    )
    return {r.term: r.weight for r in terms.select("term", "weight").collect()}


def train(labelled: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS, most: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn lexicon and score from columns doc_id, text and toxic (0 or 1) of about ``most`` rows.

    Rows with a null in text or toxic teach nothing. Unless both labels occur,
    the lexicon is empty and every text scores low.
    """
    rows = bounded_sample(labelled.where("text is not null and toxic in (0, 1)").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")), "doc_id", most)
    shared_dir(labelled.sparkSession)
    rows = rows.checkpoint()  # bounded, and read by every step below
    weights = _learn_weights(rows)
    if not weights:
        return ToxicityModel({}, exceptions)
    model = ToxicityModel(weights, exceptions)
    features = _with_findings(rows, model, "_found").select(F.col("toxic").alias("label"), array_to_vector("_found").alias("features"))
    fitted = LogisticRegression(regParam=0.001, maxIter=50, standardization=False).fit(features.checkpoint())
    return ToxicityModel(weights, exceptions, float(fitted.intercept), tuple(float(x) for x in fitted.coefficients))


def _with_findings(rows: DataFrame, model: ToxicityModel, name: str) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def find(piece: pa.RecordBatch) -> list[pa.Array]:
        automaton = _loaded(shared)
        return [pa.array([findings(automaton, t) for t in piece.column("text").to_pylist()], pa.list_(pa.float64()))]

    return add_columns(rows, f"{name} array<double>", find)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that the text is toxic; null and empty texts score as clean ones.

    A column named ``score`` is replaced.
    """
    [name] = unused(documents, "_found")
    found = _with_findings(documents.drop("score"), model, name)
    sum_ = F.lit(model.bias) + model.slopes[0] * F.col(name)[0] + model.slopes[1] * F.col(name)[1]
    return found.withColumn("score", 1 / (1 + F.exp(-sum_))).drop(name)
