"""Periodic runs against brute force."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from equilens.llm.periodic_runs import longest_lyndon_words, periodic_runs, runs_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words, least=6, exponent=4):
    found = set()
    for period in range(1, len(words) // exponent + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            stretch = words[i : j + period]
            smallest = all(stretch[p:] != stretch[:-p] for p in range(1, period))
            if j > i and len(stretch) >= max(least, exponent * period) and smallest:
                found.add((i, len(stretch), period))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def random_words(rng):
    words = []
    while len(words) < rng.randint(1, 40):
        words += [rng.randint(1, 3) for _ in range(rng.randint(1, 4))] * rng.randint(1, 6)
    return words


def test_lyndon_words_match_their_definition():
    rng = random.Random(1)
    for _ in range(300):
        words = [rng.randint(1, 3) for _ in range(rng.randint(1, 14))]
        is_lyndon = lambda i, j: all(words[i:j] < words[k:j] for k in range(i + 1, j))
        want = [max(j - i for j in range(i + 1, len(words) + 1) if is_lyndon(i, j)) for i in range(len(words))]
        assert longest_lyndon_words(np.array([0, *words, 0, *words])).tolist() == [0, *want, 0, *want]


def test_runs_match_brute_force():
    rng = random.Random(2)
    for _ in range(1500):
        words, exponent = random_words(rng), rng.choice([3, 4])
        assert [(s - 1, n, p) for s, n, p in runs_of(np.array([0, *words]), 6, exponent)] == all_runs(words, 6, exponent)


def test_documents(spark, documents, texts):
    rng = random.Random(3)
    texts = [*texts, *((100 + i, "\t".join(f"é{w}" for w in random_words(rng)) + " \n") for i in range(80)), (190, "a b " * 30_000), (190, " la" * 7)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("Runs", F.lit("clashes")).repartition(3)
    got, want = [], []
    for r in periodic_runs(docs).collect():
        got.append((str(r.doc_id), r.text, r.n_words, [tuple(run) for run in r.runs], r.collapsed if r.text is None else WORD.findall(r.collapsed)))
    for i, text in texts:
        words = WORD.findall(text or "")
        runs = all_runs(words) if len(words) < 1000 else [(0, len(words), 2)]
        gone = {k for start, n, period in runs for k in range(start + period, start + n)}
        want.append((str(i), text, len(words), runs, text if text is None else [w for k, w in enumerate(words) if k not in gone]))
    assert sorted(got, key=str) == sorted(want, key=str) and sum(len(w[3]) for w in want) > 20


def test_nothing_and_wrong_settings(nothing):
    assert periodic_runs(nothing).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(nothing, exponent=2)
